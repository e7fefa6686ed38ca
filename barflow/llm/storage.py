"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.session import checkpoint_root


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage, survives lost executors, and leaves a plain scan
    whose joins adaptive execution can size and split when a key is hot.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark)}/barflow/llm/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def all_columns(frame: DataFrame) -> list[Column]:
    """Every column of a frame, also those with dots in their names."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in frame.columns]


def filter_in_arrow(frame: DataFrame, keep: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """The rows that ``keep`` passes on, with all columns. Names with special characters are changed only on the way."""
    plain = frame.toDF(*(name if name.isidentifier() else f"_column_{i}" for i, name in enumerate(frame.columns)))
    return plain.mapInArrow(keep, plain.schema).toDF(*frame.columns)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The document table below ``root``."""
    return spark.read.parquet(f"{root}/documents.parquet")


def held_out() -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
