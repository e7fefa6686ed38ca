"""Landing tables and headed CSV tables.

Landing data is Parquet, one table per name under a root folder. Bar tables
leave the engine as headed CSV (UTF-8 with a byte-order mark) partitioned by
symbol, and come back in with an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"

BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("return", T.DoubleType()),
    ]
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landing table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a Parquet table this run wrote, with the schema it was written with.

    An explicit schema lets a table that came out empty (every row filtered
    away) read back as an empty frame instead of failing schema inference.
    """
    return spark.read.schema(schema).parquet(path)


def write_csv_table(df: DataFrame, path: str, partition_by: str | None = "symbol") -> None:
    """Write a headed UTF-8 CSV with a byte-order mark, replacing only the partitions written.

    The mark is the first character of the first header cell, so readers that
    strip a BOM see the plain column name. With ``partition_by`` the partition
    column becomes a folder and the mark goes on the first remaining column.
    """
    cols = [c for c in df.columns if c != partition_by]
    renamed = df.withColumnRenamed(cols[0], BOM + cols[0])
    writer = renamed.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
    writer = writer.option("emptyValue", "").option("nullValue", "")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    writer.csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType = BAR_SCHEMA) -> DataFrame:
    """Read a headed CSV table with an explicit schema (partition folders included)."""
    data_fields = schema.fields
    return (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .schema(T.StructType(data_fields))
        .csv(path)
        .select(*[F.col(f.name).cast(f.dataType) for f in data_fields])
    )
