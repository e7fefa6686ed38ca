"""Bar deliveries as a stream: each micro-batch is upserted into the settled bar table.

Arrival files are read in arrival order; every micro-batch goes through the
same idempotent merge as batch loads (:mod:`barflow.sources.delivery_table`).
Progress lives in the query's checkpoint, so a stopped stream resumes at the
next unprocessed file, and a batch replayed after a failure changes nothing.
There is no watermark: a correction that arrives weeks after its trading day
still updates its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barflow.sources import delivery_table as dt


def read_arrivals(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet arrival files in ``folder``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def upsert_stream(deliveries: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start merging every micro-batch of ``deliveries`` into the table at ``table_path``."""

    def merge_batch(batch: DataFrame, _epoch: int) -> None:
        dt.merge_deliveries(batch.sparkSession, batch, table_path)

    writer = deliveries.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def settled_from_stream(spark: SparkSession, table_path: str) -> DataFrame:
    """The settled table the stream maintains, without the merge bookkeeping."""
    return dt.read_settled(spark, table_path).drop("first_received", "deliveries")
