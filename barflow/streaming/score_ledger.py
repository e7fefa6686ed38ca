"""Model probabilities as a stream, kept as running report-ledger equity per model and symbol.

Each micro-batch is first upserted into a settled score table (latest
``scored_at`` per key, ties to the larger ``score_id``), partitioned by model
and trade month, rewriting only the months the batch touches. The equity of
each (model, symbol) series the batch touched is then brought up to date: a
series that only gains later days is extended from its stored equity, any
other is replayed from the settled table and the bar returns; series the
batch did not touch keep their summary rows. A late re-score therefore
revises equity, and a replayed batch leaves both tables as they were: its
days are not after the stored last day, so its series are replayed, and
nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barflow.operators import ledger as lg
from barflow.operators.settle import SCORE_KEY, valid_probability
from barflow.session import checkpoint_root
from barflow.sources.delivery_table import table_exists

SCORE_VALUES = ("score_id", "pred_prob", "scored_at")
SUMMARY_COLUMNS = ("model_tag", "symbol", "last_date", "days", "equity")
SUMMARY_SCHEMA = "model_tag string, symbol string, last_date date, days bigint, equity double"


def _month(col: str = "trade_date"):
    return F.date_format(F.col(col), "yyyy-MM")


def upsert_scores(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame | None:
    """Merge raw score rows into the settled score table; returns the touched series and their earliest batch date.

    The table is partitioned by model and trade month, and a batch rewrites
    only the (model, month) partitions it touches. Returns None for an empty batch.
    """
    checkpoint_root(spark)
    incoming = batch.select(*SCORE_KEY, *SCORE_VALUES).withColumn("month", _month()).persist()
    try:
        # (model, month) pairs are bounded by models times the calendar, so
        # listing them on the driver is cheap and prunes the scan by partition.
        touched = [tuple(r) for r in incoming.select("model_tag", "month").distinct().collect()]
        if not touched:
            return None
        rows = incoming
        if table_exists(spark, path):
            stored = (
                spark.read.parquet(path)
                .filter(F.col("model_tag").isin(sorted({t for t, _ in touched})) & F.col("month").isin(sorted({m for _, m in touched})))
                .join(spark.createDataFrame(touched, "model_tag string, month string"), on=["model_tag", "month"], how="left_semi")
            )
            rows = stored.select(*SCORE_KEY, *SCORE_VALUES, "month").unionByName(incoming)
        latest = F.max_by(F.struct(*SCORE_VALUES), F.struct("scored_at", "score_id")).alias("_v")
        merged = rows.groupBy(*SCORE_KEY).agg(latest).select(*SCORE_KEY, *[F.col(f"_v.{c}").alias(c) for c in SCORE_VALUES])
        staged = merged.withColumn("month", _month()).checkpoint()
        (
            staged.hint("rebalance", "model_tag", "month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("model_tag", "month")
            .parquet(path)
        )
        return incoming.groupBy("model_tag", "symbol").agg(F.min("trade_date").alias("first_date")).checkpoint()
    finally:
        incoming.unpersist()


def equity_summary(scores: DataFrame, bar_returns: DataFrame) -> DataFrame:
    """Per (model_tag, symbol): last date, days and final equity of the report ledger."""
    settled = scores.withColumn("pred_prob", valid_probability("pred_prob"))
    rows = settled.join(bar_returns, on=["symbol", "trade_date"], how="inner")
    curves = lg.add_curves(lg.report_ledger(rows))
    return curves.groupBy("model_tag", "symbol").agg(
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.max_by("equity", "trade_date").alias("equity"),
    )


def _extended(scores: DataFrame, bar_returns: DataFrame, extend: DataFrame) -> DataFrame:
    """Summary rows of series whose batch only adds days after their stored ``last_date``.

    The ledger is rerun from the stored last day on: that day only seeds the
    one-day position lag (its own row has no earlier position and drops out),
    and the later days' growth multiplies the stored equity.
    """
    keys = ["model_tag", "symbol"]
    since = scores.join(extend.select(*keys, "_last"), on=keys, how="inner").filter(F.col("trade_date") >= F.col("_last"))
    since = since.select(*SCORE_KEY, *SCORE_VALUES).withColumn("pred_prob", valid_probability("pred_prob"))
    led = lg.report_ledger(since.join(bar_returns, on=["symbol", "trade_date"], how="inner"))
    growth = led.groupBy(*keys).agg(
        F.max("trade_date").alias("_new_last"),
        F.count(F.lit(1)).alias("_new_days"),
        F.product(1 + F.col("strategy_return")).alias("_growth"),
    )
    out = extend.join(growth, on=keys, how="left")
    return out.select(
        *keys,
        F.coalesce("_new_last", "_last").alias("last_date"),
        (F.col("_days") + F.coalesce(F.col("_new_days"), F.lit(0))).alias("days"),
        (F.col("_equity") * F.coalesce(F.col("_growth"), F.lit(1.0))).alias("equity"),
    )


def refresh_summary(spark: SparkSession, scores_path: str, series: DataFrame, bar_returns: DataFrame, summary_path: str) -> None:
    """Bring the touched series' equity up to date; keep the other series' rows.

    A series whose batch only adds days after its stored last day is extended
    from its stored equity. Any other touched series (new, or with a re-score
    of an earlier day, which can change every later day's equity) is replayed
    from its whole settled history.
    """
    keys = ["model_tag", "symbol"]
    models = sorted(r[0] for r in series.select("model_tag").distinct().collect())
    scores = spark.read.parquet(scores_path).filter(F.col("model_tag").isin(models)).select(*SCORE_KEY, *SCORE_VALUES)
    if not table_exists(spark, summary_path):
        summary = equity_summary(scores.join(series.select(*keys), on=keys, how="left_semi"), bar_returns)
    else:
        stored = spark.read.schema(SUMMARY_SCHEMA).parquet(summary_path).filter(F.col("model_tag").isin(models)).select(*SUMMARY_COLUMNS)
        state = stored.select(*keys, F.col("last_date").alias("_last"), F.col("days").alias("_days"), F.col("equity").alias("_equity"))
        staged = series.join(state, on=keys, how="left")
        appends = F.col("_last").isNotNull() & (F.col("first_date") > F.col("_last"))
        replay = staged.filter(~appends).select(*keys)
        extended = _extended(scores, bar_returns, staged.filter(appends))
        replayed = equity_summary(scores.join(replay, on=keys, how="left_semi"), bar_returns)
        kept = stored.join(series.select(*keys), on=keys, how="left_anti")
        summary = kept.unionByName(replayed.select(*SUMMARY_COLUMNS)).unionByName(extended.select(*SUMMARY_COLUMNS))
    staged_out = summary.select(*SUMMARY_COLUMNS).checkpoint()
    staged_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model_tag").parquet(summary_path)


def score_ledger_stream(
    scores: DataFrame, bar_returns: DataFrame, scores_path: str, summary_path: str, checkpoint: str
) -> StreamingQuery:
    """Start the stream: upsert each batch of scores, then refresh the touched models' equity."""

    def on_batch(batch: DataFrame, _epoch: int) -> None:
        spark = batch.sparkSession
        series = upsert_scores(spark, batch, scores_path)
        if series is not None:
            refresh_summary(spark, scores_path, series, bar_returns, summary_path)

    return (
        scores.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_scores_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream over Parquet score export files in ``folder``, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(summary_path).select(*SUMMARY_COLUMNS)
