"""Which of the 52 factors are redundant, which foretell returns, and which no longer look as they did in training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions import ratio
from barflow.operators import factor_study as fs
from barflow.operators.factor_table import FACTOR_COLUMNS
from barflow.operators.labels import pooled_date_split
from barflow.plans.model_queries import factor_table, factors_ahead


def factor_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every pair of factors over the whole factor table: pairs near 1 or -1 are redundant features."""
    return fs.pair_correlations(factor_table(spark, root), FACTOR_COLUMNS)


def factor_rank_correlation(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Per factor, how well its daily ranking of symbols foretells their ranking by return over the next ``horizon`` bars.

    ``mean_ic`` and ``ic_std`` are taken over the days with a correlation;
    ``ratio`` is large for a factor that is right steadily.
    """
    rows = factors_ahead(spark, root, horizon).withColumn("forward", ratio("ahead", "close") - 1)
    daily = fs.rank_correlations(rows.filter(F.col("forward").isNotNull()), FACTOR_COLUMNS, "forward")
    out = daily.groupBy("factor").agg(F.count("ic").alias("days"), F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("ic_std"))
    return out.withColumn("ratio", ratio("mean_ic", "ic_std"))


def factor_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per factor, how far its values on the test dates have moved from those the direction model was trained on."""
    shifts = fs.distribution_shifts(pooled_date_split(factor_table(spark, root)), FACTOR_COLUMNS, F.col("split") == "test")
    return shifts.withColumnsRenamed({"before": "train_rows", "after": "test_rows"})
