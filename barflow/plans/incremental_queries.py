"""Incremental factor table: build up to a cutoff date, then append the rows after it."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.incremental import KEY, extend_factors, last_rows
from barflow.operators.labels import date_positions
from barflow.operators.settle import BAR_VALUES
from barflow.plans.inputs import primary_bars
from barflow.session import work_path
from barflow.sources.tables import read_written


def default_cutoff(bars: DataFrame, share: float = 0.8) -> datetime.date:
    """The calendar date at ``share`` of the panel's distinct dates."""
    pos = date_positions(bars)
    return pos.filter(F.col("p") == F.floor(F.lit(share) * F.col("n"))).select("trade_date").first()[0]


def incremental_factor_refresh(spark: SparkSession, root: str, cutoff: str | datetime.date | None = None, out: str | None = None) -> DataFrame:
    """Build factors on bars up to ``cutoff``, then refresh with the later bars, appending only new rows.

    Each row is stored with its recursions' state, from which the next refresh continues.
    Refreshes read all symbols, so the table has no folder for each of them.
    """
    bars = primary_bars(spark, root, *BAR_VALUES)
    last = F.to_date(F.lit(str(cutoff or default_cutoff(bars))))
    path = f"{out or work_path(spark, 'incremental_factors', fresh=True)}/factors"
    table = extend_factors(bars.filter(F.col("trade_date") <= last))
    table.write.mode("overwrite").parquet(path)
    context = last_rows(read_written(spark, path, table.schema))
    extend_factors(bars.filter(F.col("trade_date") > last), context).write.mode("append").parquet(path)
    return read_written(spark, path, table.schema).select(*KEY, "ret_1d", "ma_60", "rsi", "atr", "macd", "kdj_k", "obv")
