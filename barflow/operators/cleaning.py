"""Bar cleaning: the repairs applied to every raw series before factors.

Every operator takes a bar DataFrame keyed by ``keys`` and ordered by
``order`` and returns a DataFrame of the same shape. The defaults keep the
long-standing research arithmetic, including its quirks:

* a flipped bar (high below low) is flattened to the old low, not swapped,
  unless ``swap=True``;
* prices are floored only in a column that holds a value at or below zero,
  so 0.005 survives in an otherwise positive column;
* winsorizing uses the whole series' mean and spread (future rows included)
  and leaves the close untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions import clip, ratio, series_window

PRICES = ("open", "high", "low", "close")


def drop_null_prices(df: DataFrame) -> DataFrame:
    """Drop bars missing any of open, high, low, close; a missing volume is kept."""
    return df.dropna(subset=list(PRICES))


def floor_prices(df: DataFrame, floor: float = 0.01, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per series and price column: if the column holds a value <= 0, lift all its values below ``floor``."""
    whole = Window.partitionBy(*keys)
    return df.withColumns(
        {
            c: F.when((F.min(c).over(whole) <= 0) & (F.col(c) < floor), F.lit(floor)).otherwise(F.col(c))
            for c in PRICES
        }
    )


def repair_high_low(df: DataFrame, swap: bool = False) -> DataFrame:
    """Where high < low: both become the old low, or with ``swap`` they exchange."""
    flipped = F.col("high") < F.col("low")
    if swap:
        return df.withColumns(
            {
                "high": F.when(flipped, F.col("low")).otherwise(F.col("high")),
                "low": F.when(flipped, F.col("high")).otherwise(F.col("low")),
            }
        )
    return df.withColumn("high", F.when(flipped, F.col("low")).otherwise(F.col("high")))


def clamp_open_close(df: DataFrame) -> DataFrame:
    """Force open and close into [low, high]; a NULL value or bound leaves the value alone."""
    return df.withColumns(
        {
            "open": clip("open", F.col("low"), F.col("high")),
            "close": clip("close", F.col("low"), F.col("high")),
        }
    )


def add_simple_return(
    df: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "trade_date", name: str = "return"
) -> DataFrame:
    """``return = close / previous close - 1``; NULL on the first row or a NULL/zero divisor."""
    w = series_window(keys, order)
    return df.withColumn(name, ratio(F.col("close"), F.lag("close").over(w)) - 1)


def winsorize_returns(df: DataFrame, k: float = 3.0, keys: Sequence[str] = ("symbol",), col: str = "return") -> DataFrame:
    """Clip ``return`` into mean +/- k sample std of the whole series, when that std is positive."""
    whole = Window.partitionBy(*keys)
    m = F.avg(col).over(whole)
    s = F.stddev_samp(col).over(whole)
    return df.withColumn(col, F.when(s > 0, clip(col, m - k * s, m + k * s)).otherwise(F.col(col)))


def drop_extreme_returns(df: DataFrame, limit: float = 0.10, col: str = "return") -> DataFrame:
    """Keep rows with ``abs(return) < limit``; NULL returns (each first row) go too. Not recomputed."""
    return df.filter(F.abs(F.col(col)) < limit)


def filter_date_range(df: DataFrame, start: str | None = "2020-01-01", end: str | None = None, col: str = "trade_date") -> DataFrame:
    """Inclusive date range; ``end`` defaults to today."""
    d = F.col(col)
    lo = F.to_date(F.lit(start)) if start else None
    hi = F.to_date(F.lit(end)) if end else F.current_date()
    cond = d <= hi
    if lo is not None:
        cond = cond & (d >= lo)
    return df.filter(cond)


def clean_bars(df: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "trade_date", swap: bool = False) -> DataFrame:
    """The full bar repair, in order: drop NULL prices, floor, repair high/low, clamp, return, winsorize."""
    return (
        df.transform(drop_null_prices)
        .transform(lambda d: floor_prices(d, keys=keys))
        .transform(lambda d: repair_high_low(d, swap=swap))
        .transform(clamp_open_close)
        .transform(lambda d: add_simple_return(d, keys, order))
        .transform(lambda d: winsorize_returns(d, keys=keys))
    )


def clean_vendor_bars(df: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date", limit: float = 0.10) -> DataFrame:
    """Vendor exports: simple return, then drop moves of ``limit`` or more. No price repair."""
    return add_simple_return(df, keys, order).transform(lambda d: drop_extreme_returns(d, limit))


def bar_summary(df: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "trade_date") -> DataFrame:
    """Per series: bar count, first and last date, lowest and highest close."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bars"),
        F.min(order).alias("first_date"),
        F.max(order).alias("last_date"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )


def edge_rows(df: DataFrame, n: int = 5, last: bool = False, keys: Sequence[str] = ("symbol",), order: str = "trade_date") -> DataFrame:
    """The first (or last) ``n`` rows of each series, numbered ``pos`` 1..n from that edge."""
    o = F.col(order).desc() if last else F.col(order).asc()
    w = Window.partitionBy(*keys).orderBy(o)
    return df.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= n)
