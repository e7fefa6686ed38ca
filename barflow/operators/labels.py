"""Labels, chronological splits, walk-forward folds and source preference.

Splits never shuffle rows in time. A split of a pooled panel is taken on the
calendar, not per series: the table of distinct dates is small (one row per
trading day, whatever the number of instruments), so numbering it with one
global window is cheap, and joining it back on the date lets Spark broadcast
it once adaptive execution has measured it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions import series_window


def rises(ahead: str) -> Column:
    """1 if the later close in column ``ahead`` is above the row's own, else 0, also if there is none."""
    return F.when(F.col(ahead) > F.col("close"), 1).otherwise(0).cast("int")


def direction_label(
    df: DataFrame, horizon: int = 3, drop_tail: bool = False, keys=("symbol",), order: str = "trade_date", name: str = "target"
) -> DataFrame:
    """``target`` is 1 if the close ``horizon`` rows later is higher, else 0 (also for the last rows).

    With ``drop_tail`` the last ``horizon`` rows of each series, which have no
    future, are removed instead of labelled 0.
    """
    w = series_window(keys, order)
    out = df.withColumn("_ahead", F.lead("close", horizon).over(w)).withColumn(name, rises("_ahead")).drop("_ahead")
    if drop_tail:
        out = out.withColumn("_has_future", F.lead(F.lit(1), horizon).over(w)).filter(F.col("_has_future").isNotNull()).drop(
            "_has_future"
        )
    return out


def label_distribution(df: DataFrame, keys=("symbol",), target: str = "target") -> DataFrame:
    """Per series, counts of rows labelled up and not up."""
    return df.groupBy(*keys).agg(
        F.count_if(F.col(target) == 1).cast("long").alias("up"),
        F.count_if(F.col(target) != 1).cast("long").alias("not_up"),
    )


def chronological_split(df: DataFrame, train: float = 0.8, keys=("symbol",), order: str = "trade_date") -> DataFrame:
    """``split`` is 'train' for the first ``floor(train * N)`` rows of each series, else 'test'."""
    w = series_window(keys, order)
    i = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return df.withColumn("split", F.when(i < F.floor(F.lit(train) * n), "train").otherwise("test"))


def date_positions(df: DataFrame, order: str = "trade_date", keys=()) -> DataFrame:
    """Distinct dates (per ``keys``) with their 0-based position ``p`` and count ``n``."""
    dates = df.select(*keys, order).distinct()
    w = Window.partitionBy(*keys).orderBy(order)
    return dates.withColumns(
        {"p": F.row_number().over(w) - 1, "n": F.count(F.lit(1)).over(Window.partitionBy(*keys))}
    )


def pooled_date_split(df: DataFrame, train: float = 0.8, order: str = "trade_date") -> DataFrame:
    """'train' for dates before ``D[floor(train |D|)]`` of the panel's distinct dates, else 'test'.

    The calendar is broadcast, so the panel's rows stay where they are.
    """
    pos = date_positions(df, order)
    split = pos.select(order, F.when(F.col("p") < F.floor(F.lit(train) * F.col("n")), "train").otherwise("test").alias("split"))
    return df.join(F.broadcast(split), on=order, how="inner")


def fold_roles(positions: DataFrame, k: int = 5, gap: int = 0) -> DataFrame:
    """Expanding folds on date positions: fold f tests ``[s, s+m)`` and trains ``[0, s-gap)``.

    ``m = N div (k+1)`` and ``s = N - (k-f+1) m``. Positions in neither range
    are absent for that fold.
    """
    m = F.floor(F.col("n") / (k + 1))
    folds = positions.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    s = F.col("n") - (F.lit(k) - F.col("fold") + 1) * m
    role = F.when((F.col("p") >= s) & (F.col("p") < s + m), "test").when(F.col("p") < s - gap, "train")
    return folds.withColumn("role", role).filter(F.col("role").isNotNull()).withColumn("fold", F.col("fold").cast("int"))


def walk_forward_folds(df: DataFrame, k: int = 5, gap: int = 0, order: str = "trade_date") -> DataFrame:
    """One row per (row, fold) the row belongs to, with ``role`` 'train' or 'test'."""
    roles = fold_roles(date_positions(df, order), k, gap).select(order, "fold", "role")
    return df.join(roles, on=order, how="inner")


def prefer_source(primary: DataFrame, fallback: DataFrame, keys=("symbol",)) -> DataFrame:
    """Per series, the primary rows if there are any, else the fallback rows; never a mix."""
    has_primary = primary.select(*keys).distinct()
    return primary.unionByName(fallback.join(has_primary, on=list(keys), how="left_anti"))


def best_source(df: DataFrame, preference: Sequence[str], source: str = "source", keys=("symbol",)) -> DataFrame:
    """Per series, the rows of the first source in ``preference`` that has any; never a mix.

    The window is partitioned like those of the cleaning steps, so a repair
    that follows needs no further shuffle.
    """
    place = F.array_position(F.array(*map(F.lit, preference)), F.col(source))
    return df.withColumn("_place", place).withColumn("_best", F.min("_place").over(Window.partitionBy(*keys))).filter("_place = _best").drop("_place", "_best")
