"""Settle repeated deliveries into one row per key.

Feeds re-send bars, correct them days later and, for busy contracts, push
provisional in-session snapshots. Model exports re-send and re-score rows.
Settling keeps, per key, the values of the latest delivery (ties go to the
larger delivery id). It is an aggregation, so Spark combines map-side before
the shuffle: a key with thousands of snapshots never travels as a group. Jobs
name the values they need, and the scan reads no others.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions import finite

BAR_VALUES = ("open", "high", "low", "close", "volume")
BAR_KEY = ("feed", "symbol", "trade_date")
# Up to so many values are each kept beside a fixed-width rank, which Spark
# aggregates by hash; more are kept together in one struct, which it sorts.
HASHED_VALUES = 2
SCORE_KEY = ("model_tag", "symbol", "trade_date")


def arrival_rank(time: str, row_id: str) -> Column:
    """One number that orders rows by time, then id; NULLs come first.

    The id, moved above zero, fills the last 20 digits and the microseconds
    the others, so the order holds for every 64-bit id.
    """
    place = F.coalesce(F.col(row_id).cast("decimal(20,0)") + F.lit(Decimal(2**63 + 1)), F.lit(Decimal(0)))
    micros = F.coalesce(F.unix_micros(time), F.lit(-(10**17)))
    return (micros.cast("decimal(18,0)") * F.lit(Decimal(10**19)) * 10 + place).cast("decimal(38,0)")


def settle_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: tuple[str, str],
    values: Sequence[str],
    extra: dict | None = None,
) -> DataFrame:
    """Per ``keys``, the ``values`` of the row that is last by ``order``, a time and an id.

    ``extra`` maps output names to further aggregate columns computed over all
    deliveries of the key (counts, first arrival, ...).
    """
    others = [agg.alias(name) for name, agg in (extra or {}).items()]
    if len(values) <= HASHED_VALUES:
        ranked = df.withColumn("_rank", arrival_rank(*order))
        return ranked.groupBy(*keys).agg(*(F.max_by(v, "_rank").alias(v) for v in values), *others)
    out = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_latest"), *others)
    return out.select(*keys, *(F.col("_latest")[v].alias(v) for v in values), *(extra or {}))


def settle_bars(
    price_bars: DataFrame,
    feed: str | None = "primary",
    extra: dict | None = None,
    values: Sequence[str] = ("bar_id", *BAR_VALUES, "received_at"),
) -> DataFrame:
    """Settled bars: one per (symbol, trade_date) of ``feed``, or per (feed, symbol, trade_date) when ``feed`` is None.

    NaN and infinite values become NULL; every other value stays as delivered.
    """
    if feed is not None:
        src = price_bars.filter(F.col("feed") == feed)
        keys = ("symbol", "trade_date")
    else:
        src = price_bars
        keys = BAR_KEY
    out = settle_latest(src, keys, ("received_at", "bar_id"), values, extra)
    return out.withColumns({c: finite(c) for c in BAR_VALUES if c in values})


def valid_probability(p) -> F.Column:
    """A probability, or NULL when NaN or outside [0, 1]."""
    p = F.col(p) if isinstance(p, str) else p
    return F.when(~F.isnan(p) & (p >= 0.0) & (p <= 1.0), p)


def settle_scores(model_scores: DataFrame, extra: dict | None = None) -> DataFrame:
    """One probability per (model_tag, symbol, trade_date): the latest re-score wins, invalid values are NULL."""
    out = settle_latest(
        model_scores,
        SCORE_KEY,
        ("scored_at", "score_id"),
        ("score_id", "pred_prob", "scored_at"),
        extra,
    )
    return out.withColumn("pred_prob", valid_probability("pred_prob"))
