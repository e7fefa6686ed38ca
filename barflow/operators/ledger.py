"""Signals, positions and long-or-flat ledgers.

A ledger is column arithmetic over one series of scored days: positions are
long (1) or flat (0), never short. Three presets cover the research uses:

========  ============  ======  =========  =======================
preset    position lag  fee     daily cap  drawdown
========  ============  ======  =========  =======================
sweep     1             0.0003  +/- 5%     additive (running sum)
report    1             none    none       relative (equity)
sizing    0             0.0003  +/- 5%     relative (equity)
========  ============  ======  =========  =======================

The sizing preset multiplies today's position by today's return, which looks
ahead one day; pass ``lag=1`` for a tradable version. The cap trims real
losses as well as gains; ``cap=None`` turns it off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions import clip, ratio, running, series_window

LEDGER_KEYS = ("model_tag", "symbol")


def signal_column(prob: str | Column = "pred_prob", threshold: float | Column = 0.55) -> Column:
    """1 if the probability is strictly above ``threshold``, else 0; a NULL probability gives 0."""
    p = F.col(prob) if isinstance(prob, str) else prob
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.when(p > t, 1).otherwise(0).cast("int")


def threshold_signal(df: DataFrame, threshold: float = 0.55, prob: str = "pred_prob", name: str = "pred_signal") -> DataFrame:
    """Add ``pred_signal``."""
    return df.withColumn(name, signal_column(prob, threshold))


def signal_distribution(df: DataFrame, keys: Sequence[str] = ("model_tag",), signal: str = "pred_signal") -> DataFrame:
    """Rows per signal value."""
    return df.groupBy(*keys, signal).agg(F.count(F.lit(1)).alias("rows"))


def add_ledger_columns(
    df: DataFrame,
    keys: Sequence[str] = LEDGER_KEYS,
    order: str = "trade_date",
    signal: str = "pred_signal",
    lag: int = 1,
    fee: float | None = 0.0003,
    cap: float | None = 0.05,
    ret: str = "return",
    names: tuple[str, str, str] = ("position", "trade_cost", "strategy_return"),
) -> DataFrame:
    """Add a position, its trading cost and the strategy's return, which is NULL where any of them is missing.

    The position is ``signal`` lagged by ``lag`` rows of the same series. The
    cost is ``fee * |position - previous position|``; the return is
    ``position * return - cost``, then clipped to ``+/- cap``. With ``fee=None``
    there is no cost term at all.
    """
    w = series_window(keys, order)
    position, cost, result = names
    pos = F.lag(signal, lag).over(w) if lag else F.col(signal)
    out = df.withColumn(position, pos.cast("double"))
    x = F.col(position) * F.col(ret)
    if fee is not None:
        out = out.withColumn(cost, F.lit(fee) * F.abs(F.col(position) - F.lag(position).over(w)))
        x = x - F.col(cost)
    else:
        out = out.withColumn(cost, F.lit(None).cast("double"))
    return out.withColumn(result, x if cap is None else clip(x, -cap, cap))


def ledger(df: DataFrame, position: str | None = None, **options) -> DataFrame:
    """``df`` with the columns of ``add_ledger_columns``, without rows whose strategy return is NULL.

    ``position`` names a sizing column to use instead of the signal.
    """
    if position:
        options["signal"] = position
    return add_ledger_columns(df, **options).filter(F.col("strategy_return").isNotNull())


def sweep_ledgers(
    df: DataFrame,
    thresholds: Sequence[float] = (0.5, 0.52, 0.55, 0.58),
    keys: Sequence[str] = LEDGER_KEYS,
    order: str = "trade_date",
    fee: float = 0.0003,
    cap: float = 0.05,
) -> DataFrame:
    """One sweep-preset ledger per threshold, keyed by ``(*keys, threshold)``.

    Rows are shuffled once by series, before each becomes one row for every
    threshold; the windows of each threshold reuse that partitioning.
    """
    fanned = df.repartition(*keys).withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))
    fanned = fanned.withColumn("pred_signal", signal_column("pred_prob", F.col("threshold")))
    return ledger(fanned, keys=(*keys, "threshold"), order=order, lag=1, fee=fee, cap=cap)


def report_ledger(df: DataFrame, threshold: float = 0.5, keys: Sequence[str] = LEDGER_KEYS, order: str = "trade_date") -> DataFrame:
    """Report preset: previous day's signal at ``threshold``, no fee, no cap."""
    signals = threshold_signal(df, threshold)
    return ledger(signals, keys=keys, order=order, lag=1, fee=None, cap=None)


def add_curves(df: DataFrame, keys: Sequence[str] = LEDGER_KEYS, order: str = "trade_date", ret: str = "return") -> DataFrame:
    """Add ``equity`` (running product of 1 + strategy return), ``buy_hold`` and ``drawdown``.

    ``buy_hold`` compounds the instrument's own return over the same kept rows;
    ``drawdown = (equity - peak) / peak`` with the peak the running maximum.
    """
    w = series_window(keys, order)
    run = running(w)
    out = df.withColumns(
        {
            "equity": F.product(1 + F.col("strategy_return")).over(run),
            "buy_hold": F.product(1 + F.col(ret)).over(run),
        }
    )
    peak = F.max("equity").over(run)
    return out.withColumn("drawdown", ratio(F.col("equity") - peak, peak))
