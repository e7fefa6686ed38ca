"""Position sizing: fixed fraction, Kelly fraction and volatility target.

All three size the same 0/1 signal. Kelly estimates its inputs from the
scored history of each (model, symbol): the win probability is the share of
correct direction calls, and the payoff ratio compares the mean positive
return on days called up with the mean negative return on days called down
(0.01 where there are none). The parameters form one small row per series
and are joined back on the series key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions import clip, full, ratio, series_window
from barflow.operators.ledger import LEDGER_KEYS, ledger
from barflow.operators.metrics import sizing_summary


def fixed_position(df: DataFrame, size: float = 0.2, signal: str = "pred_signal") -> DataFrame:
    """``position = signal * size``."""
    return df.withColumn("position", F.col(signal).cast("double") * size)


def horizon_for_tag(tag: str | Column = "model_tag") -> Column:
    """Label horizon a model was trained for: 1 for tags containing ``_h1_``, else 3."""
    t = F.col(tag) if isinstance(tag, str) else tag
    return F.when(t.contains("_h1_"), F.lit(1)).otherwise(F.lit(3))


def kelly_parameters(rows: DataFrame, keys: Sequence[str] = LEDGER_KEYS, cap: float = 0.3, default: float = 0.01) -> DataFrame:
    """Per series: ``p`` (hit rate), ``b`` (payoff ratio) and the capped Kelly ``fraction``.

    ``rows`` needs ``pred_prob``, ``target`` and ``return``; rows without a
    probability are ignored. ``fraction = clip((p b - (1 - p)) / b, 0, cap)``.
    """
    scored = rows.filter(F.col("pred_prob").isNotNull()).withColumn("_pred", (F.col("pred_prob") > 0.5).cast("int"))
    win = F.avg(F.when((F.col("_pred") == 1) & (F.col("return") > 0), F.col("return")))
    loss = F.abs(F.avg(F.when((F.col("_pred") == 0) & (F.col("return") < 0), F.col("return"))))
    params = scored.groupBy(*keys).agg(
        F.avg((F.col("_pred") == F.col("target")).cast("double")).alias("p"),
        F.coalesce(win, F.lit(default)).alias("_w"),
        F.coalesce(loss, F.lit(default)).alias("_l"),
    )
    params = params.withColumn("b", F.col("_w") / F.col("_l"))
    raw = (F.col("p") * F.col("b") - (1 - F.col("p"))) / F.col("b")
    return params.select(*keys, "p", "b", clip(raw, 0.0, cap).alias("fraction"))


def kelly_position(df: DataFrame, params: DataFrame, keys: Sequence[str] = LEDGER_KEYS, signal: str = "pred_signal") -> DataFrame:
    """``position = signal * fraction`` of the row's series."""
    joined = df.join(params.select(*keys, "fraction"), on=list(keys), how="left")
    return joined.withColumn("position", F.col(signal).cast("double") * F.col("fraction")).drop("fraction")


def volatility_position(
    df: DataFrame,
    size: float = 0.2,
    target: float = 0.02,
    n: int = 20,
    cap: float = 0.3,
    keys: Sequence[str] = LEDGER_KEYS,
    order: str = "trade_date",
    signal: str = "pred_signal",
) -> DataFrame:
    """``clip(signal * size * target / vol, 0, cap)``; ``vol`` is the n-row sample std of ``return``.

    NULL until ``n`` returns exist. A zero ``vol`` gives ``cap`` for signal 1
    and NULL for signal 0.
    """
    w = series_window(keys, order)
    vol = full(F.stddev_samp("return"), "return", w, n)
    sig = F.col(signal).cast("double")
    sized = F.when(F.col("_vol") == 0, F.when(sig > 0, F.lit(cap))).otherwise(clip(ratio(sig * size * target, F.col("_vol")), 0.0, cap))
    return df.withColumn("_vol", vol).withColumn("position", sized).drop("_vol")


def compare_sizing(
    rows: DataFrame,
    params: DataFrame,
    keys: Sequence[str] = LEDGER_KEYS,
    order: str = "trade_date",
    lag: int = 0,
    fee: float = 0.0003,
    cap: float = 0.05,
) -> DataFrame:
    """Fixed, Kelly and volatility sizing of the same signals, summarised per ``(*keys, sizing)``.

    The three position columns are unpivoted into a ``sizing`` key so one set
    of windows and one aggregation serve all of them.
    """
    fixed = fixed_position(rows.repartition(*keys)).withColumnRenamed("position", "fixed")
    kelly = kelly_position(fixed, params, keys).withColumnRenamed("position", "kelly")
    vol = volatility_position(kelly, keys=keys, order=order).withColumnRenamed("position", "vol")
    base = [*keys, order, "return"]
    long = vol.select(*base, "fixed", "kelly", "vol").unpivot(base, ["fixed", "kelly", "vol"], "sizing", "position")
    skeys = (*keys, "sizing")
    led = ledger(long, keys=skeys, order=order, position="position", lag=lag, fee=fee, cap=cap)
    return sizing_summary(led, long, skeys, order)
