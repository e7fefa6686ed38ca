"""Technical factors computed with window frames over each series.

Each factor family is declared in three layers over one shared window spec
(partitioned by instrument, ordered by date):

* ``pre``: row-wise helpers and offsets of raw columns (daily return, typical
  price, OBV terms, ...);
* ``frames``: window functions over raw and ``pre`` columns (trailing
  aggregates, lags, running sums);
* ``post``: plain arithmetic on the frame results, applied in order.

``add_families`` merges the layers of any number of families, so they plan as
one sort, two ``Window`` operators and projections, however many there are. The
four recursive indicators (Wilder RSI, ATR, MACD, KDJ) live in
:mod:`barflow.operators.recurrences`; the factor table, which needs every
family, finds them all in one pass over each series
(:mod:`barflow.operators.price_windows`).

Conventions: ``i`` is the 0-based row number of a series; a trailing
statistic over ``n`` rows is NULL until all ``n`` inputs are present; every
division is NULL on a zero or NULL divisor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barflow.functions import full, positive_part, ratio, running, series_window, trailing


def _c(name: str) -> Column:
    return F.col(name)


def _none(_w: WindowSpec) -> dict[str, Column]:
    return {}


@dataclass(frozen=True)
class Family:
    """One factor family: its output columns and its three layers."""

    outputs: tuple[str, ...]
    pre: Callable[[WindowSpec], dict[str, Column]] = _none
    frames: Callable[[WindowSpec], dict[str, Column]] = _none
    post: Callable[[], list[tuple[str, Column]]] = field(default=lambda: [])


def add_families(df: DataFrame, families: Sequence[Family], keys=("symbol",), order="trade_date") -> DataFrame:
    """Add the outputs of ``families`` to ``df``, computing all frames in one pass."""
    w = series_window(keys, order)
    pre: dict[str, Column] = {}
    frames: dict[str, Column] = {}
    post: list[tuple[str, Column]] = []
    for fam in families:
        pre.update(fam.pre(w))
        frames.update(fam.frames(w))
        post.extend(fam.post())
    out = df.withColumns(pre) if pre else df
    out = out.withColumns(frames) if frames else out
    for name, expr in post:
        out = out.withColumn(name, expr)
    outputs = [c for fam in families for c in fam.outputs]
    return out.select(*df.columns, *[c for c in outputs if c not in df.columns])


def _daily_return(w: WindowSpec) -> Column:
    return ratio(_c("close"), F.lag("close").over(w)) - 1


def _returns_pre(w: WindowSpec) -> dict[str, Column]:
    return {"_r": _daily_return(w)}


def period_returns_family(ns: Sequence[int] = (1, 5, 10, 20)) -> Family:
    """``ret_{n}d = close / close[i-n] - 1``."""
    return Family(
        outputs=tuple(f"ret_{n}d" for n in ns),
        frames=lambda w: {f"ret_{n}d": ratio(_c("close"), F.lag("close", n).over(w)) - 1 for n in ns},
    )


def moving_average_family(ns: Sequence[int] = (5, 10, 20, 60)) -> Family:
    """``ma_n`` (mean of the last n closes) and ``ma_ratio_n = close / ma_n - 1``."""
    return Family(
        outputs=tuple(x for n in ns for x in (f"ma_{n}", f"ma_ratio_{n}")),
        frames=lambda w: {f"ma_{n}": full(F.avg("close"), "close", w, n) for n in ns},
        post=lambda: [(f"ma_ratio_{n}", ratio(_c("close"), _c(f"ma_{n}")) - 1) for n in ns],
    )


def volatility_family(ns: Sequence[int] = (10, 20, 60)) -> Family:
    """``volatility_n``: sample std of daily returns over n rows, not annualized."""
    return Family(
        outputs=tuple(f"volatility_{n}" for n in ns),
        pre=_returns_pre,
        frames=lambda w: {f"volatility_{n}": full(F.stddev_samp("_r"), "_r", w, n) for n in ns},
    )


def bollinger_family(n: int = 20, k: float = 2.0) -> Family:
    """Bands at ``k`` population std around the n-row mean, and the close's position between them."""
    return Family(
        outputs=("bb_upper", "bb_mid", "bb_lower", "bb_position"),
        frames=lambda w: {"_bb_mid": full(F.avg("close"), "close", w, n), "_bb_sd": full(F.stddev_pop("close"), "close", w, n)},
        post=lambda: [
            ("bb_upper", _c("_bb_mid") + k * _c("_bb_sd")),
            ("bb_mid", _c("_bb_mid")),
            ("bb_lower", _c("_bb_mid") - k * _c("_bb_sd")),
            ("bb_position", ratio(_c("close") - _c("bb_lower"), _c("bb_upper") - _c("bb_lower"))),
        ],
    )


def momentum_family(ns: Sequence[int] = (10, 20, 60)) -> Family:
    """``momentum_n = close / close[i-n] - 1`` (the same arithmetic as ``ret_{n}d``)."""
    return Family(
        outputs=tuple(f"momentum_{n}" for n in ns),
        frames=lambda w: {f"momentum_{n}": ratio(_c("close"), F.lag("close", n).over(w)) - 1 for n in ns},
    )


def volume_family(n: int = 5) -> Family:
    """``volume_ma_5``, ``volume_ratio = volume / volume_ma_5`` and ``volume_change``."""
    return Family(
        outputs=(f"volume_ma_{n}", "volume_ratio", "volume_change"),
        frames=lambda w: {f"volume_ma_{n}": full(F.avg("volume"), "volume", w, n), "_vol_prev": F.lag("volume").over(w)},
        post=lambda: [
            ("volume_ratio", ratio(_c("volume"), _c(f"volume_ma_{n}"))),
            ("volume_change", ratio(_c("volume"), _c("_vol_prev")) - 1),
        ],
    )


def cci_family(n: int = 14) -> Family:
    """Commodity channel index of the typical price.

    ``m`` is the frame mean and ``d`` the mean absolute deviation about that
    same ``m``, taken over the frame's ``n`` values as lags so it stays a
    window expression. ``cci = 0`` on a flat frame.
    """

    def frames(w: WindowSpec) -> dict[str, Column]:
        frame = trailing(w, n)
        cols = {
            "_cci_m": F.avg("_tp").over(frame),
            "_cci_ok": F.count("_tp").over(frame) == n,
            "_cci_flat": F.max("_tp").over(frame) == F.min("_tp").over(frame),
        }
        cols.update({f"_tp_{j}": F.lag("_tp", j).over(w) for j in range(1, n)})
        return cols

    def post() -> list[tuple[str, Column]]:
        m = _c("_cci_m")
        dev = (F.abs(_c("_tp") - m) + sum(F.abs(_c(f"_tp_{j}") - m) for j in range(1, n))) / n
        value = F.when(_c("_cci_flat"), F.lit(0.0)).otherwise(ratio(_c("_tp") - m, 0.015 * dev))
        return [("cci", F.when(_c("_cci_ok"), value))]

    return Family(
        outputs=("cci",),
        pre=lambda w: {"_tp": (_c("high") + _c("low") + _c("close")) / 3},
        frames=frames,
        post=post,
    )


def williams_family(n: int = 14) -> Family:
    """``williams = -100 (HH - close) / (HH - LL)``; 0 on a zero range."""

    def post() -> list[tuple[str, Column]]:
        hh, ll = _c("_wr_hh"), _c("_wr_ll")
        ok = hh.isNotNull() & ll.isNotNull() & _c("close").isNotNull()
        value = F.when(hh == ll, F.lit(0.0)).otherwise(-100 * ratio(hh - _c("close"), hh - ll))
        return [("williams", F.when(ok, value))]

    return Family(
        outputs=("williams",),
        frames=lambda w: {"_wr_hh": full(F.max("high"), "high", w, n), "_wr_ll": full(F.min("low"), "low", w, n)},
        post=post,
    )


def obv_family() -> Family:
    """On-balance volume: starts at the first volume, then adds ``sign(close - prev close) * volume``.

    A term with a NULL close, previous close or volume adds nothing.
    """

    def pre(w: WindowSpec) -> dict[str, Column]:
        first = F.row_number().over(w) == 1
        signed = F.signum(_c("close") - F.lag("close").over(w)) * _c("volume")
        return {"_obv_t": F.when(first, _c("volume")).otherwise(F.coalesce(signed, F.lit(0.0)))}

    return Family(outputs=("obv",), pre=pre, frames=lambda w: {"obv": F.sum("_obv_t").over(running(w))})


def bias_family(ns: Sequence[int] = (6, 12, 24)) -> Family:
    """``bias_n = 100 (close - ma_n) / ma_n``."""
    return Family(
        outputs=tuple(f"bias_{n}" for n in ns),
        frames=lambda w: {f"_bias_ma{n}": full(F.avg("close"), "close", w, n) for n in ns},
        post=lambda: [(f"bias_{n}", 100 * ratio(_c("close") - _c(f"_bias_ma{n}"), _c(f"_bias_ma{n}"))) for n in ns],
    )


def price_position_family(ns: Sequence[int] = (10, 20, 60)) -> Family:
    """``price_position_n = (close - LL) / (HH - LL)``; NULL on a zero range."""

    def frames(w: WindowSpec) -> dict[str, Column]:
        cols = {}
        for n in ns:
            frame = trailing(w, n)
            cols[f"_pp_ok{n}"] = (F.count("high").over(frame) == n) & (F.count("low").over(frame) == n)
            cols |= {f"_pp_hh{n}": F.max("high").over(frame), f"_pp_ll{n}": F.min("low").over(frame)}
        return cols

    def post() -> list[tuple[str, Column]]:
        place = lambda n: ratio(_c("close") - _c(f"_pp_ll{n}"), _c(f"_pp_hh{n}") - _c(f"_pp_ll{n}"))
        return [(f"price_position_{n}", F.when(_c(f"_pp_ok{n}"), place(n))) for n in ns]

    return Family(outputs=tuple(f"price_position_{n}" for n in ns), frames=frames, post=post)


def opening_gap_family() -> Family:
    """``gap = open - prev close``; ``gap_ratio = gap / prev close``."""
    return Family(
        outputs=("gap", "gap_ratio"),
        frames=lambda w: {"_gap_pc": F.lag("close").over(w)},
        post=lambda: [
            ("gap", _c("open") - _c("_gap_pc")),
            ("gap_ratio", ratio(_c("open") - _c("_gap_pc"), _c("_gap_pc"))),
        ],
    )


def amplitude_family(n: int = 20) -> Family:
    """``amplitude = (high - low) / close``, its n-row mean and their ratio."""
    return Family(
        outputs=("amplitude", "amplitude_ma", "amplitude_ratio"),
        pre=lambda w: {"amplitude": ratio(_c("high") - _c("low"), _c("close"))},
        frames=lambda w: {"amplitude_ma": full(F.avg("amplitude"), "amplitude", w, n)},
        post=lambda: [("amplitude_ratio", ratio(_c("amplitude"), _c("amplitude_ma")))],
    )


def rolling_sharpe_family(ns: Sequence[int] = (20, 60), periods: int = 252) -> Family:
    """``rolling_sharpe_n = sqrt(252) mean(r) / sample std(r)`` over n rows, no risk-free rate."""
    return Family(
        outputs=tuple(f"rolling_sharpe_{n}" for n in ns),
        pre=_returns_pre,
        frames=lambda w: {
            **{f"_rs_m{n}": full(F.avg("_r"), "_r", w, n) for n in ns},
            **{f"_rs_s{n}": full(F.stddev_samp("_r"), "_r", w, n) for n in ns},
        },
        post=lambda: [(f"rolling_sharpe_{n}", math.sqrt(periods) * ratio(_c(f"_rs_m{n}"), _c(f"_rs_s{n}"))) for n in ns],
    )


def rolling_moments_family(n: int = 20) -> Family:
    """Bias-corrected skewness and excess kurtosis of the last n daily returns.

    Spark's ``skewness``/``kurtosis`` are the population moments ``g1``, ``g2``;
    the sample estimators are ``G1 = g1 sqrt(n(n-1)) / (n-2)`` and
    ``G2 = ((n+1) g2 + 6)(n-1) / ((n-2)(n-3))``. A constant frame gives 0 and -3.
    """

    def frames(w: WindowSpec) -> dict[str, Column]:
        frame = trailing(w, n)
        return {
            "_rm_ok": F.count("_r").over(frame) == n,
            "_rm_flat": F.max("_r").over(frame) == F.min("_r").over(frame),
            "_rm_g1": F.skewness("_r").over(frame),
            "_rm_g2": F.kurtosis("_r").over(frame),
        }

    def post() -> list[tuple[str, Column]]:
        skew = _c("_rm_g1") * (math.sqrt(n * (n - 1)) / (n - 2))
        kurt = ((n + 1) * _c("_rm_g2") + 6) * ((n - 1) / ((n - 2) * (n - 3)))
        return [
            (f"skew_{n}", F.when(_c("_rm_ok"), F.when(_c("_rm_flat"), F.lit(0.0)).otherwise(skew))),
            (f"kurt_{n}", F.when(_c("_rm_ok"), F.when(_c("_rm_flat"), F.lit(-3.0)).otherwise(kurt))),
        ]

    return Family(outputs=(f"skew_{n}", f"kurt_{n}"), pre=_returns_pre, frames=frames, post=post)


def rsi_simple_family(n: int = 14, name: str = "rsi_simple") -> Family:
    """RSI from plain n-row means of gains and losses; the first difference counts as 0.

    100 with gains only; NULL when the frame is flat.
    """

    def pre(w: WindowSpec) -> dict[str, Column]:
        delta = F.when(F.row_number().over(w) == 1, F.lit(0.0)).otherwise(_c("close") - F.lag("close").over(w))
        return {"_rsi_d": delta, "_rsi_g": positive_part(delta), "_rsi_l": positive_part(-delta)}

    return Family(
        outputs=(name,),
        pre=pre,
        frames=lambda w: {"_rsi_G": full(F.avg("_rsi_g"), "_rsi_d", w, n), "_rsi_L": full(F.avg("_rsi_l"), "_rsi_d", w, n)},
        post=lambda: [(name, 100 * ratio(_c("_rsi_G"), _c("_rsi_G") + _c("_rsi_L")))],
    )


def _single(family_fn):
    def op(df: DataFrame, *args, keys=("symbol",), order="trade_date", **kwargs) -> DataFrame:
        return add_families(df, [family_fn(*args, **kwargs)], keys, order)

    op.__doc__ = family_fn.__doc__
    return op


add_period_returns = _single(period_returns_family)
add_moving_averages = _single(moving_average_family)
add_volatility = _single(volatility_family)
add_bollinger = _single(bollinger_family)
add_momentum = _single(momentum_family)
add_volume_factors = _single(volume_family)
add_cci = _single(cci_family)
add_williams_r = _single(williams_family)
add_obv = _single(obv_family)
add_bias = _single(bias_family)
add_price_position = _single(price_position_family)
add_opening_gap = _single(opening_gap_family)
add_amplitude = _single(amplitude_family)
add_rolling_sharpe = _single(rolling_sharpe_family)
add_rolling_moments = _single(rolling_moments_family)
add_rsi_simple = _single(rsi_simple_family)
