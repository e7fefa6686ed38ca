"""Recursive indicators: Wilder RSI, average true range, MACD, KDJ and on-balance volume.

A window frame cannot read its own previous output, so these run in one
grouped Arrow pass over each series. A settled series has one row per trading
day, about 250 a year, so a group stays small however much data arrives: a
century of days is 25,000 rows.

Seeds and recurrences, with ``i`` counting the bars that have high, low and
close (other bars are skipped by RSI, ATR and MACD):

* Wilder (RSI, ATR): the input starts at ``i = 1``; ``s[n] = mean(v[1..n])``,
  then ``s[i] = (s[i-1] (n-1) + v[i]) / n``.
* MACD: both averages are seeded at ``i = 25``, the slow with
  ``mean(close[0..25])``, the fast with ``mean(close[14..25])``; the signal is
  seeded at ``i = 33`` with ``mean(macd[25..33])``. Outputs start at ``i = 33``.
* KDJ: adjusted exponential weighting with ``q = 2/3`` over every bar,
  ``num = q num + x``, ``den = q den + 1``; a missing ``x`` only decays both,
  so the previous output repeats.

Everything that a recursion needs to go on is one number or two, its state.
With ``STATE`` columns in the input, rows whose state is known are context:
they are not computed again, and the rows after them continue from the last
one. The output then has the state after every row, so a series can be resumed
at any date.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barflow.operators.price_windows import PRICE_OUTPUTS, price_windows, stochastic
from barflow.operators.return_windows import RETURN_OUTPUTS, return_windows

OUTPUTS = ("rsi", "atr", "atr_ratio", "macd", "macd_signal", "macd_hist", "kdj_k", "kdj_d", "kdj_j")

# Rows so far, rows with prices so far, the last close and the last one with high and low, and what each recursion carries.
STATE = tuple(
    f"state_{name}" for name in "rows priced close priced_close gain loss range slow fast signal k k_weight d d_weight obv".split()
)
RSI_ROWS = ATR_ROWS = 14
FAST, SLOW, SIGNAL = 12, 26, 9
KDJ_ROWS, KDJ_DECAY = 9, 2 / 3


def empty_state() -> dict[str, float]:
    """The state before the first row of a series."""
    return dict.fromkeys(STATE, 0.0) | {"state_close": np.nan, "state_priced_close": np.nan, "state_k": np.nan, "state_d": np.nan}


def _smooth(x: np.ndarray, alpha: float) -> np.ndarray:
    return pd.Series(x).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def _seeded(x: np.ndarray, alpha: float, at: int, first: int, seed: int, carried: float) -> tuple[np.ndarray, np.ndarray]:
    """``y[i] = (1 - alpha) y[i-1] + alpha x[i]`` from ``y[seed] = mean(x[first..seed])``; NaN before.

    The values given begin at place ``at`` of the series. What is carried on is
    the average or, before the seed, the sum of its inputs.
    """
    if at > seed:
        y = _smooth(np.append(carried, x), alpha)[1:]
        return y, y
    sums = carried + np.cumsum(np.where(np.arange(at, at + len(x)) < first, 0.0, x))
    y = np.full(len(x), np.nan)
    if seed - at < len(x):
        rest = x[seed - at :].copy()
        rest[0] = sums[seed - at] / (seed - first + 1)
        y[seed - at :] = _smooth(rest, alpha)
    return y, np.where(np.isnan(y), sums, y)


def _weighted(x: np.ndarray, average: float, weight: float, q: float = KDJ_DECAY) -> tuple[np.ndarray, np.ndarray]:
    """Adjusted exponential average and its weight; a NaN input lowers the weight and repeats the average."""
    known = ~np.isnan(x)
    fresh_weight = _smooth(np.append(0.0, known), 1 - q)[1:] / (1 - q)
    old_weight = weight * q ** np.arange(1, len(x) + 1)
    fresh = pd.Series(x).ewm(alpha=1 - q, adjust=True, ignore_na=False).mean().to_numpy()
    total = fresh_weight + old_weight
    with np.errstate(invalid="ignore", divide="ignore"):
        y = fresh if np.isnan(average) else (fresh_weight * fresh + old_weight * average) / total
    y = pd.Series(np.append(average, np.where(known, y, np.nan))).ffill().to_numpy()[1:]
    return y, total


class Priced(NamedTuple):
    """The rows that have high, low and close: the place of the first in its series, and the close before each."""

    at: int
    high: np.ndarray
    low: np.ndarray
    close: np.ndarray
    before: np.ndarray


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(b == 0, np.nan, a / b)


Results = tuple[dict[str, np.ndarray], dict[str, np.ndarray]]


def _rsi(rows: Priced, state: dict[str, float]) -> Results:
    change = rows.close - rows.before
    gain, gain_state = _seeded(np.maximum(change, 0), 1 / RSI_ROWS, rows.at, 1, RSI_ROWS, state["state_gain"])
    loss, loss_state = _seeded(np.maximum(-change, 0), 1 / RSI_ROWS, rows.at, 1, RSI_ROWS, state["state_loss"])
    rsi = np.where(gain + loss == 0, 0.0, 100 * _ratio(gain, gain + loss))
    return {"rsi": rsi}, {"state_gain": gain_state, "state_loss": loss_state}


def _atr(rows: Priced, state: dict[str, float]) -> Results:
    reach = np.maximum.reduce([rows.high - rows.low, np.abs(rows.high - rows.before), np.abs(rows.low - rows.before)])
    atr, carried = _seeded(reach, 1 / ATR_ROWS, rows.at, 1, ATR_ROWS, state["state_range"])
    return {"atr": atr, "atr_ratio": _ratio(atr, rows.close)}, {"state_range": carried}


def _macd(rows: Priced, state: dict[str, float]) -> Results:
    seed = SLOW - 1
    slow, slow_state = _seeded(rows.close, 2 / (SLOW + 1), rows.at, 0, seed, state["state_slow"])
    fast, fast_state = _seeded(rows.close, 2 / (FAST + 1), rows.at, SLOW - FAST, seed, state["state_fast"])
    line = fast - slow
    signal, signal_state = _seeded(line, 2 / (SIGNAL + 1), rows.at, seed, seed + SIGNAL - 1, state["state_signal"])
    line = np.where(np.isnan(signal), np.nan, line)
    return {"macd": line, "macd_signal": signal, "macd_hist": line - signal}, {"state_slow": slow_state, "state_fast": fast_state, "state_signal": signal_state}


# The recursions over priced rows, by their first output.
PRICED: dict[str, tuple[tuple[str, ...], Callable[[Priced, dict[str, float]], Results]]] = {
    "rsi": (("rsi",), _rsi),
    "atr": (("atr", "atr_ratio"), _atr),
    "macd": (("macd", "macd_signal", "macd_hist"), _macd),
}


def series_indicators(rows: pd.DataFrame, outputs: Sequence[str], state: dict[str, float] | None = None) -> pd.DataFrame:
    """The outputs of one series whose rows are in order, and the state after each row if one is given.

    Needs ``high, low, close``; for KDJ also ``_rsv``, and for ``obv`` ``volume``.
    """
    keep_state = state is not None
    state = state or empty_state()
    out = {name: np.full(len(rows), np.nan) for name in outputs}
    states: dict[str, np.ndarray] = {}
    close = rows["close"].to_numpy(float)
    index = np.flatnonzero(rows[["high", "low", "close"]].notna().all(axis=1))
    after = np.searchsorted(index, np.arange(len(rows)), "right")
    high, low, priced_close = (rows[c].to_numpy(float)[index] for c in ("high", "low", "close"))
    before = np.append(state["state_priced_close"], priced_close)[:-1]
    priced = Priced(int(state["state_priced"]), high, low, priced_close, before)
    carried = {"state_priced_close": priced_close}
    for names, run in PRICED.values():
        if keep_state or set(names) & set(outputs):
            found, kept = run(priced, state)
            carried |= kept
            for name in set(names) & set(outputs):
                out[name][index] = found[name]
    if keep_state:
        states = {name: np.append(state[name], values)[after] for name, values in carried.items()}
        states |= {"state_priced": state["state_priced"] + after, "state_rows": state["state_rows"] + np.arange(1.0, len(rows) + 1), "state_close": close}
    if keep_state or "kdj_k" in outputs:
        k, k_weight = _weighted(rows["_rsv"].to_numpy(float), state["state_k"], state["state_k_weight"])
        d, d_weight = _weighted(k, state["state_d"], state["state_d_weight"])
        out |= {name: values for name, values in (("kdj_k", k), ("kdj_d", d), ("kdj_j", 3 * k - 2 * d)) if name in outputs}
        states |= {"state_k": k, "state_k_weight": k_weight, "state_d": d, "state_d_weight": d_weight}
    if keep_state or "obv" in outputs:
        volume = rows["volume"].to_numpy(float)
        terms = np.nan_to_num(np.sign(close - np.append(state["state_close"], close)[:-1]) * volume)
        if state["state_rows"] == 0 and len(terms):
            terms[0] = np.nan_to_num(volume[0])
        states["state_obv"] = state["state_obv"] + np.cumsum(terms)
        if "obv" in outputs:
            out["obv"] = states["state_obv"].copy()
            if state["state_rows"] == 0 and np.isnan(volume[:1]).any():
                out["obv"][0] = np.nan
    return pd.DataFrame(out | ({name: states[name] for name in STATE} if keep_state else {}), index=rows.index)


def add_recursive_indicators(df: DataFrame, keys=("symbol",), order: str = "trade_date", outputs: Sequence[str] = OUTPUTS) -> DataFrame:
    """Add ``outputs``, any of ``OUTPUTS``, ``obv``, ``RETURN_OUTPUTS`` and ``PRICE_OUTPUTS``.

    RSI, ATR and MACD skip bars lacking high, low or close (their rows get
    NULL); KDJ runs over every bar, from the 9-row stochastic. If ``df`` has the
    ``STATE`` columns, its rows with a state get NULL outputs and the others
    continue from the last of them. ``RETURN_OUTPUTS`` and ``PRICE_OUTPUTS``
    need no state: they are found for every row from the rows before it.
    """
    recursive = [name for name in outputs if name not in (*RETURN_OUTPUTS, *PRICE_OUTPUTS)]
    resumed = set(STATE) <= set(df.columns)
    passed = [c for c in df.columns if not (resumed and c in STATE)]
    added = [*outputs, *(STATE if resumed else ())]
    schema = T.StructType([*(df.schema[c] for c in passed), *(T.StructField(c, T.DoubleType()) for c in added)])

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows, [(order, "ascending")]))
        priced = (c for c in ("open", "high", "low", "close", "volume") if c in rows.column_names)
        bars = {c: rows[c].to_numpy().astype(float) for c in priced}
        series = pd.DataFrame(bars)
        if resumed or "kdj_k" in outputs:
            with np.errstate(all="ignore"):
                series["_rsv"] = 100 * stochastic(bars["high"], bars["low"], bars["close"], KDJ_ROWS)
        if not resumed:
            found = series_indicators(series, recursive)
        else:
            states = rows.select(STATE).to_pandas().astype(float)
            known = states["state_rows"].notna()
            last = states[known].iloc[-1].to_dict() if known.any() else empty_state()
            found = pd.concat([states[known], series_indicators(series[~known], recursive, last)]).reindex(index=series.index)
        columns = {c: found[c].to_numpy() for c in found}
        if set(RETURN_OUTPUTS) & set(outputs):
            columns |= return_windows(bars["close"])
        if set(PRICE_OUTPUTS) & set(outputs):
            columns |= price_windows(bars)
        # A value that is missing or infinite is NULL.
        finite = [pa.array(columns[c], pa.float64(), mask=~np.isfinite(columns[c])) for c in added]
        return pa.table([*(rows[c] for c in passed), *finite], names=[*passed, *added])

    # Every column travels through the pass, so no join back is needed.
    return df.groupBy(*keys).applyInArrow(run, schema)
