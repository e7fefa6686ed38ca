"""Factors over a series' latest prices and volumes, for the factor table.

Spark's sliding frames go through all rows of a frame again for each row and
each statistic. The factor table sends every series through one grouped Arrow
pass anyway, where a step takes a whole series at once: the sum over a frame of
``n`` rows is ``n`` additions of shifted columns, and its highest value takes
about ``log2(n)`` comparisons.

Definitions are those of the window families in :mod:`barflow.operators.factors`.
Values are added in the same order as there, oldest first, so results are equal.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

PRICE_OUTPUTS = (
    *(f"ret_{n}d" for n in (1, 5, 10, 20)),
    *(f"{name}_{n}" for n in (5, 10, 20, 60) for name in ("ma", "ma_ratio")),
    *("bb_upper", "bb_mid", "bb_lower", "bb_position"),
    *(f"momentum_{n}" for n in (10, 20, 60)),
    *("volume_ma_5", "volume_ratio", "volume_change", "cci", "williams"),
    *(f"bias_{n}" for n in (6, 12, 24)),
    *(f"price_position_{n}" for n in (10, 20, 60)),
    *("gap", "gap_ratio", "amplitude", "amplitude_ma", "amplitude_ratio"),
)


def before(x: np.ndarray, n: int = 1) -> np.ndarray:
    """The value ``n`` rows back; NaN for the first ``n`` rows."""
    return np.concatenate([np.full(min(n, len(x)), np.nan), x[: max(len(x) - n, 0)]])


def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a / b``; NaN when ``b`` is zero."""
    return a / np.where(b == 0, np.nan, b)


def _frames(x: np.ndarray, n: int) -> list[np.ndarray]:
    """The values of each row's last ``n`` rows, one column for each place, oldest first."""
    padded = np.concatenate([np.full(n - 1, np.nan), x])
    return [padded[place : place + len(x)] for place in range(n)]


def _mean(x: np.ndarray, n: int) -> np.ndarray:
    total = np.zeros(len(x))
    for values in _frames(x, n):
        total += values
    return total / n


def _spread(x: np.ndarray, n: int) -> np.ndarray:
    """Population standard deviation of the last ``n`` values, updated value by value."""
    mean, squares = np.zeros(len(x)), np.zeros(len(x))
    for count, values in enumerate(_frames(x, n), 1):
        apart = values - mean
        step = apart / count
        mean += step
        squares += apart * (apart - step)
    return np.sqrt(squares / n)


def extreme(pick: np.ufunc, x: np.ndarray, n: int) -> np.ndarray:
    """The highest (``np.maximum``) or lowest (``np.minimum``) of the last ``n`` values; NaN if one is missing."""
    width = 1
    while 2 * width <= n:
        x = pick(x, before(x, width))
        width *= 2
    return pick(x, before(x, n - width)) if width < n else x


def stochastic(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int) -> np.ndarray:
    """Where the close lies between the lowest and highest price of the last ``n`` rows, 0 to 1; NaN if they are equal."""
    lowest = extreme(np.minimum, low, n)
    return over(close - lowest, extreme(np.maximum, high, n) - lowest)


def _cci(price: np.ndarray, n: int = 14) -> np.ndarray:
    mean = _mean(price, n)
    apart = sum(np.abs(values - mean) for values in _frames(price, n)[-2::-1])
    index = over(price - mean, 0.015 * ((np.abs(price - mean) + apart) / n))
    return np.where(extreme(np.maximum, price, n) == extreme(np.minimum, price, n), 0.0, index)


def _williams(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 14) -> np.ndarray:
    highest, lowest = extreme(np.maximum, high, n), extreme(np.minimum, low, n)
    return np.where((highest == lowest) & ~np.isnan(close), 0.0, -100 * over(highest - close, highest - lowest))


def price_windows(bars: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    """``PRICE_OUTPUTS`` of one series in order, from its open, high, low, close and volume; NaN where a value is missing."""
    opening, high, low, close, volume = (bars[c] for c in ("open", "high", "low", "close", "volume"))
    out: dict[str, np.ndarray] = {}
    with np.errstate(all="ignore"):
        change = {n: over(close, before(close, n)) - 1 for n in (1, 5, 10, 20, 60)}
        out |= {f"ret_{n}d": change[n] for n in (1, 5, 10, 20)} | {f"momentum_{n}": change[n] for n in (10, 20, 60)}
        mean = {n: _mean(close, n) for n in (5, 6, 10, 12, 20, 24, 60)}
        for n in (5, 10, 20, 60):
            out |= {f"ma_{n}": mean[n], f"ma_ratio_{n}": over(close, mean[n]) - 1}
        out |= {f"bias_{n}": 100 * over(close - mean[n], mean[n]) for n in (6, 12, 24)}
        reach = 2.0 * _spread(close, 20)
        upper, lower = mean[20] + reach, mean[20] - reach
        out |= {"bb_upper": upper, "bb_mid": mean[20], "bb_lower": lower, "bb_position": over(close - lower, upper - lower)}
        usual = _mean(volume, 5)
        out |= {"volume_ma_5": usual, "volume_ratio": over(volume, usual), "volume_change": over(volume, before(volume)) - 1}
        out |= {"cci": _cci((high + low + close) / 3), "williams": _williams(high, low, close)}
        out |= {f"price_position_{n}": stochastic(high, low, close, n) for n in (10, 20, 60)}
        gap = opening - before(close)
        out |= {"gap": gap, "gap_ratio": over(gap, before(close))}
        amplitude = over(high - low, close)
        usual = _mean(amplitude, 20)
        out |= {"amplitude": amplitude, "amplitude_ma": usual, "amplitude_ratio": over(amplitude, usual)}
    return out
