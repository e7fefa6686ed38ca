"""Spread, Sharpe ratio and moments of a series' latest daily returns, for the factor table.

Spark's sliding frames update every deviation and moment again for each row of
each frame, which took almost half of the factor table's window time. The table
sends each series through one grouped Arrow pass anyway, where they cost less.

Definitions are those of ``volatility_family``,
``rolling_sharpe_family`` and ``rolling_moments_family``.
"""

from __future__ import annotations

import numpy as np

PERIODS = 252
MOMENT_ROWS = 20
RETURN_OUTPUTS = ("volatility_10", "volatility_20", "volatility_60", "rolling_sharpe_20", "rolling_sharpe_60", "skew_20", "kurt_20")


def _windows(x: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each full frame of ``n`` values, its mean and the values' distances from it, exactly 0 if all are equal."""
    frames = np.lib.stride_tricks.sliding_window_view(x, n)
    apart = frames - frames[:, :1]
    mean = apart.mean(axis=1)
    return frames[:, 0] + mean, apart - mean[:, None]


def return_windows(close: np.ndarray) -> dict[str, np.ndarray]:
    """``RETURN_OUTPUTS`` of one series in order; NaN where a frame lacks a return or a ratio has no divisor."""
    out = {name: np.full(len(close), np.nan) for name in RETURN_OUTPUTS}
    with np.errstate(all="ignore"):
        before = np.append(np.nan, close)[:-1]
        returns = close / np.where(before == 0, np.nan, before) - 1
        for n in (10, 20, 60):
            if len(close) < n:
                break
            mean, apart = _windows(returns, n)
            square = apart * apart
            squares = square.sum(axis=1)
            spread = np.sqrt(squares / (n - 1))
            out[f"volatility_{n}"][n - 1 :] = spread
            if f"rolling_sharpe_{n}" in out:
                out[f"rolling_sharpe_{n}"][n - 1 :] = np.sqrt(PERIODS) * mean / np.where(spread == 0, np.nan, spread)
            if n == MOMENT_ROWS:
                flat = (apart == 0).all(axis=1)
                skew = np.sqrt(n) * (square * apart).sum(axis=1) / squares**1.5
                kurtosis = n * (square * square).sum(axis=1) / squares**2 - 3
                out["skew_20"][n - 1 :] = np.where(flat, 0.0, skew * np.sqrt(n * (n - 1)) / (n - 2))
                out["kurt_20"][n - 1 :] = np.where(flat, -3.0, ((n + 1) * kurtosis + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return out
