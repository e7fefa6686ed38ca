"""The recursive indicators as a plain loop over the rows of one series."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

STATE_FIELDS = (
    "rows",
    "valid_rows",
    "prev_close",
    "gain_sum",
    "loss_sum",
    "tr_sum",
    "g",
    "l",
    "atr",
    "slow_sum",
    "fast_sum",
    "ema_fast",
    "ema_slow",
    "macd_sum",
    "signal",
    "k",
    "k_den",
    "d",
    "d_den",
    "obv",
    "prev_any_close",
)

OUTPUTS = ("rsi", "atr", "atr_ratio", "macd", "macd_signal", "macd_hist", "kdj_k", "kdj_d", "kdj_j", "obv")


def empty_state() -> dict:
    s = {f: math.nan for f in STATE_FIELDS}
    s.update(rows=0, valid_rows=0, gain_sum=0.0, loss_sum=0.0, tr_sum=0.0, slow_sum=0.0, fast_sum=0.0, macd_sum=0.0)
    s.update(k_den=0.0, d_den=0.0)
    return s


def _nan(x) -> bool:
    return x is None or (isinstance(x, float) and math.isnan(x))


def advance(pdf: pd.DataFrame, state: dict, n: int = 14, fast: int = 12, slow: int = 26, signal: int = 9, q: float = 2.0 / 3.0):
    """Run the rows of one series (sorted by date) through ``state``; returns (outputs frame, new state).

    ``pdf`` needs ``close, high, low, volume`` and ``rsv`` (the 9-row stochastic).
    """
    s = dict(state)
    seed = slow - 1
    sig_seed = seed + signal - 1
    af, aslow, asig = 2.0 / (fast + 1), 2.0 / (slow + 1), 2.0 / (signal + 1)
    out = {c: np.full(len(pdf), np.nan) for c in OUTPUTS}
    closes = pdf["close"].to_numpy(dtype=float)
    highs = pdf["high"].to_numpy(dtype=float)
    lows = pdf["low"].to_numpy(dtype=float)
    vols = pdf["volume"].to_numpy(dtype=float)
    rsvs = pdf["rsv"].to_numpy(dtype=float)
    for j in range(len(pdf)):
        c, h, lo, v = closes[j], highs[j], lows[j], vols[j]
        # On-balance volume over every bar: the first volume, then signed volumes.
        if s["rows"] == 0:
            s["obv"] = v
        else:
            pc = s["prev_any_close"]
            step = 0.0 if (_nan(c) or _nan(pc) or _nan(v)) else float(np.sign(c - pc)) * v
            s["obv"] = step if _nan(s["obv"]) else s["obv"] + step
        out["obv"][j] = s["obv"]
        s["prev_any_close"] = c
        s["rows"] += 1

        if not (_nan(c) or _nan(h) or _nan(lo)):
            vi = s["valid_rows"]
            if vi >= 1:
                pc = s["prev_close"]
                d = c - pc
                gain, loss = (d if d > 0 else 0.0), (-d if d < 0 else 0.0)
                tr = max(h - lo, abs(h - pc), abs(lo - pc))
                if vi <= n:
                    s["gain_sum"] += gain
                    s["loss_sum"] += loss
                    s["tr_sum"] += tr
                if vi == n:
                    s["g"], s["l"], s["atr"] = s["gain_sum"] / n, s["loss_sum"] / n, s["tr_sum"] / n
                elif vi > n:
                    s["g"] = (s["g"] * (n - 1) + gain) / n
                    s["l"] = (s["l"] * (n - 1) + loss) / n
                    s["atr"] = (s["atr"] * (n - 1) + tr) / n
            if vi <= seed:
                s["slow_sum"] += c
                if vi >= seed - fast + 1:
                    s["fast_sum"] += c
            if vi == seed:
                s["ema_slow"], s["ema_fast"] = s["slow_sum"] / slow, s["fast_sum"] / fast
            elif vi > seed:
                s["ema_fast"] += af * (c - s["ema_fast"])
                s["ema_slow"] += aslow * (c - s["ema_slow"])
            if vi >= seed:
                m = s["ema_fast"] - s["ema_slow"]
                if vi <= sig_seed:
                    s["macd_sum"] += m
                if vi == sig_seed:
                    s["signal"] = s["macd_sum"] / signal
                elif vi > sig_seed:
                    s["signal"] += asig * (m - s["signal"])
                if vi >= sig_seed:
                    out["macd"][j], out["macd_signal"][j] = m, s["signal"]
                    out["macd_hist"][j] = m - s["signal"]
            if vi >= n:
                tot = s["g"] + s["l"]
                out["rsi"][j] = 0.0 if tot == 0 else 100.0 * s["g"] / tot
                out["atr"][j] = s["atr"]
                out["atr_ratio"][j] = s["atr"] / c if c != 0 else np.nan
            s["prev_close"] = c
            s["valid_rows"] = vi + 1

        # A missing input leaves the averages as they are and only lowers their weight.
        if not _nan(rsvs[j]):
            s["k"] = rsvs[j] if s["k_den"] == 0 else (q * s["k_den"] * s["k"] + rsvs[j]) / (q * s["k_den"] + 1.0)
            s["k_den"] = q * s["k_den"] + 1.0
        else:
            s["k_den"] *= q
        k = s["k"]
        if not _nan(k):
            s["d"] = k if s["d_den"] == 0 else (q * s["d_den"] * s["d"] + k) / (q * s["d_den"] + 1.0)
            s["d_den"] = q * s["d_den"] + 1.0
        dd = s["d"]
        out["kdj_k"][j], out["kdj_d"][j], out["kdj_j"][j] = k, dd, 3 * k - 2 * dd
    return pd.DataFrame(out), s
