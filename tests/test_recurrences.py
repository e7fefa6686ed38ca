"""Recursive indicators against a plain row-by-row loop on long series with gaps and flat stretches."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from barflow.operators.recurrences import OUTPUTS, STATE, add_recursive_indicators, empty_state, series_indicators
from tests import plain_recurrences as plain


def _long_series(stretch: str, rows: int = 9_000) -> pd.DataFrame:
    random = np.random.default_rng(7)
    close = 50 + np.cumsum(random.normal(0, 0.3, rows)).clip(-40, None)
    bars = pd.DataFrame({"close": close, "high": close + random.random(rows), "low": close - random.random(rows), "volume": 100.0})
    at = slice(6_500, 8_499)
    bars.loc[at, ["close", "high", "low"]] = np.nan if stretch == "missing" else 40.0
    bars.insert(0, "symbol", stretch)
    bars.insert(1, "trade_date", [datetime.date(1990, 1, 1) + datetime.timedelta(days=i) for i in range(rows)])
    return bars


@pytest.mark.parametrize("stretch", ["flat", "missing"])
def test_long_series_match_a_plain_loop(spark, stretch):
    bars = _long_series(stretch)
    rows = [tuple(None if isinstance(v, float) and np.isnan(v) else v for v in row) for row in bars.itertuples(index=False)]
    frame = spark.createDataFrame(rows, "symbol string, trade_date date, close double, high double, low double, volume double")
    got = pd.DataFrame([r.asDict() for r in add_recursive_indicators(frame).collect()]).sort_values("trade_date", ignore_index=True)
    high, low = bars["high"].rolling(9).max(), bars["low"].rolling(9).min()
    bars["rsv"] = (100 * (bars["close"] - low) / (high - low).replace(0, np.nan))
    want, _ = plain.advance(bars, plain.empty_state())
    for name in OUTPUTS:
        np.testing.assert_allclose(got[name].astype(float), want[name].astype(float), rtol=1e-6, atol=1e-7, err_msg=name)


def test_a_series_resumed_anywhere_equals_the_whole():
    """Short and long pieces, with bars that lack prices or volume at the start, in the middle and where a piece ends."""
    random = np.random.default_rng(3)
    bars = _long_series("missing", 9_000).iloc[6_300:6_700].reset_index(drop=True)
    bars["volume"] = random.integers(1, 100, len(bars)).astype(float)
    for column in ("close", "high", "volume"):
        bars.loc[random.choice(len(bars), 30, replace=False), column] = np.nan
    bars.loc[0, "volume"] = np.nan
    bars["_rsv"] = bars["rsv"] = np.where(random.random(len(bars)) < 0.1, np.nan, random.random(len(bars)) * 100)
    want, _ = plain.advance(bars, plain.empty_state())
    for cuts in ([0, 400], [0, 1, 2, 3, 400], [0, 10, 20, 30, 40, 400], sorted({0, 400, *random.integers(0, 400, 40).tolist()})):
        state, parts = empty_state(), []
        for start, stop in zip(cuts, cuts[1:]):
            parts.append(series_indicators(bars.iloc[start:stop], (*OUTPUTS, "obv"), state))
            state = parts[-1][list(STATE)].iloc[-1].to_dict()
        got = pd.concat(parts)
        for name in (*OUTPUTS, "obv"):
            np.testing.assert_allclose(got[name], want[name], rtol=1e-9, atol=1e-9, err_msg=name)
