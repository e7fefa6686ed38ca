"""Per-bar factor jobs agree with their DuckDB statements."""

from __future__ import annotations

import re

import pytest

from barflow.plans import factor_queries as q
from tests.conftest import compare_with_sql, data_root

CASES = [
    (q.period_returns, q.PERIOD_RETURNS_SQL),
    (q.moving_averages, q.MOVING_AVERAGES_SQL),
    (q.rolling_volatility, q.ROLLING_VOLATILITY_SQL),
    (q.bollinger_bands, q.BOLLINGER_BANDS_SQL),
    (q.momentum, q.MOMENTUM_SQL),
    (q.volume_factors, q.VOLUME_FACTORS_SQL),
    (q.commodity_channel_index, q.COMMODITY_CHANNEL_INDEX_SQL),
    (q.williams_r, q.WILLIAMS_R_SQL),
    (q.on_balance_volume, q.ON_BALANCE_VOLUME_SQL),
    (q.bias, q.BIAS_SQL),
    (q.price_position, q.PRICE_POSITION_SQL),
    (q.opening_gap, q.OPENING_GAP_SQL),
    (q.amplitude, q.AMPLITUDE_SQL),
    (q.rolling_sharpe, q.ROLLING_SHARPE_SQL),
    (q.rolling_moments, q.ROLLING_MOMENTS_SQL),
    (q.rsi_simple, q.RSI_SIMPLE_SQL),
    (q.rsi_wilder, q.RSI_WILDER_SQL),
    (q.average_true_range, q.AVERAGE_TRUE_RANGE_SQL),
    (q.macd, q.MACD_SQL),
    (q.kdj, q.KDJ_SQL),
    (q.rsi_method_agreement, q.RSI_METHOD_AGREEMENT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    root = data_root(scale)
    compare_with_sql(job(spark, root), sql, root, key_cols=2, rel=1e-6, abs_tol=1e-7)


@pytest.mark.parametrize(
    "job,unused",
    [(q.rsi_wilder, "open volume"), (q.kdj, "open volume"), (q.commodity_channel_index, "open volume"), (q.williams_r, "open volume"), (q.amplitude, "open volume"), (q.moving_averages, "open high low volume")],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_scans_read_only_the_needed_columns(spark, job, unused):
    plan = job(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    read = set(re.findall(r"(\w+)#", "".join(re.findall(r"FileScan parquet \[([^\]]*)\]", plan))))
    assert "close" in read and not read & set(unused.split())
