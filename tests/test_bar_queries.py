"""Cleaning, summary, label and split jobs agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from barflow.plans import bar_queries as q
from tests.conftest import compare_with_sql, data_root

CASES = [
    (q.drop_null_prices, q.DROP_NULL_PRICES_SQL, 2),
    (q.floor_prices, q.FLOOR_PRICES_SQL, 2),
    (q.repair_high_low, q.REPAIR_HIGH_LOW_SQL, 2),
    (q.clamp_open_close, q.CLAMP_OPEN_CLOSE_SQL, 2),
    (q.simple_returns, q.SIMPLE_RETURNS_SQL, 2),
    (q.winsorize_returns, q.WINSORIZE_RETURNS_SQL, 2),
    (q.drop_extreme_returns, q.DROP_EXTREME_RETURNS_SQL, 2),
    (q.clean_bar_panel, q.CLEAN_BAR_PANEL_SQL, 2),
    (q.filter_date_range, q.FILTER_DATE_RANGE_SQL, 2),
    (q.bar_summary, q.BAR_SUMMARY_SQL, 2),
    (q.edge_rows, q.EDGE_ROWS_SQL, 2),
    (q.hot_contract_settlement, q.HOT_CONTRACT_SETTLEMENT_SQL, 2),
    (q.feed_reconciliation, q.FEED_RECONCILIATION_SQL, 2),
    (q.prefer_source_bars, q.PREFER_SOURCE_BARS_SQL, 2),
    (q.direction_labels, q.DIRECTION_LABELS_SQL, 2),
    (q.label_distribution, q.LABEL_DISTRIBUTION_SQL, 1),
    (q.chronological_split, q.CHRONOLOGICAL_SPLIT_SQL, 2),
    (q.pooled_date_split, q.POOLED_DATE_SPLIT_SQL, 2),
    (q.walk_forward_folds, q.WALK_FORWARD_FOLDS_SQL, 3),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, keys, scale):
    root = data_root(scale)
    compare_with_sql(job(spark, root), sql, root, key_cols=keys)
