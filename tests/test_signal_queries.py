"""Score, ledger, sizing and risk jobs agree with their DuckDB statements."""

from __future__ import annotations

import shutil
from collections import defaultdict

import pytest

from barflow.operators.factor_table import FACTOR_COLUMNS
from barflow.plans import signal_queries as q
from barflow.plans.model_queries import DEFAULT_MODEL
from tests.conftest import compare_with_sql, data_root

CASES = [
    (q.dedupe_model_scores, q.DEDUPE_MODEL_SCORES_SQL, 3),
    (q.threshold_signals, q.THRESHOLD_SIGNALS_SQL, 3),
    (q.signal_distribution, q.SIGNAL_DISTRIBUTION_SQL, 2),
    (q.fixed_fraction_positions, q.FIXED_FRACTION_POSITIONS_SQL, 3),
    (q.signal_ledger, q.SIGNAL_LEDGER_SQL, 3),
    (q.backtest_threshold_sweep, q.BACKTEST_THRESHOLD_SWEEP_SQL, 3),
    (q.strategy_report_tables, q.STRATEGY_REPORT_TABLES_SQL, 3),
    (q.strategy_report_histogram_moments, q.STRATEGY_REPORT_HISTOGRAM_MOMENTS_SQL, 3),
    (q.drawdown_diagnostic, q.DRAWDOWN_DIAGNOSTIC_SQL, 2),
    (q.drawdown_dates, q.DRAWDOWN_DATES_SQL, 3),
    (q.return_histogram, q.RETURN_HISTOGRAM_SQL, 2),
    (q.return_moments, q.RETURN_MOMENTS_SQL, 2),
    (q.kelly_parameters, q.KELLY_PARAMETERS_SQL, 2),
    (q.kelly_positions, q.KELLY_POSITIONS_SQL, 3),
    (q.volatility_target_positions, q.VOLATILITY_TARGET_POSITIONS_SQL, 3),
    (q.compare_position_sizing, q.COMPARE_POSITION_SIZING_SQL, 3),
    (q.prediction_accuracy, q.PREDICTION_ACCURACY_SQL, 1),
    (q.cv_summary, q.CV_SUMMARY_SQL, 1),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, keys, scale):
    root = data_root(scale)
    compare_with_sql(job(spark, root), sql, root, key_cols=keys)


def test_report_has_importances_without_a_saved_model(spark, tmp_path, monkeypatch):
    """New bars have no saved model yet; the report fits one, and writes all its tables."""
    monkeypatch.setitem(DEFAULT_MODEL, "trees", 2)
    for table in ("price_bars", "model_scores"):
        shutil.copy(f"{data_root('sf0.01')}/{table}.parquet", tmp_path)
    base = q.write_strategy_report(spark, str(tmp_path))
    importances = spark.read.parquet(f"{base}/importances")
    assert importances.count() == len(FACTOR_COLUMNS)
    assert all(spark.read.parquet(f"{base}/{table}").count() for table in ("curves", "histogram", "moments"))


def test_kelly_labels_look_ahead_over_all_bars(spark):
    """Hit rates by a plain count over direction labels that are taken from the bars alone."""
    root = data_root("odd")
    labels = {}
    for horizon in (1, 3):
        bars = q.direction_label(q.primary_bars(spark, root, "close"), horizon).collect()
        labels |= {(horizon, r.symbol, r.trade_date): r.target for r in bars}
    hits = defaultdict(list)
    for r in q.settled_scores(spark, root).filter("pred_prob is not null").collect():
        target = labels.get((1 if "_h1_" in r.model_tag else 3, r.symbol, r.trade_date))
        if target is not None:
            hits[r.model_tag, r.symbol].append((r.pred_prob > 0.5) == target)
    got = {(r.model_tag, r.symbol): r.p for r in q.kelly_parameters(spark, root).collect()}
    assert got == pytest.approx({key: sum(found) / len(found) for key, found in hits.items()})


def test_a_series_of_one_value_fills_the_middle_bin(spark):
    values = [(i, v) for i, v in enumerate([0.0, 0.1, 0.013, -0.0217, 0.0333, 1 / 3, 0.07, 1e-9]) for _ in range(2)]
    frame = spark.createDataFrame(values, "s int, strategy_return double")
    full = q.mt.return_histogram(frame, ("s",)).filter("rows > 0").collect()
    assert [(r.bin, r.rows) for r in full] == [(26, 2)] * 8
