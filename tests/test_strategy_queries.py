"""Strategy jobs against their DuckDB statements, and laws that tie them to the daily ledger."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.plans import signal_queries as sq
from barflow.plans import strategy_queries as q
from tests.conftest import compare_with_sql, data_root

CASES = [
    (q.round_trip_trades, q.ROUND_TRIP_TRADES_SQL, 3),
    (q.portfolio_backtest, q.PORTFOLIO_BACKTEST_SQL, 2),
    (q.performance_by_year, q.PERFORMANCE_BY_YEAR_SQL, 3),
    (q.point_in_time_backtest, q.POINT_IN_TIME_BACKTEST_SQL, 2),
    (q.probability_calibration, q.PROBABILITY_CALIBRATION_SQL, 2),
    (q.threshold_holdout, q.THRESHOLD_HOLDOUT_SQL, 2),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, keys, scale):
    root = data_root(scale)
    assert compare_with_sql(job(spark, root), sql, root, key_cols=keys)


def test_trades_match_a_plain_walk_over_the_ledger(spark, root):
    series = defaultdict(list)
    for r in sq.signal_ledger(spark, root).orderBy("trade_date").collect():
        series[r.model_tag, r.symbol].append(r)
    expected = {}
    for key, rows in series.items():
        trade = None
        for r in rows:
            if r.position == 1 and trade is None:
                trade = expected[*key, r.trade_date] = [r.trade_date, 0, 1.0, True]
            if trade is not None:
                trade[2] *= 1 + r.strategy_return
                if r.position == 1:
                    trade[0], trade[1] = r.trade_date, trade[1] + 1
                else:
                    trade[3], trade = False, None
    got = {(r.model_tag, r.symbol, r.entry_date): r for r in q.round_trip_trades(spark, root).collect()}
    assert got.keys() == expected.keys()
    for key, (last, days, growth, still_open) in expected.items():
        r = got[key]
        assert (r.last_date, r.days, r.still_open) == (last, days, still_open) and math.isclose(r.net_return, growth - 1, abs_tol=1e-9)


def test_scores_that_came_in_time_change_nothing(spark, root, tmp_path):
    """With one score a day, exported on the day itself, both returns are equal."""
    scores = spark.read.parquet(f"{root}/model_scores.parquet").dropDuplicates(["model_tag", "symbol", "trade_date"])
    scores.withColumn("scored_at", F.col("trade_date").cast("timestamp")).write.parquet(f"{tmp_path}/model_scores.parquet")
    spark.read.parquet(f"{root}/price_bars.parquet").write.parquet(f"{tmp_path}/price_bars.parquet")
    rows = q.point_in_time_backtest(spark, str(tmp_path)).collect()
    assert rows and all(r.changed_days == 0 and r.settled_return == r.known_return for r in rows)


def test_a_portfolio_of_one_symbol_is_its_ledger(spark, root, tmp_path):
    scores = spark.read.parquet(f"{root}/model_scores.parquet")
    busiest = scores.groupBy("model_tag", "symbol").count().orderBy(F.desc("count"), "model_tag", "symbol").first()
    scores.filter((F.col("model_tag") == busiest.model_tag) & (F.col("symbol") == busiest.symbol)).write.parquet(f"{tmp_path}/model_scores.parquet")
    spark.read.parquet(f"{root}/price_bars.parquet").write.parquet(f"{tmp_path}/price_bars.parquet")
    portfolio = {r.trade_date: r.portfolio_return for r in q.portfolio_backtest(spark, str(tmp_path)).collect()}
    assert portfolio == {r.trade_date: r.strategy_return for r in sq.signal_ledger(spark, str(tmp_path)).collect()}


def test_band_edges_belong_to_the_upper_band(spark):
    values = [b / 20 for b in range(21)] + [math.nextafter(b / 20, 0) for b in range(1, 21)]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "p double").select(q._band(F.col("p"))).collect()]
    assert got == [*range(20), 19, *range(20)]


def test_later_days_do_not_change_the_chosen_threshold(spark, root, tmp_path):
    """New scores on the late days move only the late figures. The replaced probabilities are made up for the test."""
    before = {(r.model_tag, r.symbol): r for r in q.threshold_holdout(spark, root).collect()}
    borders = sq.signal_ledger(spark, root).groupBy("model_tag", "symbol").agg(F.array_sort(F.collect_list("trade_date")).alias("days"))
    borders = borders.select("model_tag", "symbol", F.get("days", F.floor(F.size("days") * 0.8).cast("int")).alias("border"))
    scores = spark.read.parquet(f"{root}/model_scores.parquet").join(borders, ["model_tag", "symbol"], "left")
    changed = F.when(F.col("trade_date") >= F.col("border"), 1 - F.col("pred_prob")).otherwise(F.col("pred_prob"))
    scores.withColumn("pred_prob", changed).drop("border").write.parquet(f"{tmp_path}/model_scores.parquet")
    spark.read.parquet(f"{root}/price_bars.parquet").write.parquet(f"{tmp_path}/price_bars.parquet")
    after = {(r.model_tag, r.symbol): r for r in q.threshold_holdout(spark, str(tmp_path)).collect()}
    assert before and before.keys() == after.keys()
    assert all((before[k].threshold, before[k].early_sharpe) == (after[k].threshold, after[k].early_sharpe) for k in before)
    assert any(before[k].late_return != after[k].late_return for k in before)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_timing_against_every_shift(spark, scale):
    root = data_root(scale)
    returns = {(r.model_tag, r.symbol, r.trade_date): r["return"] for r in sq.scored_rows(spark, root).collect()}
    series = defaultdict(list)
    for r in sq.signal_ledger(spark, root).orderBy("trade_date").collect():
        series[r.model_tag, r.symbol].append((r.position, min(0.05, max(-0.05, returns[r.model_tag, r.symbol, r.trade_date]))))
    got = {(r.model_tag, r.symbol): r for r in q.timing_luck_test(spark, root).collect()}
    assert got and got.keys() == series.keys()
    for key, rows in series.items():
        p, g = np.array(rows).T
        moved = np.array([np.roll(p, -s) @ g for s in range(len(p))])
        r = got[key]
        assert (r.days, r.days_held) == (len(p), p.sum())
        assert (r.timing_return, r.expected_return, r.luck_share) == pytest.approx((p @ g, p.sum() / len(p) * g.sum(), (moved >= p @ g - 1e-9).mean()), abs=1e-9)
        assert r.luck_share == 1 or 0 < p.sum() < len(p)
