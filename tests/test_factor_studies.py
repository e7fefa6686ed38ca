"""Factor correlations and daily rank correlations against pandas, and their laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow.operators import factor_study as fs
from barflow.operators.factor_table import FACTOR_COLUMNS
from barflow.plans import factor_study_queries as q
from barflow.plans.model_queries import factor_table, primary_bars
from tests.conftest import data_root


@pytest.fixture(scope="module")
def table(spark):
    return factor_table(spark, data_root("sf0.01")).toPandas()


def test_all_pairs_match_pandas(spark, root, table):
    got = {(r.factor_a, r.factor_b): r.correlation for r in q.factor_correlations(spark, root).collect()}
    expected = table[list(FACTOR_COLUMNS)].corr()
    assert len(got) == 1326 and all(a < b for a, b in got)
    np.testing.assert_allclose([got[p] for p in got], [expected.loc[p] for p in got], atol=1e-9)
    for pair in (("momentum_10", "ret_10d"), ("momentum_20", "ret_20d"), ("bb_mid", "ma_20")):
        assert got[pair] == pytest.approx(1)


def test_constant_columns_and_few_rows(spark):
    rows = [(0.1, float(i), -3.0 * i, 1e9 + i) for i in range(40)]
    frame = spark.createDataFrame(rows, "c double, b double, d double, a double")
    for parts in (1, 7, 60):
        got = {(r.factor_a, r.factor_b): r.correlation for r in fs.pair_correlations(frame.repartition(parts), frame.columns).collect()}
        assert [got[p] for p in (("a", "c"), ("b", "c"), ("c", "d"))] == [None] * 3
        assert got["b", "d"] == pytest.approx(-1) and got["a", "b"] == pytest.approx(1, abs=1e-6)
    assert fs.pair_correlations(frame.limit(0), frame.columns).count() == 0


def test_rank_correlations_match_pandas(spark, root, table):
    got = {r.factor: r for r in q.factor_rank_correlation(spark, root).collect()}
    bars = primary_bars(spark, root, "close").toPandas().sort_values(["symbol", "trade_date"])
    bars["forward"] = bars.groupby("symbol")["close"].shift(-3) / bars["close"].replace(0, np.nan) - 1
    rows = table.merge(bars[["symbol", "trade_date", "forward"]].dropna(), on=["symbol", "trade_date"])
    days = [day[[*FACTOR_COLUMNS, "forward"]].rank() for _, day in rows.groupby("trade_date") if len(day) > 1]
    with np.errstate(invalid="ignore", divide="ignore"):
        ic = pd.DataFrame([day[list(FACTOR_COLUMNS)].corrwith(day["forward"]) for day in days])
    assert got.keys() == set(FACTOR_COLUMNS)
    for factor in FACTOR_COLUMNS:
        r = got[factor]
        assert r.days == ic[factor].count()
        assert (r.mean_ic, r.ic_std, r.ratio) == pytest.approx((ic[factor].mean(), ic[factor].std(), ic[factor].mean() / ic[factor].std()), abs=1e-3), factor


def test_ties_and_single_rows(spark):
    rows = [(1, 1.0, 5.0), (1, 1.0, 6.0), (1, 2.0, 7.0), (2, 1.0, 1.0), (3, 4.0, 1.0), (3, 4.0, 2.0), (4, 0.0, 1.0), (4, -0.0, 2.0)]
    frame = spark.createDataFrame(rows, "day int, f double, forward double")
    got = {r.day: r.ic for r in fs.rank_correlations(frame, ["f"], "forward", "day").collect()}
    assert got[1] == pytest.approx(pd.Series([1.5, 1.5, 3]).corr(pd.Series([1, 2, 3])))
    assert (got[2], got[3], got[4]) == (None, None, None)
    assert fs.rank_correlations(frame.filter(F.lit(False)), ["f"], "forward", "day").count() == 0


def _largest_gap(before: np.ndarray, after: np.ndarray) -> float:
    values = np.union1d(before, after)
    shares = [np.searchsorted(np.sort(side), values, "right") / len(side) for side in (before, after)]
    return np.abs(shares[0] - shares[1]).max()


def test_drift_matches_sorted_values(spark, root, table):
    dates = np.sort(table["trade_date"].unique())
    late = (table["trade_date"] >= dates[int(0.8 * len(dates))]).to_numpy()
    got = {r.factor: r for r in q.factor_drift(spark, root).collect()}
    assert got.keys() == set(FACTOR_COLUMNS)
    for factor, r in got.items():
        values = table[factor].to_numpy(float)
        assert (r.train_rows, r.test_rows) == ((~late).sum(), late.sum())
        assert r.drift == pytest.approx(_largest_gap(values[~late], values[late]), abs=0.005), factor


def test_drift_of_separate_equal_and_missing_sides(spark):
    rows = [(i % 2 == 1, float(i % 2 * 1000 + i), 7.0, float(i // 2)) for i in range(2000)]
    frame = spark.createDataFrame(rows, "late boolean, apart double, same double, equal double")
    got = {r.factor: r.drift for r in fs.distribution_shifts(frame.repartition(7), ["apart", "same", "equal"], F.col("late")).collect()}
    assert got["same"] == 0 and got["equal"] == 0 and got["apart"] == pytest.approx(0.5, abs=0.005)
    one_side = fs.distribution_shifts(frame.filter("late"), ["apart"], F.col("late")).first()
    assert tuple(one_side) == ("apart", 0, 1000, None)
    assert tuple(fs.distribution_shifts(frame.limit(0), ["apart"], F.col("late")).first()) == ("apart", 0, 0, None)


def test_ranking_shuffles_rows_once_and_never_splits_them(spark, root):
    plan = fs.rank_correlations(factor_table(spark, root), FACTOR_COLUMNS, "close")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Expand" not in plan and "Window" not in plan


def test_correlations_take_one_pass_over_the_table(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(i):
        read.add(1)
        return float(i * i)

    table = spark.range(100).select(F.col("id").cast("double").alias("a"), counted("id").alias("b"))
    assert fs.pair_correlations(table, ["a", "b"]).first().correlation == pytest.approx(np.corrcoef(np.arange(100), np.arange(100) ** 2)[0, 1])
    assert read.value == 100


def test_quantiles_are_merged_for_each_column_by_itself(spark, monkeypatch):
    monkeypatch.setattr(fs, "SORTED_ROWS", 500)
    values = np.random.default_rng(1).normal(size=20_000)
    frame = spark.createDataFrame(pd.DataFrame({"side": 0, "x": values, "y": -values})).repartition(7)
    parts = frame.mapInArrow(fs._order_statistics(100), "side long, column long, weight double, points array<double>")
    shares = np.arange(11) / 10
    merged = parts.groupBy("side", "column").applyInArrow(fs._merged_quantiles(shares), "column long, cuts array<double>").collect()
    for column, cuts in merged:
        own = np.sort(values if column == 0 else -values)
        assert np.searchsorted(own, cuts) / len(own) == pytest.approx(shares, abs=1 / 100)
    assert len(merged) == 2
