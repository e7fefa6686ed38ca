"""Factor table and model jobs: exact row sets, learned-value ranges and model laws."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barflow.operators.factor_table import FACTOR_COLUMNS
from barflow.operators.labels import direction_label, pooled_date_split
from barflow.plans import factor_queries as fq
from barflow.plans import model_queries as mq
from tests.conftest import data_root

SMALL = {"trees": 5, "depth": 3}


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def test_the_pooled_split_never_shuffles_the_panel(spark):
    # Without automatic broadcasts, only a join that asks for one gets it.
    panel = spark.range(100).select("id", F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 50).cast("int")).alias("trade_date"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = pooled_date_split(panel)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_factor_table_has_52_complete_columns(spark, root):
    table = mq.factor_table(spark, root)
    assert table.columns[8:] == list(FACTOR_COLUMNS)
    assert len(FACTOR_COLUMNS) == 52
    nulls = table.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns]).first()
    assert all(v == 0 for v in nulls)


def test_factor_table_agrees_with_single_factor_jobs(spark, root):
    table = mq.factor_table(spark, root).select("symbol", "trade_date", "rsi", "ma_60", "kdj_k", "cci")
    rsi = fq.rsi_wilder(spark, root)
    kdj = fq.kdj(spark, root)
    cci = fq.commodity_channel_index(spark, root)
    ma = fq.moving_averages(spark, root).select("symbol", "trade_date", "ma_60")
    joined = table.join(rsi.withColumnRenamed("rsi", "r2"), ["symbol", "trade_date"]).join(
        kdj.select("symbol", "trade_date", F.col("kdj_k").alias("k2")), ["symbol", "trade_date"]
    ).join(cci.withColumnRenamed("cci", "c2"), ["symbol", "trade_date"]).join(ma.withColumnRenamed("ma_60", "m2"), ["symbol", "trade_date"])
    worst = joined.select(
        F.max(F.abs(F.col("rsi") - F.col("r2"))).alias("a"),
        F.max(F.abs(F.col("kdj_k") - F.col("k2"))).alias("b"),
        F.max(F.abs(F.col("cci") - F.col("c2"))).alias("c"),
        F.max(F.abs(F.col("ma_60") - F.col("m2"))).alias("d"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert worst.n == table.count()
    assert max(worst.a, worst.b, worst.c, worst.d) < 1e-9


def test_factor_table_drops_the_warmup(spark, root):
    bars = mq.compute_factor_table(spark, root)
    first = bars.groupBy("symbol").agg(F.min("trade_date").alias("d"))
    settled = fq.primary_bars(spark, root)
    pos = settled.withColumn("i", F.row_number().over(Window.partitionBy("symbol").orderBy("trade_date")) - 1)
    joined = first.join(pos, (first.symbol == pos.symbol) & (first.d == pos.trade_date))
    assert joined.agg(F.min("i")).first()[0] >= 60


def test_training_split_and_accuracy_range(spark, root):
    row = mq.train_direction_model(spark, root, **SMALL).first()
    frame = mq.training_frame(spark, root)
    assert row.train_rows == frame.filter("split = 'train'").count()
    assert row.test_rows == frame.filter("split = 'test'").count()
    assert 0.0 <= row.test_accuracy <= 1.0
    last_train = frame.filter("split = 'train'").agg(F.max("trade_date")).first()[0]
    first_test = frame.filter("split = 'test'").agg(F.min("trade_date")).first()[0]
    assert last_train < first_test


def test_scores_link_and_range(spark, root):
    scored = mq.md.score(mq.direction_model(spark, root, **SMALL)[0], mq.factor_table(spark, root))
    bad = scored.filter((F.col("pred_prob") < 0) | (F.col("pred_prob") > 1) | ((F.col("pred_prob") > 0.5) != (F.col("prediction") == 1)))
    assert bad.count() == 0
    assert scored.count() == mq.factor_table(spark, root).count()


def test_fits_store_no_node_ids_and_need_none(spark):
    frame = mq.training_frame(spark, data_root("sf0.001")).filter("split = 'train'").persist()
    fits = [mq.md.direction_pipeline(FACTOR_COLUMNS, mq.md.classifier(**SMALL, **options)).fit(frame).stages[-1] for options in ({}, {"cacheNodeIds": True})]
    frame.unpersist()
    assert [fit.getCacheNodeIds() for fit in fits] == [False, True]
    assert fits[0].toDebugString.split("\n")[1:] == fits[1].toDebugString.split("\n")[1:]


def test_fits_run_few_tasks_for_each_level(spark, monkeypatch):
    rows = spark.range(1000).repartition(200)
    cores = spark.sparkContext.defaultParallelism
    assert mq.md.few_partitions(rows, 1000).rdd.getNumPartitions() == cores
    monkeypatch.setattr(mq.md, "FIT_ROWS", 10)
    assert mq.md.few_partitions(rows, 1000).rdd.getNumPartitions() == 100
    assert mq.md.few_partitions(rows, 1000).count() == 1000


def test_importances_sum_to_one(spark, root):
    model, _ = mq.direction_model(spark, root, **SMALL)
    table = mq.md.importance_table(spark, model, top=None)
    total = table.agg(F.sum("importance")).first()[0]
    assert abs(total - 1.0) < 1e-9
    top = mq.md.importance_table(spark, model, top=10).collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert all(a.importance >= b.importance for a, b in zip(top, top[1:]))


def test_cross_validation_fold_bounds(spark, root):
    out = {r.fold: r for r in mq.purged_cross_validation(spark, root, **SMALL).collect()}
    table = mq.factor_table(spark, root)
    dates = sorted(r[0] for r in table.select("trade_date").distinct().collect())
    n = len(dates)
    m = n // 6
    counts = {r[0]: r[1] for r in table.groupBy("trade_date").count().collect()}
    for f in range(1, 6):
        s = n - (6 - f) * m
        assert out[f].test_rows == sum(counts[d] for d in dates[s : s + m])
        assert out[f].train_rows == sum(counts[d] for d in dates[:s])
        assert 0 <= out[f].accuracy <= 1


def test_compare_classifiers_single_winner(spark, root):
    cands = (("a", {"trees": 3, "depth": 2}), ("b", {"trees": 3, "depth": 3}))
    rows = mq.compare_classifiers(spark, root, cands).collect()
    assert [r.name for r in sorted(rows, key=lambda r: r.name)] == ["a", "b"]
    assert sum(r.winner for r in rows) == 1
    base = [r for r in rows if r.name == "a"][0]
    assert base.diff == 0.0
    win = [r for r in rows if r.winner][0]
    assert win.accuracy == max(r.accuracy for r in rows)


def test_feature_vectors_follow_table_order(spark, root):
    row = mq.feature_vectors(spark, root).first()
    table = mq.factor_table(spark, root)
    match = table.filter((F.col("symbol") == row.symbol) & (F.col("trade_date") == row.trade_date)).first()
    assert len(row.features) == 52
    assert row.features == [match[c] for c in FACTOR_COLUMNS]
    assert row.target in (0, 1)


def test_labels_look_ahead_over_all_bars_without_a_join(spark, root):
    labelled = mq.labelled_factors(spark, root)
    assert "Join" not in labelled._jdf.queryExecution().optimizedPlan().toString()
    bars = direction_label(mq.primary_bars(spark, root, "close")).select("symbol", "trade_date", F.col("target").alias("expected"))
    both = labelled.join(bars, ["symbol", "trade_date"])
    assert both.count() == mq.factor_table(spark, root).count() and both.filter("target != expected").isEmpty()


def test_signal_table_and_its_counts(spark):
    root = data_root("sf0.001")
    table, counts = mq.write_signals(spark, root, trees=2, depth=2)
    rows = table.select("pred_prob", "pred_signal").collect()
    assert len(rows) == mq.factor_table(spark, root).count()
    assert all(0 <= r.pred_prob <= 1 and r.pred_signal == int(r.pred_prob > 0.55) for r in rows)
    assert {r.pred_signal: r.rows for r in counts.collect()} == {s: sum(r.pred_signal == s for r in rows) for s in {r.pred_signal for r in rows}}
    assert not any("symbol=" in file for file in table.inputFiles())


def test_a_reloaded_model_scores_identically(spark):
    root = data_root("sf0.001")
    rows = mq.model_roundtrip(spark, root, **SMALL).collect()
    assert len(rows) == mq.factor_table(spark, root).count() and all(r.same for r in rows)


def test_walk_forward_windows_follow_their_training(spark):
    root = data_root("sf0.001")
    rows = mq.walk_forward_backtest(spark, root, k=3, **SMALL).orderBy("symbol", "trade_date").collect()
    assert {r.fold for r in rows} == {1, 2, 3} and all(r.drawdown <= 0 and r.equity > 0 for r in rows)
    assert all(a.fold <= b.fold for a, b in zip(rows, rows[1:]) if a.symbol == b.symbol)


def test_a_new_model_replaces_the_saved_one_only_if_it_is_better(spark, tmp_path):
    """The second run compares with a saved model that is better or worse on purpose: one that knows the test dates, or one that errs."""
    root = data_root("sf0.001")
    first = mq.retrain_saved_model(spark, root, f"{tmp_path}/first", **SMALL).first()
    folds = {r.fold: r for r in mq.purged_cross_validation(spark, root, **SMALL).collect()}
    assert (first.train_rows, first.test_rows) == (folds[5].train_rows, folds[5].test_rows)
    assert first.new_accuracy == pytest.approx(folds[5].accuracy)
    assert first.promoted == (first.new_accuracy > first.saved_accuracy)
    assert spark.read.parquet(f"{tmp_path}/first/promotions").count() == 1 + first.promoted

    labelled = mq.labelled_factors(spark, root)
    for name, target, promoted in (("informed", F.col("target"), False), ("wrong", 1 - F.col("target"), True)):
        store = f"{tmp_path}/{name}"
        pipeline = mq.md.direction_pipeline(FACTOR_COLUMNS, mq.md.classifier(trees=20, depth=5))
        mq.md.promote_model(spark, pipeline.fit(labelled.withColumn("target", target)), store)
        before = mq.score_bars(spark, root, store).orderBy("symbol", "trade_date").collect()
        row = mq.retrain_saved_model(spark, root, store, **SMALL).first()
        after = mq.score_bars(spark, root, store).orderBy("symbol", "trade_date").collect()
        assert row.promoted == promoted and (before != after) == promoted
