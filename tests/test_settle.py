"""Settling: which columns a job reads, and which delivery wins."""

from __future__ import annotations

import datetime
import re

from barflow.operators.settle import settle_latest
from barflow.plans.bar_queries import direction_labels, simple_returns
from barflow.plans.model_queries import feature_vectors


def test_returns_read_only_the_close_and_hash_before_the_first_shuffle(spark, root):
    plan = simple_returns(spark, root)._jdf.queryExecution().executedPlan().toString()
    read = re.search(r"ReadSchema: struct<([^>]*)", plan)[1]
    assert {c.split(":")[0] for c in read.split(",")} == {"bar_id", "feed", "symbol", "trade_date", "close", "received_at"}
    below = plan[plan.rindex("Exchange") :]
    assert "HashAggregate" in below and "Sort" not in below


def test_the_last_arrival_wins_whatever_the_id(spark):
    time = datetime.datetime(2020, 1, 1, 12)
    later = time + datetime.timedelta(microseconds=1)
    rows = [("a", time, 2**63 - 1, 1.0), ("a", later, -(2**63), 2.0), ("b", time, -5, 3.0), ("b", time, 7, 4.0), ("c", None, None, 5.0), ("c", None, 1, 6.0)]
    frame = spark.createDataFrame(rows, "k string, at timestamp, id long, v double")
    for values in (["v"], ["v", "at", "id"]):
        got = {r.k: r.v for r in settle_latest(frame, ["k"], ("at", "id"), values).collect()}
        assert got == {"a": 2.0, "b": 4.0, "c": 6.0}


def test_feature_labels_equal_the_direction_labels(spark, root):
    labels = direction_labels(spark, root).withColumnRenamed("target", "expected")
    rows = feature_vectors(spark, root).join(labels, ["symbol", "trade_date"], "left")
    assert rows.count() > 0
    assert rows.where("expected is null or target != expected").isEmpty()
