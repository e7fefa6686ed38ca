"""The score stream's running equity equals a plain Python ledger over the settled scores, across restarts and a re-sent file."""

from __future__ import annotations

import datetime as dt
import math

from barflow.session import work_path
from barflow.streaming import score_ledger as sl

SCHEMA = "model_tag string, symbol string, trade_date date, score_id bigint, pred_prob double, scored_at timestamp"


def _day(i: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=i)


def _at(i: int) -> dt.datetime:
    return dt.datetime(2024, 6, 1) + dt.timedelta(hours=i)


def _expected(scores, returns):
    """Latest re-score per key (ties to the larger id), invalid probabilities as no signal, then the report ledger."""
    latest = {}
    for tag, sym, day, sid, prob, at in scores:
        key = (tag, sym, day)
        if key not in latest or (at, sid) > (latest[key][1], latest[key][0]):
            latest[key] = (sid, at, prob)
    out = {}
    for tag, sym in sorted({(k[0], k[1]) for k in latest}):
        days = sorted(d for (t, s, d) in latest if (t, s) == (tag, sym) and (sym, d) in returns)
        equity, kept, prev_signal, last = 1.0, 0, None, None
        for d in days:
            prob = latest[(tag, sym, d)][2]
            signal = 1 if prob is not None and not math.isnan(prob) and 0 <= prob <= 1 and prob > 0.5 else 0
            ret = returns[(sym, d)]
            if prev_signal is not None and ret is not None:
                equity *= 1 + prev_signal * ret
                kept += 1
                last = d
            prev_signal = signal
        if kept:
            out[(tag, sym)] = (last, kept, equity)
    return out


def test_stream_matches_python_ledger_across_restart(spark):
    # Made-up scores and returns for the test: two models, two symbols, ten days.
    returns = {(sym, _day(i)): (None if i == 0 else 0.01 * ((i * 7 + len(sym)) % 5 - 2)) for sym in ("AAA", "BBB") for i in range(10)}
    first, second = [], []
    sid = 0
    for tag in ("m1", "m2"):
        for sym in ("AAA", "BBB"):
            for i in range(10):
                sid += 1
                prob = ((i * 37 + sid * 11) % 100) / 100.0
                (first if i < 6 else second).append((tag, sym, _day(i), sid, prob, _at(i)))
    # Odd rows: a re-sent copy, a late re-score of an early day, NaN and out-of-range probabilities.
    second.append(first[0])
    second.append(("m1", "AAA", _day(2), 900, 0.99, _at(50)))
    second.append(("m2", "BBB", _day(3), 901, float("nan"), _at(51)))
    second.append(("m2", "AAA", _day(4), 902, 1.5, _at(52)))

    base = work_path(spark, "score_stream_test", fresh=True)
    folder = f"{base}/arrivals"
    bars = spark.createDataFrame([(s, d, r) for (s, d), r in returns.items()], "symbol string, trade_date date, return double")
    checkpoint, scores, summary = f"{base}/checkpoint", f"{base}/scores", f"{base}/summary"

    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(f"{folder}/part=1")
    stream = sl.read_scores_stream(spark, folder, spark.createDataFrame([], SCHEMA).schema)
    sl.score_ledger_stream(stream, bars, scores, summary, checkpoint).awaitTermination()
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.parquet(f"{folder}/part=2")
    stream = sl.read_scores_stream(spark, folder, spark.createDataFrame([], SCHEMA).schema)
    sl.score_ledger_stream(stream, bars, scores, summary, checkpoint).awaitTermination()

    want = _expected(first + second, returns)
    _assert_summary(sl.read_summary(spark, summary).collect(), want)

    # The whole second delivery arrives again as a new file: nothing changes.
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.parquet(f"{folder}/part=3")
    stream = sl.read_scores_stream(spark, folder, spark.createDataFrame([], SCHEMA).schema)
    sl.score_ledger_stream(stream, bars, scores, summary, checkpoint).awaitTermination()
    _assert_summary(sl.read_summary(spark, summary).collect(), want)


def _assert_summary(rows, want):
    got = {(r.model_tag, r.symbol): (r.last_date, r.days, r.equity) for r in rows}
    assert set(got) == set(want)
    for key, (last, days, equity) in want.items():
        assert got[key][:2] == (last, days)
        assert math.isclose(got[key][2], equity, rel_tol=1e-12)
