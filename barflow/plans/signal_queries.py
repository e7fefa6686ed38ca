"""Jobs over exported model probabilities: settling, signals, ledgers, sizing and risk.

Scores are settled to one probability per (model_tag, symbol, trade_date) and
joined to the settled primary bar of the same day, whose ``return`` is the
close-to-close move of the full bar series. Every ledger is keyed by
(model_tag, symbol) and ordered by date. The ``*_SQL`` constants restate the
jobs for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import ledger as lg
from barflow.operators import metrics as mt
from barflow.operators import sizing as sz
from barflow.operators.cleaning import add_simple_return
from barflow.operators.labels import date_positions, direction_label
from barflow.operators.settle import settle_scores
from barflow.plans.inputs import PRIMARY_BARS_CTE, SCORES_CTE, primary_bars, settled_scores
from barflow.plans.model_queries import saved_importances
from barflow.session import work_path
from barflow.sources.tables import read_table, read_written

SERIES = ("model_tag", "symbol")
ROW_KEY = ("model_tag", "symbol", "trade_date")


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Settled scores joined to their settled bar's close and return (scores without a bar drop out)."""
    bars = add_simple_return(primary_bars(spark, root, "close")).select("symbol", "trade_date", "close", "return")
    return settled_scores(spark, root).join(bars, on=["symbol", "trade_date"], how="inner")


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    """``scored_rows`` with ``target``: whether the close rose over the model's horizon.

    The horizon counts all bars of the symbol, scored or not.
    """
    bars = add_simple_return(primary_bars(spark, root, "close"))
    bars = direction_label(direction_label(bars, 1, name="_t1"), 3, name="_t3")
    rows = settled_scores(spark, root).join(bars, on=["symbol", "trade_date"], how="inner")
    return rows.withColumn("target", F.when(sz.horizon_for_tag() == 1, F.col("_t1")).otherwise(F.col("_t3"))).drop("_t1", "_t3")


def report_curves(spark: SparkSession, root: str) -> DataFrame:
    """The report ledger (threshold 0.5, lagged, no fee or cap) with equity, buy-and-hold and drawdown."""
    return lg.add_curves(lg.report_ledger(scored_rows(spark, root)))


# --- DuckDB text -----------------------------------------------------------

ROWS_CTE = f"""{PRIMARY_BARS_CTE},{SCORES_CTE},
rets AS (
  SELECT symbol, trade_date, close,
         close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1 AS ret,
         lead(close, 1) OVER (PARTITION BY symbol ORDER BY trade_date) > close AS up1,
         lead(close, 3) OVER (PARTITION BY symbol ORDER BY trade_date) > close AS up3
  FROM settled
),
rows_ AS (
  SELECT s.model_tag, s.symbol, s.trade_date, s.pred_prob, r.close, r.ret,
         CASE WHEN CASE WHEN s.model_tag LIKE '%\\_h1\\_%' ESCAPE '\\' THEN r.up1 ELSE r.up3 END THEN 1 ELSE 0 END AS target
  FROM scores s JOIN rets r ON s.symbol = r.symbol AND s.trade_date = r.trade_date
)"""

SER = "OVER (PARTITION BY model_tag, symbol ORDER BY trade_date)"
SER_RUN = "OVER (PARTITION BY model_tag, symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def _clip_sql(x: str, lo: str, hi: str) -> str:
    return f"CASE WHEN {x} < {lo} THEN {lo} WHEN {x} > {hi} THEN {hi} ELSE {x} END"


# Equity compounds row by row (a recursive step), as a running product does.
_REPORT_CTE = f"""{ROWS_CTE},
rep0 AS (
  SELECT *, CAST(lag(CASE WHEN pred_prob > 0.5 THEN 1 ELSE 0 END) {SER} AS DOUBLE) AS position FROM rows_
),
rep1 AS (
  SELECT *, row_number() OVER (PARTITION BY model_tag, symbol ORDER BY trade_date) AS rn
  FROM (SELECT *, position * ret AS x FROM rep0 WHERE position * ret IS NOT NULL)
),
rep2 AS (
  SELECT model_tag, symbol, rn, 1 + x AS equity, 1 + ret AS buy_hold, 1 + x AS peak FROM rep1 WHERE rn = 1
  UNION ALL
  SELECT r.model_tag, r.symbol, r.rn, q.equity * (1 + r.x), q.buy_hold * (1 + r.ret),
         greatest(q.peak, q.equity * (1 + r.x))
  FROM rep2 q JOIN rep1 r ON r.model_tag = q.model_tag AND r.symbol = q.symbol AND r.rn = q.rn + 1
),
report AS (
  SELECT r.*, q.equity, q.buy_hold, (q.equity - q.peak) / NULLIF(q.peak, 0) AS drawdown
  FROM rep1 r JOIN rep2 q USING (model_tag, symbol, rn)
)"""


def dedupe_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """One probability per (model_tag, symbol, trade_date): re-sends dropped, the latest re-score kept, invalid values NULL."""
    raw = read_table(spark, root, "model_scores")
    out = settle_scores(raw, extra={"versions": F.count_distinct("score_id")})
    return out.select(*ROW_KEY, "score_id", "pred_prob", "scored_at", "versions")


DEDUPE_MODEL_SCORES_SQL = f"""WITH {SCORES_CTE},
v AS (SELECT model_tag, symbol, trade_date, CAST(count(DISTINCT score_id) AS BIGINT) AS versions
      FROM model_scores GROUP BY ALL)
SELECT s.model_tag, s.symbol, s.trade_date, s.score_id, s.pred_prob, s.scored_at, v.versions
FROM scores s JOIN v USING (model_tag, symbol, trade_date)"""


def threshold_signals(spark: SparkSession, root: str, threshold: float = 0.55) -> DataFrame:
    """Long-or-flat signal per settled probability, strictly above the threshold."""
    return lg.threshold_signal(settled_scores(spark, root), threshold).select(*ROW_KEY, "pred_prob", "pred_signal")


THRESHOLD_SIGNALS_SQL = f"""WITH {SCORES_CTE}
SELECT model_tag, symbol, trade_date, pred_prob, CAST(CASE WHEN pred_prob > 0.55 THEN 1 ELSE 0 END AS INTEGER) AS pred_signal
FROM scores"""


def signal_distribution(spark: SparkSession, root: str, threshold: float = 0.55) -> DataFrame:
    """Per model, settled scores counted by signal value."""
    return lg.signal_distribution(lg.threshold_signal(settled_scores(spark, root), threshold))


SIGNAL_DISTRIBUTION_SQL = f"""WITH {SCORES_CTE}
SELECT model_tag, CAST(CASE WHEN pred_prob > 0.55 THEN 1 ELSE 0 END AS INTEGER) AS pred_signal, CAST(count(*) AS BIGINT) AS rows
FROM scores GROUP BY ALL"""


def fixed_fraction_positions(spark: SparkSession, root: str, size: float = 0.2) -> DataFrame:
    """Each signal day sized at a fixed fraction of capital."""
    sig = lg.threshold_signal(settled_scores(spark, root), 0.55)
    return sz.fixed_position(sig, size).select(*ROW_KEY, "position")


FIXED_FRACTION_POSITIONS_SQL = f"""WITH {SCORES_CTE}
SELECT model_tag, symbol, trade_date, CASE WHEN pred_prob > 0.55 THEN 0.2 ELSE 0.0 END AS position FROM scores"""


def signal_ledger(spark: SparkSession, root: str, threshold: float = 0.55) -> DataFrame:
    """Daily long-or-flat ledger with lagged positions, trading costs and a daily loss cap."""
    rows = lg.threshold_signal(scored_rows(spark, root), threshold)
    return lg.ledger(rows).select(*ROW_KEY, "position", "trade_cost", "strategy_return")


SIGNAL_LEDGER_CTE = f"""{ROWS_CTE},
l0 AS (SELECT *, CAST(lag(CASE WHEN pred_prob > 0.55 THEN 1 ELSE 0 END) {SER} AS DOUBLE) AS position FROM rows_),
l1 AS (SELECT *, 0.0003 * abs(position - lag(position) {SER}) AS trade_cost FROM l0),
l2 AS (SELECT *, {_clip_sql('position * ret - trade_cost', '-0.05', '0.05')} AS strategy_return FROM l1)"""

SIGNAL_LEDGER_SQL = f"""WITH {SIGNAL_LEDGER_CTE}
SELECT model_tag, symbol, trade_date, position, trade_cost, strategy_return FROM l2 WHERE strategy_return IS NOT NULL"""


def backtest_threshold_sweep(spark: SparkSession, root: str, thresholds=(0.5, 0.52, 0.55, 0.58)) -> DataFrame:
    """Per model and symbol, the sweep ledger at several thresholds, with the best threshold marked."""
    keys = (*SERIES, "threshold")
    ledgers = lg.sweep_ledgers(scored_rows(spark, root), thresholds)
    summary = mt.sweep_summary(ledgers, keys)
    best = mt.mark_best(summary, SERIES, "threshold")
    return best.select(
        *keys, "days", "total_return", "annual_return", "sharpe", "max_drawdown", "win_rate", "trades", "best"
    )


SWEEP_LEDGER_CTE = f"""{ROWS_CTE},
t AS (SELECT unnest([0.5, 0.52, 0.55, 0.58]::DOUBLE[]) AS threshold),
s0 AS (
  SELECT r.*, t.threshold,
         CAST(lag(CASE WHEN pred_prob > t.threshold THEN 1 ELSE 0 END)
              OVER (PARTITION BY model_tag, symbol, t.threshold ORDER BY trade_date) AS DOUBLE) AS position
  FROM rows_ r, t
),
s1 AS (SELECT *, 0.0003 * abs(position - lag(position) OVER (PARTITION BY model_tag, symbol, threshold ORDER BY trade_date)) AS cost FROM s0),
s2 AS (SELECT *, {_clip_sql('position * ret - cost', '-0.05', '0.05')} AS x FROM s1)"""

BACKTEST_THRESHOLD_SWEEP_SQL = f"""WITH {SWEEP_LEDGER_CTE},
s3 AS (
  SELECT *, sum(x) OVER (PARTITION BY model_tag, symbol, threshold ORDER BY trade_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cs
  FROM s2 WHERE x IS NOT NULL
),
s4 AS (
  SELECT *, cs - max(cs) OVER (PARTITION BY model_tag, symbol, threshold ORDER BY trade_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dd
  FROM s3
),
agg AS (
  SELECT model_tag, symbol, threshold, CAST(count(*) AS BIGINT) AS days, product(1 + x) - 1 AS total_return,
         CASE WHEN stddev_samp(x) > 0 THEN sqrt(252) * avg(x) / stddev_samp(x) END AS sharpe,
         min(dd) AS max_drawdown, avg(CASE WHEN x > 0 THEN 1.0 ELSE 0.0 END) AS win_rate,
         CAST(count(*) FILTER (WHERE cost > 0) AS BIGINT) AS trades
  FROM s4 GROUP BY model_tag, symbol, threshold
)
SELECT model_tag, symbol, threshold, days, total_return, pow(1 + total_return, 252.0 / days) - 1 AS annual_return,
       sharpe, max_drawdown, win_rate, trades,
       (row_number() OVER (PARTITION BY model_tag, symbol ORDER BY round(sharpe, 2) DESC NULLS LAST, threshold) = 1
        AND sharpe IS NOT NULL) AS best
FROM agg"""


def write_return_tables(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Write the report's daily ``curves`` and, from them, each series' ``histogram`` and ``moments``. Returns their folder."""
    base = out or work_path(spark, "strategy_report", fresh=True)
    curves = report_curves(spark, root).select(*ROW_KEY, "strategy_return", "equity", "buy_hold", "drawdown")
    curves.write.parquet(f"{base}/curves")
    written = read_written(spark, f"{base}/curves", curves.schema)
    mt.return_histogram(written, SERIES).write.parquet(f"{base}/histogram")
    mt.return_moments(written, SERIES).write.parquet(f"{base}/moments")
    return base


def write_strategy_report(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Write all tables of the report: the return tables and ``importances``, the direction model's factors.

    The importances are those stored with the saved model, which is fitted
    first if there is none for these bars.
    """
    base = write_return_tables(spark, root, out)
    saved_importances(spark, root).write.parquet(f"{base}/importances")
    return base


def strategy_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Daily equity, buy-and-hold and drawdown curves per model and symbol, written with the report's other tables."""
    return spark.read.parquet(f"{write_strategy_report(spark, root)}/curves")


def strategy_report_histogram_moments(spark: SparkSession, root: str) -> DataFrame:
    """Fifty bins of each series' daily returns in percent, with their mean and spread, written with the curves."""
    base = write_return_tables(spark, root)
    moments = spark.read.parquet(f"{base}/moments")
    return spark.read.parquet(f"{base}/histogram").join(moments, list(SERIES))


STRATEGY_REPORT_HISTOGRAM_MOMENTS_SQL = f"""WITH RECURSIVE {_REPORT_CTE},
v AS (SELECT model_tag, symbol, 100 * x AS v FROM report),
r AS (
  SELECT model_tag, symbol, avg(v) AS mean_pct, stddev_samp(v) AS std_pct,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS a,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS z
  FROM v GROUP BY ALL
),
e AS (
  SELECT *, a + (bin - 1) * ((z - a) / 50) AS lo, CASE WHEN bin = 50 THEN z ELSE a + bin * ((z - a) / 50) END AS hi
  FROM r, (SELECT CAST(unnest(range(1, 51)) AS INTEGER) AS bin)
)
SELECT model_tag, symbol, bin, lo, hi,
       (SELECT count(*) FROM v WHERE v.model_tag = e.model_tag AND v.symbol = e.symbol
        AND v.v >= e.lo AND (v.v < e.hi OR e.bin = 50)) AS rows,
       mean_pct, std_pct
FROM e"""


STRATEGY_REPORT_TABLES_SQL = f"""WITH RECURSIVE {_REPORT_CTE}
SELECT model_tag, symbol, trade_date, x AS strategy_return, equity, buy_hold, drawdown FROM report"""


def drawdown_diagnostic(spark: SparkSession, root: str) -> DataFrame:
    """Per model and symbol: equity range, worst drawdown, its spread, and days at or below levels."""
    return mt.relative_drawdown_summary(report_curves(spark, root), SERIES)


DRAWDOWN_DIAGNOSTIC_SQL = f"""WITH RECURSIVE {_REPORT_CTE}
SELECT model_tag, symbol, CAST(count(*) AS BIGINT) AS days, max(equity) AS max_equity, min(equity) AS min_equity,
       min(drawdown) AS worst_drawdown, stddev_pop(drawdown) AS drawdown_std,
       CAST(count(*) FILTER (WHERE drawdown = 0) AS BIGINT) AS days_at_zero,
       CAST(count(*) FILTER (WHERE drawdown < -0.01) AS BIGINT) AS days_below_1pct,
       CAST(count(*) FILTER (WHERE drawdown < -0.05) AS BIGINT) AS days_below_5pct,
       bool_and(drawdown = 0) AS never_drew_down
FROM report GROUP BY model_tag, symbol"""


def drawdown_dates(spark: SparkSession, root: str, below: float = -0.01, n: int = 10) -> DataFrame:
    """Per model and symbol, the earliest dates whose drawdown is below -1%."""
    hits = mt.first_dates_below(report_curves(spark, root), SERIES, below, n)
    return hits.select(*SERIES, F.col("rank").cast("int").alias("rank"), "trade_date", "drawdown")


DRAWDOWN_DATES_SQL = f"""WITH RECURSIVE {_REPORT_CTE}
SELECT model_tag, symbol, CAST(rk AS INTEGER) AS rank, trade_date, drawdown FROM (
  SELECT *, row_number() OVER (PARTITION BY model_tag, symbol ORDER BY trade_date) AS rk
  FROM report WHERE drawdown < -0.01) WHERE rk <= 10"""


def return_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Per model, a histogram of daily report-ledger returns in percent, empty bins kept."""
    return mt.return_histogram(report_curves(spark, root), ("model_tag",), bins=bins)


RETURN_HISTOGRAM_SQL = f"""WITH RECURSIVE {_REPORT_CTE},
v AS (SELECT model_tag, 100 * x AS v FROM report),
rng AS (
  SELECT model_tag, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM v GROUP BY model_tag
),
rw AS (SELECT *, (hi - lo) / 50 AS w FROM rng),
g0 AS (SELECT v.v, rw.*, least(greatest(CAST(floor((v.v - lo) / w) AS INTEGER) + 1, 1), 50) AS b
       FROM v JOIN rw USING (model_tag)),
g1 AS (SELECT *, CASE WHEN v < (CASE WHEN b - 1 = 50 THEN hi ELSE lo + (b - 1) * w END) THEN b - 1 ELSE b END AS b1 FROM g0),
g2 AS (SELECT *, CASE WHEN v >= (CASE WHEN b1 = 50 THEN hi ELSE lo + b1 * w END) AND b1 < 50 THEN b1 + 1 ELSE b1 END AS b2 FROM g1),
counts AS (SELECT model_tag, b2 AS bin, count(*) AS c FROM g2 GROUP BY ALL),
grid AS (SELECT rw.*, CAST(b.bin AS INTEGER) AS bin FROM rw, range(1, 51) b(bin))
SELECT grid.model_tag, grid.bin, CASE WHEN grid.bin - 1 = 50 THEN hi ELSE lo + (grid.bin - 1) * w END AS lo,
       CASE WHEN grid.bin = 50 THEN hi ELSE lo + grid.bin * w END AS hi, CAST(coalesce(c, 0) AS BIGINT) AS rows
FROM grid LEFT JOIN counts ON grid.model_tag = counts.model_tag AND grid.bin = counts.bin"""


def return_moments(spark: SparkSession, root: str) -> DataFrame:
    """Per model and symbol, mean and sample std of daily report-ledger returns in percent."""
    return mt.return_moments(report_curves(spark, root), SERIES)


RETURN_MOMENTS_SQL = f"""WITH RECURSIVE {_REPORT_CTE}
SELECT model_tag, symbol, avg(100 * x) AS mean_pct, stddev_samp(100 * x) AS std_pct FROM report GROUP BY ALL"""


def _kelly_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    rows = labelled_rows(spark, root)
    return rows, sz.kelly_parameters(rows)


def kelly_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Per model and symbol: hit rate, payoff ratio and the capped Kelly fraction from scored history."""
    return _kelly_inputs(spark, root)[1]


_KELLY_CTE = f"""{ROWS_CTE},
kp0 AS (
  SELECT model_tag, symbol,
         avg(CASE WHEN (CASE WHEN pred_prob > 0.5 THEN 1 ELSE 0 END) = target THEN 1.0 ELSE 0.0 END) AS p,
         coalesce(avg(ret) FILTER (WHERE pred_prob > 0.5 AND ret > 0), 0.01) AS w,
         coalesce(abs(avg(ret) FILTER (WHERE pred_prob <= 0.5 AND ret < 0)), 0.01) AS l
  FROM rows_ WHERE pred_prob IS NOT NULL GROUP BY model_tag, symbol
),
kp AS (
  SELECT model_tag, symbol, p, w / l AS b,
         {_clip_sql('(p * (w / l) - (1 - p)) / (w / l)', '0.0', '0.3')} AS fraction
  FROM kp0
)"""

KELLY_PARAMETERS_SQL = f"WITH {_KELLY_CTE}\nSELECT model_tag, symbol, p, b, fraction FROM kp"


def kelly_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each signal day sized by the Kelly fraction of its model and symbol."""
    params = _kelly_inputs(spark, root)[1]
    sig = lg.threshold_signal(settled_scores(spark, root), 0.55)
    return sz.kelly_position(sig, params).select(*ROW_KEY, "position")


KELLY_POSITIONS_SQL = f"""WITH {_KELLY_CTE}
SELECT s.model_tag, s.symbol, s.trade_date, CASE WHEN s.pred_prob > 0.55 THEN 1.0 ELSE 0.0 END * kp.fraction AS position
FROM scores s LEFT JOIN kp ON s.model_tag = kp.model_tag AND s.symbol = kp.symbol"""


def volatility_target_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each signal day scaled to a 2% volatility target, capped at 30%."""
    rows = lg.threshold_signal(scored_rows(spark, root), 0.55)
    return sz.volatility_position(rows).select(*ROW_KEY, "position")


_VOL_CTE = f"""v0 AS (
  SELECT *, CASE WHEN pred_prob > 0.55 THEN 1.0 ELSE 0.0 END AS sig,
         CASE WHEN count(ret) OVER (PARTITION BY model_tag, symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
              THEN stddev_samp(ret) OVER (PARTITION BY model_tag, symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS vol
  FROM rows_
),
v1 AS (
  SELECT *, CASE WHEN vol = 0 THEN CASE WHEN sig > 0 THEN 0.3 END
                 ELSE {_clip_sql('sig * 0.2 * 0.02 / vol', '0.0', '0.3')} END AS position
  FROM v0
)"""

VOLATILITY_TARGET_POSITIONS_SQL = f"""WITH {ROWS_CTE},{_VOL_CTE}
SELECT model_tag, symbol, trade_date, position FROM v1"""


def compare_position_sizing(spark: SparkSession, root: str) -> DataFrame:
    """Per model and symbol, fixed, Kelly and volatility-target sizing on the same signals."""
    rows, params = _kelly_inputs(spark, root)
    rows = lg.threshold_signal(rows, 0.55)
    out = sz.compare_sizing(rows, params)
    return out.select(*SERIES, "sizing", "total_return", "annual_return", "sharpe", "max_drawdown", "avg_position")


COMPARE_POSITION_SIZING_SQL = f"""WITH {_KELLY_CTE},{_VOL_CTE},
pos AS (
  SELECT v1.model_tag, v1.symbol, v1.trade_date, v1.ret, 'fixed' AS sizing, v1.sig * 0.2 AS position FROM v1
  UNION ALL
  SELECT v1.model_tag, v1.symbol, v1.trade_date, v1.ret, 'kelly', v1.sig * kp.fraction FROM v1
  LEFT JOIN kp ON v1.model_tag = kp.model_tag AND v1.symbol = kp.symbol
  UNION ALL
  SELECT v1.model_tag, v1.symbol, v1.trade_date, v1.ret, 'vol', v1.position FROM v1
),
c0 AS (
  SELECT *, 0.0003 * abs(position - lag(position) OVER (PARTITION BY model_tag, symbol, sizing ORDER BY trade_date)) AS cost
  FROM pos
),
c1 AS (SELECT *, {_clip_sql('position * ret - cost', '-0.05', '0.05')} AS x FROM c0),
c2 AS (
  SELECT *, product(1 + x) OVER (PARTITION BY model_tag, symbol, sizing ORDER BY trade_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eq
  FROM c1 WHERE x IS NOT NULL
),
c3 AS (
  SELECT *, (eq - max(eq) OVER (PARTITION BY model_tag, symbol, sizing ORDER BY trade_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
            / max(eq) OVER (PARTITION BY model_tag, symbol, sizing ORDER BY trade_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dd
  FROM c2
),
perf AS (
  SELECT model_tag, symbol, sizing, product(1 + x) - 1 AS total_return, count(*) AS n,
         CASE WHEN stddev_samp(x) > 0 THEN sqrt(252) * avg(x) / stddev_samp(x) ELSE 0.0 END AS sharpe,
         min(dd) AS max_drawdown
  FROM c3 GROUP BY ALL
),
ap AS (SELECT model_tag, symbol, sizing, avg(position) AS avg_position FROM pos GROUP BY ALL)
SELECT p.model_tag, p.symbol, p.sizing, total_return, pow(1 + total_return, 252.0 / n) - 1 AS annual_return,
       sharpe, max_drawdown, avg_position
FROM perf p LEFT JOIN ap USING (model_tag, symbol, sizing)"""


def _accuracy_rows(spark: SparkSession, root: str) -> DataFrame:
    """Scores with a probability on settled bars, with the realized direction over the tag's horizon."""
    rows = labelled_rows(spark, root).filter(F.col("pred_prob").isNotNull())
    return rows.withColumn("hit", ((F.col("pred_prob") > 0.5).cast("int") == F.col("target")).cast("double"))


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the share of scored bars whose predicted direction matched the realized one."""
    rows = _accuracy_rows(spark, root)
    return rows.groupBy("model_tag").agg(F.count(F.lit(1)).alias("rows"), F.avg("hit").alias("accuracy"))


_ACCURACY_CTE = f"""{PRIMARY_BARS_CTE},{SCORES_CTE},
lab AS (
  SELECT symbol, trade_date,
         CASE WHEN lead(close, 1) OVER (PARTITION BY symbol ORDER BY trade_date) > close THEN 1 ELSE 0 END AS t1,
         CASE WHEN lead(close, 3) OVER (PARTITION BY symbol ORDER BY trade_date) > close THEN 1 ELSE 0 END AS t3
  FROM settled
),
acc AS (
  SELECT s.model_tag, s.trade_date,
         CASE WHEN (CASE WHEN s.pred_prob > 0.5 THEN 1 ELSE 0 END)
                   = (CASE WHEN s.model_tag LIKE '%\\_h1\\_%' ESCAPE '\\' THEN l.t1 ELSE l.t3 END) THEN 1.0 ELSE 0.0 END AS hit
  FROM scores s JOIN lab l ON s.symbol = l.symbol AND s.trade_date = l.trade_date
  WHERE s.pred_prob IS NOT NULL
)"""

PREDICTION_ACCURACY_SQL = f"""WITH {_ACCURACY_CTE}
SELECT model_tag, CAST(count(*) AS BIGINT) AS rows, avg(hit) AS accuracy FROM acc GROUP BY model_tag"""


def cv_summary(spark: SparkSession, root: str, k: int = 5, limit: float = 0.03) -> DataFrame:
    """Per model, accuracy on ``k`` consecutive date folds of its scores, their mean, population std and stability."""
    rows = _accuracy_rows(spark, root)
    pos = date_positions(rows, "trade_date", keys=("model_tag",))
    # Fold f holds positions [(f-1) N div k, f N div k), i.e. f = ceil((p + 1) k / N).
    fold = F.floor(((F.col("p") + 1) * k + F.col("n") - 1) / F.col("n")).cast("int")
    folds = pos.select("model_tag", "trade_date", fold.alias("fold"))
    per_fold = rows.join(folds, on=["model_tag", "trade_date"]).groupBy("model_tag", "fold").agg(F.avg("hit").alias("acc"))
    out = per_fold.groupBy("model_tag").agg(F.avg("acc").alias("fold_mean"), F.stddev_pop("acc").alias("fold_std"))
    return out.withColumn("stable", F.col("fold_std") < limit)


CV_SUMMARY_SQL = f"""WITH {_ACCURACY_CTE},
d AS (
  SELECT model_tag, trade_date, row_number() OVER (PARTITION BY model_tag ORDER BY trade_date) - 1 AS p,
         count(*) OVER (PARTITION BY model_tag) AS n
  FROM (SELECT DISTINCT model_tag, trade_date FROM acc)
),
f AS (SELECT model_tag, trade_date, CAST(((p + 1) * 5 + n - 1) // n AS INTEGER) AS fold FROM d),
pf AS (SELECT a.model_tag, f.fold, avg(hit) AS acc FROM acc a JOIN f USING (model_tag, trade_date) GROUP BY ALL)
SELECT model_tag, avg(acc) AS fold_mean, stddev_pop(acc) AS fold_std, stddev_pop(acc) < 0.03 AS stable
FROM pf GROUP BY model_tag"""


def approx_panel_signal_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per model and date, approximate deciles and median of settled probabilities across symbols.

    The quantile sketch merges partial results from every task, so a date
    with many symbols never gathers in one place.
    """
    scores = settled_scores(spark, root).filter(F.col("pred_prob").isNotNull())
    q = F.percentile_approx("pred_prob", [0.1, 0.5, 0.9], accuracy)
    out = scores.groupBy("model_tag", "trade_date").agg(q.alias("_q"), F.count(F.lit(1)).alias("rows"))
    return out.select(
        "model_tag", "trade_date", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"), "rows"
    )
