"""Questions about a strategy beyond its daily ledger: its trades, its years, a whole portfolio, and what was known in time.

All jobs start from the ledger of :mod:`barflow.plans.signal_queries` at its
defaults (threshold 0.55, fee 0.0003, daily cap 0.05). The ``*_SQL`` constants
restate the jobs for DuckDB.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions import clip, ratio, running, series_window
from barflow.operators import ledger as lg
from barflow.operators.metrics import sharpe_ratio, total_return
from barflow.operators.settle import SCORE_KEY, settle_latest, valid_probability
from barflow.plans.signal_queries import ROWS_CTE, SERIES, SIGNAL_LEDGER_CTE, SWEEP_LEDGER_CTE, labelled_rows, scored_rows
from barflow.sources.tables import read_table

BANDS = 20


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return lg.ledger(lg.threshold_signal(scored_rows(spark, root), 0.55))


def round_trip_trades(spark: SparkSession, root: str) -> DataFrame:
    """Every trade of each model and symbol: first and last day in the market, days, and return after costs.

    A trade is a run of ledger rows with a position. The row after it bears the
    cost of leaving and counts for the return; without one the trade is open.
    """
    w = series_window(SERIES)
    held = F.col("position") == 1
    before = F.coalesce(F.lag("position").over(w), F.lit(0.0))
    rows = _ledger(spark, root).withColumns({"held": held, "entered": (held & (before != 1)).cast("int"), "left": ~held & (before == 1)})
    rows = rows.withColumn("trade", F.sum("entered").over(running(w))).filter("held or left")
    day = F.when(F.col("held"), F.col("trade_date"))
    trades = rows.groupBy(*SERIES, "trade").agg(
        F.min(day).alias("entry_date"),
        F.max(day).alias("last_date"),
        F.count(day).alias("days"),
        total_return().alias("net_return"),
        (~F.bool_or("left")).alias("still_open"),
    )
    return trades.drop("trade")


ROUND_TRIP_TRADES_SQL = f"""WITH {SIGNAL_LEDGER_CTE},
kept AS (
  SELECT *, row_number() OVER (PARTITION BY model_tag, symbol ORDER BY trade_date) AS n,
         lead(strategy_return) OVER (PARTITION BY model_tag, symbol ORDER BY trade_date) AS next_return
  FROM l2 WHERE strategy_return IS NOT NULL
),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY model_tag, symbol ORDER BY trade_date) AS run FROM kept WHERE position = 1
)
SELECT model_tag, symbol, min(trade_date) AS entry_date, max(trade_date) AS last_date, count(*) AS days,
       product(1 + strategy_return) * (1 + coalesce(arg_max(coalesce(next_return, 0), trade_date), 0)) - 1 AS net_return,
       max(trade_date) = max(max(trade_date)) OVER (PARTITION BY model_tag, symbol)
         AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.model_tag = runs.model_tag AND k.symbol = runs.symbol AND k.trade_date > max(runs.trade_date)) AS still_open
FROM runs GROUP BY model_tag, symbol, run"""


def portfolio_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per model and day, all its symbols as one equally weighted portfolio: return, equity and drawdown after costs.

    Symbols are averaged by day before anything is compounded, so the running
    product sees one row for each trading day, however many symbols there are.
    """
    days = _ledger(spark, root).groupBy("model_tag", "trade_date").agg(
        F.count("*").alias("symbols"), F.count_if(F.col("position") == 1).alias("held"), F.avg("strategy_return").alias("portfolio_return")
    )
    run = running(series_window(("model_tag",)))
    days = days.withColumn("equity", F.product(1 + F.col("portfolio_return")).over(run))
    peak = F.max("equity").over(run)
    return days.withColumn("drawdown", ratio(F.col("equity") - peak, peak))


PORTFOLIO_BACKTEST_SQL = f"""WITH {SIGNAL_LEDGER_CTE},
days AS (
  SELECT model_tag, trade_date, count(*) AS symbols, count(*) FILTER (WHERE position = 1) AS held, avg(strategy_return) AS portfolio_return
  FROM l2 WHERE strategy_return IS NOT NULL GROUP BY ALL
),
curve AS (SELECT *, product(1 + portfolio_return) OVER (PARTITION BY model_tag ORDER BY trade_date) AS equity FROM days)
SELECT *, equity / max(equity) OVER (PARTITION BY model_tag ORDER BY trade_date) - 1 AS drawdown FROM curve"""


def performance_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per model, symbol and calendar year, the strategy's return after costs beside buy-and-hold over the same days."""
    return _ledger(spark, root).groupBy(*SERIES, F.year("trade_date").alias("year")).agg(
        F.count("*").alias("days"),
        F.count_if(F.col("position") == 1).alias("days_held"),
        total_return().alias("total_return"),
        total_return("return").alias("buy_hold_return"),
    )


PERFORMANCE_BY_YEAR_SQL = f"""WITH {SIGNAL_LEDGER_CTE}
SELECT model_tag, symbol, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS days, count(*) FILTER (WHERE position = 1) AS days_held,
       product(1 + strategy_return) - 1 AS total_return, product(1 + ret) - 1 AS buy_hold_return
FROM l2 WHERE strategy_return IS NOT NULL GROUP BY ALL"""


def known_signals(rows: DataFrame, versions: DataFrame, threshold: float = 0.55) -> DataFrame:
    """Add ``known_signal``: the row's signal as it stood before the day of the series' next row began (UTC).

    ``versions`` has every score ever exported. Of those of the row's day that
    had arrived by then the latest counts; none, or an invalid one, is no signal.
    """
    due = rows.withColumn("_next", F.lead("trade_date").over(series_window(SERIES)))
    in_time = versions.join(due.select(*SCORE_KEY, "_next"), list(SCORE_KEY)).filter(
        F.unix_micros("scored_at") < F.unix_date("_next").cast("long") * 86_400_000_000
    )
    known = settle_latest(in_time, SCORE_KEY, ("scored_at", "score_id"), ("pred_prob",))
    known = known.select(*SCORE_KEY, lg.signal_column(valid_probability("pred_prob"), threshold).alias("known_signal"))
    return due.drop("_next").join(known, list(SCORE_KEY), "left").fillna(0, ["known_signal"])


def point_in_time_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per model and symbol, the return on final scores beside the return on scores that had arrived before each day.

    A large gap means that the backtest profits from scores that were late or
    revised afterwards.
    """
    rows = lg.threshold_signal(scored_rows(spark, root), 0.55)
    rows = known_signals(rows, read_table(spark, root, "model_scores"))
    known = ("known_position", "known_cost", "known_return")
    both = lg.add_ledger_columns(lg.add_ledger_columns(rows), signal="known_signal", names=known).filter(F.col("strategy_return").isNotNull())
    return both.groupBy(*SERIES).agg(
        F.count("*").alias("days"),
        total_return().alias("settled_return"),
        total_return("known_return").alias("known_return"),
        F.count_if(F.col("position") != F.col("known_position")).alias("changed_days"),
    )


POINT_IN_TIME_BACKTEST_SQL = f"""WITH {SIGNAL_LEDGER_CTE},
due AS (SELECT *, lag(trade_date) OVER (PARTITION BY model_tag, symbol ORDER BY trade_date) AS previous FROM l2),
arrived AS (
  SELECT d.model_tag, d.symbol, d.trade_date, arg_max(struct_pack(p := m.pred_prob), struct_pack(a := m.scored_at, b := m.score_id)).p AS p
  FROM due d JOIN model_scores m ON m.model_tag = d.model_tag AND m.symbol = d.symbol AND m.trade_date = d.previous
   AND m.scored_at < CAST(d.trade_date AS TIMESTAMP)
  GROUP BY ALL
),
k0 AS (
  SELECT d.*, CASE WHEN previous IS NULL THEN NULL WHEN NOT isnan(p) AND p > 0.55 AND p <= 1 THEN 1.0 ELSE 0.0 END AS known
  FROM due d LEFT JOIN arrived USING (model_tag, symbol, trade_date)
),
k1 AS (SELECT *, known * ret - 0.0003 * abs(known - lag(known) OVER (PARTITION BY model_tag, symbol ORDER BY trade_date)) AS y FROM k0)
SELECT model_tag, symbol, count(*) AS days, product(1 + strategy_return) - 1 AS settled_return,
       product(1 + greatest(least(y, 0.05), -0.05)) - 1 AS known_return, count(*) FILTER (WHERE position <> known) AS changed_days
FROM k1 WHERE strategy_return IS NOT NULL GROUP BY ALL"""


def _band(p: Column) -> Column:
    """Band ``b`` holds ``b / 20 <= p < (b + 1) / 20``, the last one also 1, whatever ``20 p`` is rounded to."""
    guess = F.least(F.floor(p * BANDS), F.lit(BANDS - 1)).cast("int")
    return guess - (p < guess / BANDS).cast("int") + ((p >= (guess + 1) / BANDS) & (guess < BANDS - 1)).cast("int")


def probability_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per model and probability band, the mean predicted probability of a rise beside the share of real rises."""
    rows = labelled_rows(spark, root).filter(F.col("pred_prob").isNotNull())
    return rows.groupBy("model_tag", _band(F.col("pred_prob")).alias("band")).agg(
        F.count("*").alias("rows"), F.avg("pred_prob").alias("mean_prob"), F.avg("target").alias("up_share")
    )


PROBABILITY_CALIBRATION_SQL = f"""WITH {ROWS_CTE},
edges AS (SELECT CAST(unnest(range(20)) AS INTEGER) AS band)
SELECT model_tag, band, count(*) AS rows, avg(pred_prob) AS mean_prob, avg(target) AS up_share
FROM rows_ JOIN edges ON pred_prob >= band / 20.0::DOUBLE AND (pred_prob < (band + 1) / 20.0::DOUBLE OR band = 19)
GROUP BY ALL"""


def threshold_holdout(spark: SparkSession, root: str, early: float = 0.8, default: float = 0.55) -> DataFrame:
    """Per model and symbol, the threshold that was best over the first days, and what it earned over the rest, after costs.

    A threshold chosen and judged on the same days looks better than it is. The
    ledgers run on across the border, so a position is carried over. Series
    with a single ledger row have nothing to choose from and are left out.
    """
    key = (*SERIES, "threshold")
    place, rows = F.row_number().over(series_window(key)), F.count(F.lit(1)).over(Window.partitionBy(*key))
    days = lg.sweep_ledgers(scored_rows(spark, root)).withColumn("_early", place <= F.floor(F.lit(early) * rows))
    days = days.withColumns({name: F.when(side, F.col("strategy_return")) for name, side in (("_first", F.col("_early")), ("_rest", ~F.col("_early")))})
    results = days.groupBy(*key).agg(
        F.count("_first").alias("early_days"),
        F.count("_rest").alias("late_days"),
        sharpe_ratio("_first").alias("early_sharpe"),
        sharpe_ratio("_rest").alias("late_sharpe"),
        total_return("_rest").alias("late_return"),
    )

    def rank(sharpe: str) -> Column:
        """Highest first, then the lowest threshold; without any value the default comes first."""
        missing = F.col(sharpe).isNull()
        return F.struct(missing, -F.round(sharpe, 2), missing & (F.col("threshold") != default), "threshold")

    chosen = results.filter("early_days > 0").groupBy(*SERIES).agg(
        F.min_by(F.struct(*results.columns[2:]), rank("early_sharpe")).alias("_best"),
        F.when(F.count("late_sharpe") > 0, F.min_by("threshold", rank("late_sharpe"))).alias("_late"),
    )
    return chosen.select(*SERIES, "_best.*", (F.col("_best.threshold") == F.col("_late")).alias("still_best"))


THRESHOLD_HOLDOUT_SQL = f"""WITH {SWEEP_LEDGER_CTE},
placed AS (
  SELECT *, row_number() OVER (PARTITION BY model_tag, symbol, threshold ORDER BY trade_date) AS i,
         count(*) OVER (PARTITION BY model_tag, symbol, threshold) * 4 // 5 AS border
  FROM s2 WHERE x IS NOT NULL
),
judged AS (
  SELECT model_tag, symbol, threshold, count(*) FILTER (i <= border) AS early_days, count(*) FILTER (i > border) AS late_days,
         CASE WHEN stddev_samp(x) FILTER (i <= border) > 0 THEN sqrt(252) * avg(x) FILTER (i <= border) / stddev_samp(x) FILTER (i <= border) END AS early_sharpe,
         CASE WHEN stddev_samp(x) FILTER (i > border) > 0 THEN sqrt(252) * avg(x) FILTER (i > border) / stddev_samp(x) FILTER (i > border) END AS late_sharpe,
         product(1 + x) FILTER (i > border) - 1 AS late_return
  FROM placed GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_tag, symbol ORDER BY round(early_sharpe, 2) DESC NULLS LAST,
                               CASE WHEN early_sharpe IS NULL AND threshold = 0.55 THEN 0 ELSE 1 END, threshold) AS first_place,
         row_number() OVER (PARTITION BY model_tag, symbol ORDER BY round(late_sharpe, 2) DESC NULLS LAST, threshold) AS last_place,
         count(late_sharpe) OVER (PARTITION BY model_tag, symbol) AS known
  FROM judged WHERE early_days > 0
)
SELECT model_tag, symbol, threshold, early_days, late_days, early_sharpe, late_sharpe, late_return,
       CASE WHEN known > 0 THEN last_place = 1 END AS still_best
FROM ranked WHERE first_place = 1"""


def shifted_returns(position: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """What the positions earn when moved around the series as a ring, by every number of days from 0."""
    spectrum = np.fft.rfft(position) * np.conj(np.fft.rfft(gain))
    return np.fft.irfft(spectrum, len(gain))


def _timing(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("trade_date")
    position, gain = rows["position"].to_numpy(float), rows["gain"].to_numpy(float)
    own, moved = float(position @ gain), shifted_returns(position, gain)
    found = len(rows), int(position.sum()), own, moved.mean(), (moved >= own - 1e-9).mean()
    return pd.DataFrame([(*rows[list(SERIES)].iloc[0], *found)])


def timing_luck_test(spark: SparkSession, root: str, cap: float = 0.05) -> DataFrame:
    """Per model and symbol, how often the same positions, moved to other days, would have earned at least as much.

    A share near 0 speaks for timing, one near a half for luck. Fees are left
    out, since moving positions hardly changes them. A series has one row a
    trading day, so each is compared with all its shifts in one small group.
    """
    rows = _ledger(spark, root).select(*SERIES, "trade_date", "position", clip("return", -cap, cap).alias("gain"))
    return rows.groupBy(*SERIES).applyInPandas(
        _timing, "model_tag string, symbol string, days long, days_held long, timing_return double, expected_return double, luck_share double"
    )
