"""Settled inputs shared by the jobs, and the matching DuckDB text.

The SQL fragments restate each settled input independently so that tests can
check a job end to end against DuckDB on the same landing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators.settle import settle_bars, settle_scores
from barflow.sources.tables import read_table


def primary_bars(spark: SparkSession, root: str, *values: str) -> DataFrame:
    """Settled primary-feed bars: one per (symbol, trade_date), with all values or only those named."""
    wanted = {"values": values} if values else {}
    return settle_bars(read_table(spark, root, "price_bars"), feed="primary", **wanted)


def all_feed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Settled bars of every feed: one per (feed, symbol, trade_date)."""
    return settle_bars(read_table(spark, root, "price_bars"), feed=None)


def settled_scores(spark: SparkSession, root: str) -> DataFrame:
    """Settled model probabilities: one per (model_tag, symbol, trade_date)."""
    return settle_scores(read_table(spark, root, "model_scores"))


def _finite_sql(c: str) -> str:
    return f"CASE WHEN isfinite({c}) THEN {c} END AS {c}"


# Settled primary bars with a 0-based row number i per symbol (DuckDB).
PRIMARY_BARS_CTE = f"""
settled AS (
  SELECT symbol, trade_date, bar_id, received_at,
         {_finite_sql('open')}, {_finite_sql('high')}, {_finite_sql('low')},
         {_finite_sql('close')}, {_finite_sql('volume')}
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                                     ORDER BY received_at DESC, bar_id DESC) AS rn
        FROM price_bars WHERE feed = 'primary')
  WHERE rn = 1
),
bars AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS i FROM settled
)"""

# Settled bars of both feeds (DuckDB).
ALL_FEED_BARS_CTE = f"""
settled_all AS (
  SELECT feed, symbol, trade_date, bar_id, received_at,
         {_finite_sql('open')}, {_finite_sql('high')}, {_finite_sql('low')},
         {_finite_sql('close')}, {_finite_sql('volume')}
  FROM (SELECT *, row_number() OVER (PARTITION BY feed, symbol, trade_date
                                     ORDER BY received_at DESC, bar_id DESC) AS rn
        FROM price_bars)
  WHERE rn = 1
)"""

# Settled scores (DuckDB).
SCORES_CTE = """
scores AS (
  SELECT model_tag, symbol, trade_date, score_id, scored_at,
         CASE WHEN NOT isnan(pred_prob) AND pred_prob BETWEEN 0 AND 1 THEN pred_prob END AS pred_prob
  FROM (SELECT *, row_number() OVER (PARTITION BY model_tag, symbol, trade_date
                                     ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM model_scores)
  WHERE rn = 1
)"""
