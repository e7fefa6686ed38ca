"""Bar cleaning, summaries, labels and time splits over settled bars.

Every job reads the landing tables below ``root``. The ``*_SQL`` constants
restate the jobs for DuckDB; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions import finite
from barflow.operators import cleaning as cl
from barflow.operators import labels as lb
from barflow.operators.cleaning import PRICES
from barflow.operators.settle import BAR_VALUES, settle_bars
from barflow.plans.inputs import ALL_FEED_BARS_CTE, PRIMARY_BARS_CTE, all_feed_bars, primary_bars
from barflow.sources.tables import read_table

KEY = ("symbol", "trade_date")
W = "OVER (PARTITION BY symbol ORDER BY trade_date)"
WHOLE = "OVER (PARTITION BY symbol)"


def _sql(body: str) -> str:
    return f"WITH {PRIMARY_BARS_CTE}\n{body}"


def drop_null_prices(spark: SparkSession, root: str) -> DataFrame:
    """Settled bars with every price present; a missing volume is kept."""
    return cl.drop_null_prices(primary_bars(spark, root, *BAR_VALUES)).select(*KEY, "open", "high", "low", "close", "volume")


DROP_NULL_PRICES_SQL = _sql(
    "SELECT symbol, trade_date, open, high, low, close, volume FROM bars "
    "WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"
)


def floor_prices(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and price column, lift values below 0.01 when the column holds a value <= 0."""
    return cl.floor_prices(primary_bars(spark, root, *PRICES)).select(*KEY, "open", "high", "low", "close")


FLOOR_PRICES_SQL = _sql(
    "SELECT symbol, trade_date, "
    + ", ".join(f"CASE WHEN min({c}) {WHOLE} <= 0 AND {c} < 0.01 THEN 0.01 ELSE {c} END AS {c}" for c in cl.PRICES)
    + " FROM bars"
)


def repair_high_low(spark: SparkSession, root: str, swap: bool = False) -> DataFrame:
    """Flatten bars whose high is below their low (or swap them)."""
    return cl.repair_high_low(primary_bars(spark, root, "high", "low"), swap=swap).select(*KEY, "high", "low")


REPAIR_HIGH_LOW_SQL = _sql("SELECT symbol, trade_date, CASE WHEN high < low THEN low ELSE high END AS high, low FROM bars")


def clamp_open_close(spark: SparkSession, root: str) -> DataFrame:
    """Force each bar's open and close into its low-to-high range."""
    return cl.clamp_open_close(primary_bars(spark, root, *PRICES)).select(*KEY, "open", "close")


CLAMP_OPEN_CLOSE_SQL = _sql(
    "SELECT symbol, trade_date, "
    + ", ".join(f"CASE WHEN {c} < low THEN low WHEN {c} > high THEN high ELSE {c} END AS {c}" for c in ("open", "close"))
    + " FROM bars"
)


def simple_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each bar's simple close-to-close return within its symbol."""
    return cl.add_simple_return(primary_bars(spark, root, "close")).select(*KEY, "return")


RETURN_SQL = f"close / NULLIF(lag(close) {W}, 0) - 1"

SIMPLE_RETURNS_SQL = _sql(f'SELECT symbol, trade_date, {RETURN_SQL} AS "return" FROM bars')


def winsorize_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's returns clipped to its mean +/- 3 sample std."""
    bars = cl.add_simple_return(primary_bars(spark, root, "close"))
    return cl.winsorize_returns(bars).select(*KEY, "return")


WINSORIZE_RETURNS_SQL = _sql(
    'SELECT symbol, trade_date, CASE WHEN s > 0 THEN CASE WHEN r < m - 3 * s THEN m - 3 * s '
    'WHEN r > m + 3 * s THEN m + 3 * s ELSE r END ELSE r END AS "return" '
    f"FROM (SELECT *, avg(r) {WHOLE} AS m, stddev_samp(r) {WHOLE} AS s "
    f"FROM (SELECT *, {RETURN_SQL} AS r FROM bars))"
)


def drop_extreme_returns(spark: SparkSession, root: str, limit: float = 0.10) -> DataFrame:
    """Bars whose simple return is strictly inside +/- ``limit``."""
    bars = cl.add_simple_return(primary_bars(spark, root, "close"))
    return cl.drop_extreme_returns(bars, limit).select(*KEY, "close", "return")


DROP_EXTREME_RETURNS_SQL = _sql(
    f'SELECT symbol, trade_date, close, r AS "return" FROM (SELECT *, {RETURN_SQL} AS r FROM bars) WHERE abs(r) < 0.10'
)


def clean_bar_panel(spark: SparkSession, root: str) -> DataFrame:
    """The full bar repair applied to every settled series."""
    return cl.clean_bars(primary_bars(spark, root, *BAR_VALUES)).select(*KEY, "open", "high", "low", "close", "volume", "return")


CLEAN_BAR_PANEL_SQL = _sql(
    """, kept AS (
  SELECT * FROM bars WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
), floored AS (
  SELECT symbol, trade_date, volume, """
    + ", ".join(f"CASE WHEN min({c}) {WHOLE} <= 0 AND {c} < 0.01 THEN 0.01 ELSE {c} END AS {c}" for c in cl.PRICES)
    + """ FROM kept
), repaired AS (
  SELECT symbol, trade_date, volume, open, CASE WHEN high < low THEN low ELSE high END AS high, low, close FROM floored
), clamped AS (
  SELECT symbol, trade_date, volume, high, low,
         CASE WHEN open < low THEN low WHEN open > high THEN high ELSE open END AS open,
         CASE WHEN close < low THEN low WHEN close > high THEN high ELSE close END AS close
  FROM repaired
), ret AS (
  SELECT *, """
    + RETURN_SQL
    + """ AS r FROM clamped
), stats AS (
  SELECT *, avg(r) OVER (PARTITION BY symbol) AS m, stddev_samp(r) OVER (PARTITION BY symbol) AS s FROM ret
)
SELECT symbol, trade_date, open, high, low, close, volume,
       CASE WHEN s > 0 THEN CASE WHEN r < m - 3 * s THEN m - 3 * s WHEN r > m + 3 * s THEN m + 3 * s ELSE r END
            ELSE r END AS "return"
FROM stats"""
)


def filter_date_range(spark: SparkSession, root: str, start: str = "2020-01-01", end: str | None = None) -> DataFrame:
    """Cleaned bars inside an inclusive date range; returns come from before the filter."""
    panel = cl.clean_bars(primary_bars(spark, root, *BAR_VALUES))
    return cl.filter_date_range(panel, start, end).select(*KEY, "close", "return")


FILTER_DATE_RANGE_SQL = (
    'SELECT symbol, trade_date, close, "return" FROM ('
    + CLEAN_BAR_PANEL_SQL
    + ") WHERE trade_date >= DATE '2020-01-01' AND trade_date <= current_date"
)


def bar_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and feed: settled bar count, date span and close range."""
    return cl.bar_summary(all_feed_bars(spark, root), keys=("feed", "symbol")).select(
        "feed", "symbol", "bars", "first_date", "last_date", "min_close", "max_close"
    )


BAR_SUMMARY_SQL = f"""WITH {ALL_FEED_BARS_CTE}
SELECT feed, symbol, CAST(count(*) AS BIGINT) AS bars, min(trade_date) AS first_date, max(trade_date) AS last_date,
       min(close) AS min_close, max(close) AS max_close
FROM settled_all GROUP BY feed, symbol"""


def edge_rows(spark: SparkSession, root: str, n: int = 5, last: bool = False) -> DataFrame:
    """Per symbol, the first (or last) n settled bars by date."""
    return cl.edge_rows(primary_bars(spark, root, "close"), n=n, last=last).select("symbol", "pos", "trade_date", "close")


EDGE_ROWS_SQL = _sql(
    "SELECT symbol, CAST(i + 1 AS INTEGER) AS pos, trade_date, close FROM bars WHERE i < 5"
)


def hot_contract_settlement(spark: SparkSession, root: str, symbol: str = "880001.XF") -> DataFrame:
    """One bar per (feed, trade_date) of one busy contract, from its provisional, final and corrected deliveries."""
    raw = read_table(spark, root, "price_bars").filter(F.col("symbol") == symbol)
    extra = {
        "snapshots": F.count(F.lit(1)),
        "_lo": F.min(finite("close")),
        "_hi": F.max(finite("close")),
    }
    out = settle_bars(raw, feed=None, extra=extra)
    return out.select(
        "feed",
        "trade_date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "snapshots",
        (F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False))).alias("revised"),
    )


HOT_CONTRACT_SETTLEMENT_SQL = f"""WITH {ALL_FEED_BARS_CTE},
counts AS (
  SELECT feed, trade_date, CAST(count(*) AS BIGINT) AS snapshots,
         coalesce(min(CASE WHEN isfinite(close) THEN close END) <> max(CASE WHEN isfinite(close) THEN close END), false) AS revised
  FROM price_bars WHERE symbol = '880001.XF' GROUP BY feed, trade_date
)
SELECT s.feed, s.trade_date, open, high, low, close, volume, c.snapshots, c.revised
FROM settled_all s JOIN counts c ON s.feed = c.feed AND s.trade_date = c.trade_date
WHERE s.symbol = '880001.XF'"""


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Settled primary and fallback bars side by side where both feeds cover a symbol and date."""
    bars = all_feed_bars(spark, root)
    p = bars.filter(F.col("feed") == "primary").select(*KEY, F.col("close").alias("cp"), F.col("volume").alias("vp"))
    f = bars.filter(F.col("feed") == "fallback").select(*KEY, F.col("close").alias("cf"), F.col("volume").alias("vf"))
    both = p.join(f, on=list(KEY), how="inner")
    return both.select(
        *KEY,
        F.col("cp").alias("close_primary"),
        F.col("cf").alias("close_fallback"),
        (F.col("cp") - F.col("cf")).alias("close_diff"),
        F.try_divide(F.col("vp"), F.col("vf")).alias("volume_ratio"),
    )


FEED_RECONCILIATION_SQL = f"""WITH {ALL_FEED_BARS_CTE}
SELECT p.symbol, p.trade_date, p.close AS close_primary, f.close AS close_fallback, p.close - f.close AS close_diff,
       p.volume / NULLIF(f.volume, 0) AS volume_ratio
FROM settled_all p JOIN settled_all f ON p.symbol = f.symbol AND p.trade_date = f.trade_date
WHERE p.feed = 'primary' AND f.feed = 'fallback'"""


def prefer_source_bars(spark: SparkSession, root: str, start: str = "2020-01-01", end: str | None = None) -> DataFrame:
    """Per symbol, the primary feed's bars in range if it has any, else the fallback's."""
    bars = all_feed_bars(spark, root)
    cond = F.col("trade_date") >= F.to_date(F.lit(start))
    if end is not None:
        cond = cond & (F.col("trade_date") <= F.to_date(F.lit(end)))
    in_range = bars.filter(cond)
    primary = in_range.filter(F.col("feed") == "primary")
    fallback = in_range.filter(F.col("feed") == "fallback")
    chosen = lb.prefer_source(primary, fallback)
    return chosen.select(*KEY, F.col("feed").alias("source"), "open", "high", "low", "close", "volume")


PREFER_SOURCE_BARS_SQL = f"""WITH {ALL_FEED_BARS_CTE},
r AS (SELECT * FROM settled_all WHERE trade_date >= DATE '2020-01-01'),
has_primary AS (SELECT DISTINCT symbol FROM r WHERE feed = 'primary')
SELECT symbol, trade_date, feed AS source, open, high, low, close, volume FROM r
WHERE (feed = 'primary') OR (feed = 'fallback' AND symbol NOT IN (SELECT symbol FROM has_primary))"""


def approx_return_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per symbol, approximate 1st, 5th, 50th, 95th and 99th percentiles of daily returns.

    ``percentile_approx`` keeps a bounded sketch per symbol and merges partial
    sketches across tasks, so a long history never gathers in one place.
    """
    bars = cl.add_simple_return(primary_bars(spark, root, "close"))
    probs = [0.01, 0.05, 0.5, 0.95, 0.99]
    q = F.percentile_approx("return", probs, accuracy)
    out = bars.filter(F.col("return").isNotNull()).groupBy("symbol").agg(q.alias("_q"))
    names = ["q01", "q05", "q50", "q95", "q99"]
    return out.select("symbol", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def direction_labels(spark: SparkSession, root: str, horizon: int = 3, drop_tail: bool = False) -> DataFrame:
    """1 if the close rises over the next ``horizon`` rows, else 0 (the tail is 0 unless dropped)."""
    return lb.direction_label(primary_bars(spark, root, "close"), horizon, drop_tail).select(*KEY, "target")


DIRECTION_LABELS_SQL = _sql(
    f"SELECT symbol, trade_date, CAST(CASE WHEN lead(close, 3) {W} > close THEN 1 ELSE 0 END AS INTEGER) AS target FROM bars"
)


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, bars labelled up and not up at a three-row horizon."""
    return lb.label_distribution(lb.direction_label(primary_bars(spark, root, "close"), 3))


LABEL_DISTRIBUTION_SQL = _sql(
    "SELECT symbol, CAST(sum(target) AS BIGINT) AS up, CAST(count(*) - sum(target) AS BIGINT) AS not_up FROM ("
    f"SELECT symbol, CASE WHEN lead(close, 3) {W} > close THEN 1 ELSE 0 END AS target FROM bars) GROUP BY symbol"
)


def chronological_split(spark: SparkSession, root: str, train: float = 0.8) -> DataFrame:
    """Per series, the first 80% of rows train and the rest test."""
    return lb.chronological_split(primary_bars(spark, root, "close"), train).select(*KEY, "split")


CHRONOLOGICAL_SPLIT_SQL = _sql(
    "SELECT symbol, trade_date, CASE WHEN i < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split "
    f"FROM (SELECT *, count(*) {WHOLE} AS n FROM bars)"
)


def pooled_date_split(spark: SparkSession, root: str, train: float = 0.8) -> DataFrame:
    """The whole panel split at one calendar date, so no symbol trains on another's test dates."""
    return lb.pooled_date_split(primary_bars(spark, root, "close"), train).select(*KEY, "split")


POOLED_DATE_SPLIT_SQL = _sql(
    """, d AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) - 1 AS p, count(*) OVER () AS n
           FROM (SELECT DISTINCT trade_date FROM bars)),
cut AS (SELECT trade_date AS c FROM d WHERE p = CAST(floor(0.8 * n) AS BIGINT))
SELECT symbol, trade_date, CASE WHEN trade_date < (SELECT c FROM cut) THEN 'train' ELSE 'test' END AS split FROM bars"""
)


def walk_forward_folds(spark: SparkSession, root: str, k: int = 5, gap: int = 0) -> DataFrame:
    """Bars assigned to ``k`` expanding walk-forward folds by date position."""
    return lb.walk_forward_folds(primary_bars(spark, root, "close"), k=k, gap=gap).select(*KEY, "fold", "role")


WALK_FORWARD_FOLDS_SQL = _sql(
    """, d AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) - 1 AS p, count(*) OVER () AS n
           FROM (SELECT DISTINCT trade_date FROM bars)),
f AS (SELECT CAST(f AS INTEGER) AS fold FROM range(1, 6) t(f)),
roles AS (
  SELECT d.trade_date, f.fold, n // 6 AS m, n - (5 - f.fold + 1) * (n // 6) AS s, p FROM d, f
)
SELECT b.symbol, b.trade_date, r.fold, CASE WHEN r.p >= r.s AND r.p < r.s + r.m THEN 'test' ELSE 'train' END AS role
FROM bars b JOIN roles r ON b.trade_date = r.trade_date
WHERE (r.p >= r.s AND r.p < r.s + r.m) OR r.p < r.s"""
)
