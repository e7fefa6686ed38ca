"""Per-bar technical factor jobs over settled primary bars.

Each job reads the landing ``price_bars`` table below ``root``, settles it to
one bar per (symbol, trade_date), and adds one family of factors. The
``*_SQL`` constants restate each job for DuckDB over the same tables; tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import factors as fx
from barflow.operators.recurrences import add_recursive_indicators
from barflow.plans.inputs import PRIMARY_BARS_CTE, primary_bars

KEY = ("symbol", "trade_date")


def _frame(n: int) -> str:
    return f"OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


W = "OVER (PARTITION BY symbol ORDER BY trade_date)"
RUN = "OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def _full(agg: str, x: str, n: int) -> str:
    return f"CASE WHEN count({x}) {_frame(n)} = {n} THEN {agg} {_frame(n)} END"


def _sql(body: str) -> str:
    return f"WITH {PRIMARY_BARS_CTE}\n{body}"


def period_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close return over 1, 5, 10 and 20 rows back."""
    return fx.add_period_returns(primary_bars(spark, root, "close")).select(*KEY, "ret_1d", "ret_5d", "ret_10d", "ret_20d")


PERIOD_RETURNS_SQL = _sql(
    "SELECT symbol, trade_date, "
    + ", ".join(f"close / NULLIF(lag(close, {n}) {W}, 0) - 1 AS ret_{n}d" for n in (1, 5, 10, 20))
    + " FROM bars"
)


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """Trailing mean closes over 5, 10, 20, 60 rows and the close's distance from each."""
    cols = [c for n in (5, 10, 20, 60) for c in (f"ma_{n}", f"ma_ratio_{n}")]
    return fx.add_moving_averages(primary_bars(spark, root, "close")).select(*KEY, *cols)


MOVING_AVERAGES_SQL = _sql(
    "SELECT symbol, trade_date, "
    + ", ".join(f"ma_{n}, close / NULLIF(ma_{n}, 0) - 1 AS ma_ratio_{n}" for n in (5, 10, 20, 60))
    + " FROM (SELECT *, "
    + ", ".join(f"{_full('avg(close)', 'close', n)} AS ma_{n}" for n in (5, 10, 20, 60))
    + " FROM bars)"
)


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Sample std of daily returns over 10, 20 and 60 rows."""
    return fx.add_volatility(primary_bars(spark, root, "close")).select(*KEY, "volatility_10", "volatility_20", "volatility_60")


ROLLING_VOLATILITY_SQL = _sql(
    "SELECT symbol, trade_date, "
    + ", ".join(f"{_full('stddev_samp(r)', 'r', n)} AS volatility_{n}" for n in (10, 20, 60))
    + f" FROM (SELECT *, close / NULLIF(lag(close) {W}, 0) - 1 AS r FROM bars)"
)


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    """20-row bands at two population std and the close's position between them."""
    return fx.add_bollinger(primary_bars(spark, root, "close")).select(*KEY, "bb_upper", "bb_mid", "bb_lower", "bb_position")


BOLLINGER_BANDS_SQL = _sql(
    "SELECT symbol, trade_date, mid + 2 * sd AS bb_upper, mid AS bb_mid, mid - 2 * sd AS bb_lower, "
    "(close - (mid - 2 * sd)) / NULLIF((mid + 2 * sd) - (mid - 2 * sd), 0) AS bb_position "
    f"FROM (SELECT *, {_full('avg(close)', 'close', 20)} AS mid, {_full('stddev_pop(close)', 'close', 20)} AS sd FROM bars)"
)


def momentum(spark: SparkSession, root: str) -> DataFrame:
    """Price momentum over 10, 20 and 60 rows."""
    return fx.add_momentum(primary_bars(spark, root, "close")).select(*KEY, "momentum_10", "momentum_20", "momentum_60")


MOMENTUM_SQL = _sql(
    "SELECT symbol, trade_date, "
    + ", ".join(f"close / NULLIF(lag(close, {n}) {W}, 0) - 1 AS momentum_{n}" for n in (10, 20, 60))
    + " FROM bars"
)


def volume_factors(spark: SparkSession, root: str) -> DataFrame:
    """5-row mean volume, volume relative to it, and the change from the previous volume."""
    return fx.add_volume_factors(primary_bars(spark, root, "volume")).select(*KEY, "volume_ma_5", "volume_ratio", "volume_change")


VOLUME_FACTORS_SQL = _sql(
    "SELECT symbol, trade_date, vma AS volume_ma_5, volume / NULLIF(vma, 0) AS volume_ratio, "
    "volume / NULLIF(pv, 0) - 1 AS volume_change "
    f"FROM (SELECT *, {_full('avg(volume)', 'volume', 5)} AS vma, lag(volume) {W} AS pv FROM bars)"
)


def commodity_channel_index(spark: SparkSession, root: str) -> DataFrame:
    """14-row commodity channel index of the typical price."""
    return fx.add_cci(primary_bars(spark, root, "high", "low", "close")).select(*KEY, "cci")


COMMODITY_CHANNEL_INDEX_SQL = _sql(
    "SELECT symbol, trade_date, CASE WHEN cnt = 14 THEN CASE WHEN mx = mn THEN 0.0 "
    "ELSE (tp - m) / NULLIF(0.015 * ("
    + " + ".join(["abs(tp - m)"] + [f"abs(l{j} - m)" for j in range(1, 14)])
    + ") / 14, 0) END END AS cci FROM (SELECT *, "
    + ", ".join(f"lag(tp, {j}) {W} AS l{j}" for j in range(1, 14))
    + f", avg(tp) {_frame(14)} AS m, count(tp) {_frame(14)} AS cnt, max(tp) {_frame(14)} AS mx, min(tp) {_frame(14)} AS mn"
    " FROM (SELECT *, (high + low + close) / 3 AS tp FROM bars))"
)


def williams_r(spark: SparkSession, root: str) -> DataFrame:
    """14-row Williams %R."""
    return fx.add_williams_r(primary_bars(spark, root, "high", "low", "close")).select(*KEY, "williams")


WILLIAMS_R_SQL = _sql(
    "SELECT symbol, trade_date, CASE WHEN hh IS NOT NULL AND ll IS NOT NULL AND close IS NOT NULL THEN "
    "CASE WHEN hh = ll THEN 0.0 ELSE -100 * (hh - close) / (hh - ll) END END AS williams "
    f"FROM (SELECT *, {_full('max(high)', 'high', 14)} AS hh, {_full('min(low)', 'low', 14)} AS ll FROM bars)"
)


def on_balance_volume(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative on-balance volume."""
    return fx.add_obv(primary_bars(spark, root, "close", "volume")).select(*KEY, "obv")


ON_BALANCE_VOLUME_SQL = _sql(
    f"SELECT symbol, trade_date, sum(t) {RUN} AS obv FROM (SELECT *, CASE WHEN i = 0 THEN volume "
    f"ELSE coalesce(sign(close - lag(close) {W}) * volume, 0.0) END AS t FROM bars)"
)


def bias(spark: SparkSession, root: str) -> DataFrame:
    """Percentage distance of the close from its 6, 12 and 24-row means."""
    return fx.add_bias(primary_bars(spark, root, "close")).select(*KEY, "bias_6", "bias_12", "bias_24")


BIAS_SQL = _sql(
    "SELECT symbol, trade_date, "
    + ", ".join(f"100 * (close - ma{n}) / NULLIF(ma{n}, 0) AS bias_{n}" for n in (6, 12, 24))
    + " FROM (SELECT *, "
    + ", ".join(f"{_full('avg(close)', 'close', n)} AS ma{n}" for n in (6, 12, 24))
    + " FROM bars)"
)


def price_position(spark: SparkSession, root: str) -> DataFrame:
    """Where the close sits within the 10, 20 and 60-row high-low range."""
    return fx.add_price_position(primary_bars(spark, root, "high", "low", "close")).select(
        *KEY, "price_position_10", "price_position_20", "price_position_60"
    )


PRICE_POSITION_SQL = _sql(
    "SELECT symbol, trade_date, "
    + ", ".join(f"(close - ll{n}) / NULLIF(hh{n} - ll{n}, 0) AS price_position_{n}" for n in (10, 20, 60))
    + " FROM (SELECT *, "
    + ", ".join(
        f"CASE WHEN count(high) {_frame(n)} = {n} AND count(low) {_frame(n)} = {n} THEN max(high) {_frame(n)} END AS hh{n}, "
        f"CASE WHEN count(high) {_frame(n)} = {n} AND count(low) {_frame(n)} = {n} THEN min(low) {_frame(n)} END AS ll{n}"
        for n in (10, 20, 60)
    )
    + " FROM bars)"
)


def opening_gap(spark: SparkSession, root: str) -> DataFrame:
    """Opening gap from the previous close, absolute and relative."""
    return fx.add_opening_gap(primary_bars(spark, root, "open", "close")).select(*KEY, "gap", "gap_ratio")


OPENING_GAP_SQL = _sql(
    f"SELECT symbol, trade_date, open - pc AS gap, (open - pc) / NULLIF(pc, 0) AS gap_ratio "
    f"FROM (SELECT *, lag(close) {W} AS pc FROM bars)"
)


def amplitude(spark: SparkSession, root: str) -> DataFrame:
    """High-low range relative to the close, its 20-row mean, and their ratio."""
    return fx.add_amplitude(primary_bars(spark, root, "high", "low", "close")).select(*KEY, "amplitude", "amplitude_ma", "amplitude_ratio")


AMPLITUDE_SQL = _sql(
    "SELECT symbol, trade_date, amplitude, amplitude_ma, amplitude / NULLIF(amplitude_ma, 0) AS amplitude_ratio "
    f"FROM (SELECT *, {_full('avg(amplitude)', 'amplitude', 20)} AS amplitude_ma "
    "FROM (SELECT *, (high - low) / NULLIF(close, 0) AS amplitude FROM bars))"
)


def rolling_sharpe(spark: SparkSession, root: str) -> DataFrame:
    """Annualized 20 and 60-row Sharpe ratio of daily returns."""
    return fx.add_rolling_sharpe(primary_bars(spark, root, "close")).select(*KEY, "rolling_sharpe_20", "rolling_sharpe_60")


ROLLING_SHARPE_SQL = _sql(
    "SELECT symbol, trade_date, "
    + ", ".join(
        f"sqrt(252) * ({_full('avg(r)', 'r', n)}) / NULLIF({_full('stddev_samp(r)', 'r', n)}, 0) AS rolling_sharpe_{n}"
        for n in (20, 60)
    )
    + f" FROM (SELECT *, close / NULLIF(lag(close) {W}, 0) - 1 AS r FROM bars)"
)


def rolling_moments(spark: SparkSession, root: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of the last 20 daily returns."""
    return fx.add_rolling_moments(primary_bars(spark, root, "close")).select(*KEY, "skew_20", "kurt_20")


ROLLING_MOMENTS_SQL = _sql(
    "SELECT symbol, trade_date, "
    f"CASE WHEN count(r) {_frame(20)} = 20 THEN CASE WHEN max(r) {_frame(20)} = min(r) {_frame(20)} THEN 0.0 "
    f"ELSE skewness(r) {_frame(20)} END END AS skew_20, "
    f"CASE WHEN count(r) {_frame(20)} = 20 THEN CASE WHEN max(r) {_frame(20)} = min(r) {_frame(20)} THEN -3.0 "
    f"ELSE kurtosis(r) {_frame(20)} END END AS kurt_20 "
    f"FROM (SELECT *, close / NULLIF(lag(close) {W}, 0) - 1 AS r FROM bars)"
)


def rsi_simple(spark: SparkSession, root: str) -> DataFrame:
    """14-row RSI from plain means of gains and losses."""
    return fx.add_rsi_simple(primary_bars(spark, root, "close")).select(*KEY, "rsi_simple")


RSI_SIMPLE_SQL = _sql(
    "SELECT symbol, trade_date, 100 * g / NULLIF(g + l, 0) AS rsi_simple FROM (SELECT *, "
    f"{_full('avg(CASE WHEN d > 0 THEN d WHEN d IS NOT NULL THEN 0.0 END)', 'd', 14)} AS g, "
    f"{_full('avg(CASE WHEN d < 0 THEN -d WHEN d IS NOT NULL THEN 0.0 END)', 'd', 14)} AS l "
    f"FROM (SELECT *, CASE WHEN i = 0 THEN 0.0 ELSE close - lag(close) {W} END AS d FROM bars))"
)


def _bars_hlc(spark: SparkSession, root: str) -> DataFrame:
    return primary_bars(spark, root, "high", "low", "close")


def _complete_hlc(spark: SparkSession, root: str) -> DataFrame:
    return _bars_hlc(spark, root).dropna(subset=["high", "low", "close"])


def rsi_wilder(spark: SparkSession, root: str) -> DataFrame:
    """14-period RSI with Wilder smoothing, over bars that have high, low and close."""
    return add_recursive_indicators(_complete_hlc(spark, root), outputs=("rsi",)).select(*KEY, "rsi")


def average_true_range(spark: SparkSession, root: str) -> DataFrame:
    """14-period Wilder average true range and its ratio to the close."""
    return add_recursive_indicators(_complete_hlc(spark, root), outputs=("atr", "atr_ratio")).select(*KEY, "atr", "atr_ratio")


def macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD line, signal line and histogram (12, 26, 9)."""
    return add_recursive_indicators(_complete_hlc(spark, root), outputs=("macd", "macd_signal", "macd_hist")).select(*KEY, "macd", "macd_signal", "macd_hist")


def kdj(spark: SparkSession, root: str) -> DataFrame:
    """KDJ stochastic oscillator over every bar."""
    return add_recursive_indicators(_bars_hlc(spark, root), outputs=("kdj_k", "kdj_d", "kdj_j")).select(*KEY, "kdj_k", "kdj_d", "kdj_j")


def rsi_method_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Mean |Wilder RSI - simple RSI| over each symbol's last five bars."""
    bars = _bars_hlc(spark, root)
    wilder = add_recursive_indicators(bars.dropna(subset=["high", "low", "close"]), outputs=("rsi",)).select(*KEY, "rsi")
    simple = fx.add_rsi_simple(bars)
    both = simple.join(wilder, on=list(KEY), how="left")
    from pyspark.sql import Window

    last5 = both.withColumn("_pos", F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())))
    last5 = last5.filter(F.col("_pos") <= 5)
    diff = F.abs(F.col("rsi") - F.col("rsi_simple"))
    return last5.groupBy("symbol").agg(F.avg(diff).alias("mean_abs_diff"), F.count(diff).alias("rows_compared"))


# Wilder RSI, ATR and MACD over bars with high, low and close, by recursive CTE (DuckDB).
WILDER_BARS_CTE = """
hlc AS (
  SELECT symbol, trade_date, high, low, close,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS vi
  FROM settled WHERE high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
),
moves AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS pc FROM hlc
),
steps AS (
  SELECT *, CASE WHEN close - pc > 0 THEN close - pc ELSE 0.0 END AS gain,
            CASE WHEN close - pc < 0 THEN pc - close ELSE 0.0 END AS loss,
            greatest(high - low, abs(high - pc), abs(low - pc)) AS tr
  FROM moves
),
seeds AS (
  SELECT symbol, avg(gain) AS g, avg(loss) AS l, avg(tr) AS a
  FROM steps WHERE vi BETWEEN 1 AND 14 GROUP BY symbol HAVING count(*) = 14
),
wilder AS (
  SELECT s.symbol, s.vi, d.g, d.l, d.a FROM steps s JOIN seeds d ON s.symbol = d.symbol WHERE s.vi = 14
  UNION ALL
  SELECT s.symbol, s.vi, (w.g * 13 + s.gain) / 14, (w.l * 13 + s.loss) / 14, (w.a * 13 + s.tr) / 14
  FROM wilder w JOIN steps s ON s.symbol = w.symbol AND s.vi = w.vi + 1
)"""

RSI_WILDER_SQL = (
    f"WITH RECURSIVE {PRIMARY_BARS_CTE},{WILDER_BARS_CTE}\n"
    "SELECT h.symbol, h.trade_date, CASE WHEN w.g + w.l = 0 THEN 0.0 ELSE 100 * w.g / (w.g + w.l) END AS rsi "
    "FROM hlc h LEFT JOIN wilder w ON h.symbol = w.symbol AND h.vi = w.vi"
)

AVERAGE_TRUE_RANGE_SQL = (
    f"WITH RECURSIVE {PRIMARY_BARS_CTE},{WILDER_BARS_CTE}\n"
    "SELECT h.symbol, h.trade_date, w.a AS atr, w.a / NULLIF(h.close, 0) AS atr_ratio "
    "FROM hlc h LEFT JOIN wilder w ON h.symbol = w.symbol AND h.vi = w.vi"
)

MACD_SQL = f"""WITH RECURSIVE {PRIMARY_BARS_CTE},
hlc AS (
  SELECT symbol, trade_date, close, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS vi
  FROM settled WHERE high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
),
seed AS (
  SELECT symbol, avg(close) AS slow, avg(close) FILTER (WHERE vi >= 14) AS fast
  FROM hlc WHERE vi <= 25 GROUP BY symbol HAVING count(*) = 26
),
ema AS (
  SELECT d.symbol, 25 AS vi, d.fast, d.slow FROM seed d
  UNION ALL
  SELECT h.symbol, h.vi, e.fast + (2.0 / 13) * (h.close - e.fast), e.slow + (2.0 / 27) * (h.close - e.slow)
  FROM ema e JOIN hlc h ON h.symbol = e.symbol AND h.vi = e.vi + 1
),
line AS (SELECT symbol, vi, fast - slow AS m FROM ema),
sseed AS (SELECT symbol, avg(m) AS s FROM line WHERE vi BETWEEN 25 AND 33 GROUP BY symbol HAVING count(*) = 9),
sig AS (
  SELECT d.symbol, 33 AS vi, d.s FROM sseed d
  UNION ALL
  SELECT l.symbol, l.vi, g.s + 0.2 * (l.m - g.s) FROM sig g JOIN line l ON l.symbol = g.symbol AND l.vi = g.vi + 1
)
SELECT h.symbol, h.trade_date, l.m AS macd, g.s AS macd_signal, l.m - g.s AS macd_hist
FROM hlc h LEFT JOIN sig g ON h.symbol = g.symbol AND h.vi = g.vi
LEFT JOIN line l ON h.symbol = l.symbol AND h.vi = l.vi AND g.s IS NOT NULL"""

KDJ_SQL = f"""WITH RECURSIVE {PRIMARY_BARS_CTE},
rsv AS (
  SELECT symbol, trade_date, i,
         CASE WHEN hh <> ll THEN 100 * (close - ll) / (hh - ll) END AS x
  FROM (SELECT *, {_full('max(high)', 'high', 9)} AS hh, {_full('min(low)', 'low', 9)} AS ll FROM bars)
),
k AS (
  SELECT symbol, i, CAST(coalesce(x, 0) AS DOUBLE) AS kn, CAST(CASE WHEN x IS NULL THEN 0 ELSE 1 END AS DOUBLE) AS kd
  FROM rsv WHERE i = 0
  UNION ALL
  SELECT r.symbol, r.i, k.kn * (2.0 / 3) + coalesce(r.x, 0.0), k.kd * (2.0 / 3) + CASE WHEN r.x IS NULL THEN 0.0 ELSE 1.0 END
  FROM k JOIN rsv r ON r.symbol = k.symbol AND r.i = k.i + 1
),
kv AS (SELECT symbol, i, CASE WHEN kd > 0 THEN kn / kd END AS kk FROM k),
d AS (
  SELECT symbol, i, CAST(coalesce(kk, 0) AS DOUBLE) AS dn, CAST(CASE WHEN kk IS NULL THEN 0 ELSE 1 END AS DOUBLE) AS dd
  FROM kv WHERE i = 0
  UNION ALL
  SELECT v.symbol, v.i, d.dn * (2.0 / 3) + coalesce(v.kk, 0.0), d.dd * (2.0 / 3) + CASE WHEN v.kk IS NULL THEN 0.0 ELSE 1.0 END
  FROM d JOIN kv v ON v.symbol = d.symbol AND v.i = d.i + 1
)
SELECT r.symbol, r.trade_date, v.kk AS kdj_k, CASE WHEN d.dd > 0 THEN d.dn / d.dd END AS kdj_d,
       3 * v.kk - 2 * (CASE WHEN d.dd > 0 THEN d.dn / d.dd END) AS kdj_j
FROM rsv r JOIN kv v ON r.symbol = v.symbol AND r.i = v.i JOIN d ON r.symbol = d.symbol AND r.i = d.i"""

RSI_METHOD_AGREEMENT_SQL = f"""WITH RECURSIVE {PRIMARY_BARS_CTE},{WILDER_BARS_CTE},
wr AS (
  SELECT h.symbol, h.trade_date, CASE WHEN w.g + w.l = 0 THEN 0.0 ELSE 100 * w.g / (w.g + w.l) END AS rsi
  FROM hlc h LEFT JOIN wilder w ON h.symbol = w.symbol AND h.vi = w.vi
),
sr AS (
  SELECT symbol, trade_date, 100 * g / NULLIF(g + l, 0) AS rsi_simple FROM (SELECT *,
    {_full('avg(CASE WHEN d > 0 THEN d WHEN d IS NOT NULL THEN 0.0 END)', 'd', 14)} AS g,
    {_full('avg(CASE WHEN d < 0 THEN -d WHEN d IS NOT NULL THEN 0.0 END)', 'd', 14)} AS l
    FROM (SELECT *, CASE WHEN i = 0 THEN 0.0 ELSE close - lag(close) {W} END AS d FROM bars))
),
last5 AS (
  SELECT sr.*, wr.rsi, row_number() OVER (PARTITION BY sr.symbol ORDER BY sr.trade_date DESC) AS pos
  FROM sr LEFT JOIN wr ON sr.symbol = wr.symbol AND sr.trade_date = wr.trade_date
)
SELECT symbol, avg(abs(rsi - rsi_simple)) AS mean_abs_diff, CAST(count(abs(rsi - rsi_simple)) AS BIGINT) AS rows_compared
FROM last5 WHERE pos <= 5 GROUP BY symbol"""
