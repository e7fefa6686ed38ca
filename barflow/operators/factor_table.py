"""The 52-column factor table: every window factor plus the recursive ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barflow.operators.recurrences import add_recursive_indicators

# Output order of the 52 factor columns.
FACTOR_COLUMNS = (
    "ret_1d ret_5d ret_10d ret_20d "
    "ma_5 ma_ratio_5 ma_10 ma_ratio_10 ma_20 ma_ratio_20 ma_60 ma_ratio_60 "
    "volatility_10 volatility_20 volatility_60 rsi bb_upper bb_mid bb_lower bb_position "
    "atr atr_ratio momentum_10 momentum_20 momentum_60 volume_ma_5 volume_ratio volume_change "
    "cci macd macd_signal macd_hist williams obv bias_6 bias_12 bias_24 kdj_k kdj_d kdj_j "
    "price_position_10 price_position_20 price_position_60 gap gap_ratio "
    "amplitude amplitude_ma amplitude_ratio rolling_sharpe_20 rolling_sharpe_60 skew_20 kurt_20"
).split()

# The first 28 columns, through volume_change.
CORE28 = FACTOR_COLUMNS[:28]

PRESETS = {"full52": FACTOR_COLUMNS, "core28": CORE28}


def add_factors(df: DataFrame, preset: str = "full52", keys=("symbol",), order: str = "trade_date") -> DataFrame:
    """Append the preset's factor columns, in the documented order, to a bar table.

    All of them come from one pass over each series. If ``df`` has the
    recursions' state columns, series are resumed (see
    :mod:`barflow.operators.recurrences`).
    """
    out = add_recursive_indicators(df, keys, order, PRESETS[preset])
    return out.select(*df.columns, *PRESETS[preset])


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop every row with any missing value (the warm-up rows of each series go)."""
    return df.dropna(how="any")
