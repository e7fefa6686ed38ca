"""An incremental refresh equals a full build, and leaves rows up to the cutoff unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barflow.operators.cleaning import add_simple_return
from barflow.operators.factor_table import FACTOR_COLUMNS, add_factors
from barflow.plans.incremental_queries import default_cutoff, incremental_factor_refresh
from barflow.plans.inputs import primary_bars
from barflow.session import work_path
from tests.conftest import assert_rows_match, data_root

COLS = ("ret_1d", "ma_60", "rsi", "atr", "macd", "kdj_k", "obv")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_equals_full_build(spark, scale):
    root = data_root(scale)
    bars = primary_bars(spark, root).select("symbol", "trade_date", "open", "high", "low", "close", "volume")
    full = add_factors(add_simple_return(bars)).select("symbol", "trade_date", *COLS)
    out = work_path(spark, "incremental_test", fresh=True)
    got = incremental_factor_refresh(spark, root, out=out)
    assert_rows_match([tuple(r) for r in got.collect()], [tuple(r) for r in full.collect()], key_cols=2, rel=1e-9, abs_tol=1e-9)
    cutoff = default_cutoff(bars)
    before = spark.read.parquet(f"{out}/factors").filter(F.col("trade_date") <= F.lit(cutoff)).count()
    assert before == bars.filter(F.col("trade_date") <= F.lit(cutoff)).count()


def test_all_factor_columns_written(spark):
    root = data_root("sf0.01")
    out = work_path(spark, "incremental_cols", fresh=True)
    incremental_factor_refresh(spark, root, out=out)
    table = spark.read.parquet(f"{out}/factors")
    assert set(FACTOR_COLUMNS) <= set(table.columns)
    assert not any("symbol=" in file for file in table.inputFiles())
