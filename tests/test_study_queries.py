"""The study from terminal exports: its row sets, its written tables and what doesn't depend on the model."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from barflow.plans import study_queries as q
from tests.conftest import data_root

SMALL = {"trees": 3, "depth": 2}


def test_no_exports(spark, tmp_path):
    spark.read.parquet(f"{data_root('sf0.001')}/export_files.parquet").filter(F.lit(False)).write.parquet(f"{tmp_path}/export_files.parquet")
    assert q.exports_to_backtest(spark, str(tmp_path), **SMALL).count() == 0
