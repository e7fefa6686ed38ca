"""Shared fixtures: one local Spark session and DuckDB views over the landing tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; there is no default.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from barflow.session import configure

LANDING_TABLES = ("price_bars", "model_scores", "bar_files", "export_files")


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="barflow-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("barflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root("sf0.01")


def duck(root_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING_TABLES:
        path = os.path.join(root_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row, ncols):
    return tuple((0, "") if v is None else (1, str(v)) for v in row[:ncols])


def assert_rows_match(actual: list[tuple], expected: list[tuple], key_cols: int | None = None, rel: float = 1e-6, abs_tol: float = 1e-9):
    """Compare two row lists as multisets, doubles within tolerance and NULL equal to NaN."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    ncols = key_cols if key_cols is not None else len(actual[0]) if actual else 0
    a_sorted = sorted(actual, key=lambda r: (_key(r, ncols), _key(r, len(r))))
    e_sorted = sorted(expected, key=lambda r: (_key(r, ncols), _key(r, len(r))))
    for a, e in zip(a_sorted, e_sorted):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            x, y = _norm(x), _norm(y)
            if x is None or y is None:
                assert x is None and y is None, f"{a} != {e}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), f"{a} != {e}"
            else:
                assert x == y, f"{a} != {e}"


def compare_with_sql(spark_df, sql: str, root_dir: str, key_cols: int | None = None, **tol):
    expected = duck(root_dir).execute(sql).fetchall()
    actual = [tuple(r) for r in spark_df.collect()]
    assert_rows_match(actual, expected, key_cols, **tol)
    return actual
