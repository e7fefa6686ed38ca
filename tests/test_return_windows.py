"""The factor table's return statistics equal the window factors of the same names."""

import datetime
import math
import random

from barflow.operators import factors as fx
from barflow.operators.factor_table import add_factors
from barflow.operators.return_windows import RETURN_OUTPUTS


def _bars(spark):
    """Made-up series: a random walk with a missing and a zero close, one whose price never moves, and a short one."""
    rng = random.Random(1)
    series = {"walk": [10.0], "still": [5.0] * 90, "short": [3.0, 4.0, 3.5]}
    while len(series["walk"]) < 200:
        series["walk"].append(series["walk"][-1] * math.exp(rng.gauss(0, 0.02)))
    series["walk"][30], series["walk"][100] = None, 0.0
    day = datetime.date(2020, 1, 1)
    rows = [(s, day + datetime.timedelta(i), c, c, c, c, 100.0) for s, closes in series.items() for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, close double, volume double")


def test_equal_to_the_window_factors(spark):
    bars = _bars(spark)
    families = [fx.volatility_family(), fx.rolling_sharpe_family(), fx.rolling_moments_family()]
    found = add_factors(bars).select("symbol", "trade_date", *RETURN_OUTPUTS).orderBy("symbol", "trade_date").collect()
    expected = fx.add_families(bars, families).select("symbol", "trade_date", *RETURN_OUTPUTS).orderBy("symbol", "trade_date").collect()
    assert len(found) == len(expected) == 293
    for a, b in zip(found, expected):
        for name in RETURN_OUTPUTS:
            assert (a[name] is None) == (b[name] is None), (a.symbol, a.trade_date, name)
            assert a[name] is None or math.isclose(a[name], b[name], rel_tol=1e-9, abs_tol=1e-9)


def test_factor_table_slides_no_frame_for_moments(spark):
    plan = add_factors(_bars(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "kurtosis(" not in plan and "stddev_samp(" not in plan
