"""The factor table's price and volume factors equal the window factors of the same names."""

import datetime
import math
import random

from barflow.operators import factors as fx
from barflow.operators.factor_table import add_factors
from barflow.operators.price_windows import PRICE_OUTPUTS


def _bars(spark):
    """Made-up series: a random walk with missing and zero values, one whose price never moves, and a short one."""
    rng = random.Random(2)
    day = datetime.date(2020, 1, 1)
    rows = [("still", day + datetime.timedelta(i), 0.1, 0.1, 0.1, 0.1, 0.0) for i in range(90)]
    rows += [("short", day + datetime.timedelta(i), 3.0, 4.0, 2.0, 3.0 + i / 4, 10.0 * i) for i in range(4)]
    close = 10.0
    for i in range(260):
        opening, close = close, close * math.exp(rng.gauss(0, 0.02))
        values = [opening, max(opening, close) + rng.random(), min(opening, close) - rng.random(), close, float(rng.randrange(1000))]
        if i % 67 == 50:
            values[i % 5] = None
        if i == 150:
            values[3] = 0.0
        rows.append(("walk", day + datetime.timedelta(i), *values))
    return spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, close double, volume double")


def test_equal_to_the_window_factors(spark):
    bars = _bars(spark)
    families = [
        fx.period_returns_family(), fx.moving_average_family(), fx.bollinger_family(), fx.momentum_family(), fx.volume_family(), fx.cci_family(),
        fx.williams_family(), fx.obv_family(), fx.bias_family(), fx.price_position_family(), fx.opening_gap_family(), fx.amplitude_family(),
    ]
    names = [*PRICE_OUTPUTS, "obv"]
    assert {c for family in families for c in family.outputs} == set(names)
    found = add_factors(bars).select("symbol", "trade_date", *names).orderBy("symbol", "trade_date").collect()
    expected = fx.add_families(bars, families).select("symbol", "trade_date", *names).orderBy("symbol", "trade_date").collect()
    assert len(found) == len(expected) == 354
    for a, b in zip(found, expected):
        for name in names:
            assert (a[name] is None) == (b[name] is None), (a.symbol, a.trade_date, name)
            assert a[name] is None or math.isclose(a[name], b[name], rel_tol=1e-12, abs_tol=1e-12), (a.symbol, a.trade_date, name)


def test_factor_table_slides_no_frames(spark):
    assert "Window" not in add_factors(_bars(spark))._jdf.queryExecution().optimizedPlan().toString()
