"""Column helpers shared by every series operator.

A *series* is one instrument's rows ordered by date. Windows always count
rows (``rowsBetween``), never calendar days, and every windowed statistic is
NULL until its frame holds ``n`` non-null values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

INF = float("inf")


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_window(keys: Sequence[str] = ("symbol",), order: str | Sequence[str] = "trade_date") -> WindowSpec:
    """Rows of one series in date order."""
    orders = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*orders)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), 0)


def running(w: WindowSpec) -> WindowSpec:
    """Every row from the start of the series to the current one."""
    return w.rowsBetween(Window.unboundedPreceding, 0)


def full(agg: Column, x: str | Column, w: WindowSpec, n: int) -> Column:
    """``agg`` over the trailing ``n`` rows, NULL unless all ``n`` values of ``x`` are present."""
    frame = trailing(w, n)
    return F.when(F.count(as_col(x)).over(frame) == n, agg.over(frame))


def clip(x: str | Column, lo, hi) -> Column:
    """Clamp into ``[lo, hi]``; a NULL value stays NULL (``greatest``/``least`` would not)."""
    x = as_col(x)
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(x < lo_c, lo_c).when(x > hi_c, hi_c).otherwise(x)


def ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b``; NULL when ``b`` is zero or either side is NULL."""
    return F.try_divide(as_col(a), as_col(b))


def finite(x: str | Column) -> Column:
    """NaN and +/- infinity become NULL."""
    x = as_col(x)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(INF)), F.lit(None).cast("double")).otherwise(x)


def positive_part(x: str | Column) -> Column:
    """``max(x, 0)`` that keeps NULL."""
    x = as_col(x)
    return F.when(x > 0, x).when(x.isNotNull(), F.lit(0.0))


def prev(x: str | Column, w: WindowSpec, n: int = 1) -> Column:
    return F.lag(as_col(x), n).over(w)
