"""Column-level helpers: windows, clipping, safe division and NaN handling."""

from barflow.functions.columns import (
    INF,
    as_col,
    clip,
    finite,
    full,
    positive_part,
    prev,
    ratio,
    running,
    series_window,
    trailing,
)

__all__ = [
    "INF",
    "as_col",
    "clip",
    "finite",
    "full",
    "positive_part",
    "prev",
    "ratio",
    "running",
    "series_window",
    "trailing",
]
