"""Studies of a factor table's columns: which say the same, which foretell returns, and which have drifted.

Correlations of all pairs come from one pass. Each task keeps the means and the
matrix of co-moments of its own rows, and those merge exactly, so the shuffle
carries one row for each task and pair, however many rows the table has.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions import ratio, running
from barflow.session import checkpoint_root

# Rows that a task sorts at once, about 80 MB with 52 columns.
SORTED_ROWS = 200_000

_MOMENTS_SCHEMA = "a int, b int, n long, mean_a double, mean_b double, product double, same_a double, same_b double"


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every pair of columns of a task's rows: means, the sum of products about them, and each column's value if it has only one."""
    n, mean, products, low, high = 0, 0.0, 0.0, np.inf, -np.inf
    for batch in batches:
        if not batch.num_rows:
            continue
        x = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        own = x.mean(axis=0)
        gap = own - mean
        products = products + (x - own).T @ (x - own) + np.outer(gap, gap) * (n * len(x) / (n + len(x)))
        mean = mean + gap * (len(x) / (n + len(x)))
        n += len(x)
        low, high = np.minimum(low, x.min(axis=0)), np.maximum(high, x.max(axis=0))
    if n:
        a, b = np.triu_indices(len(mean))
        same = np.where(low == high, low, np.nan)
        columns = a.astype(np.int32), b.astype(np.int32), np.full(len(a), n), mean[a], mean[b], products[a, b], same[a], same[b]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [field.split()[0] for field in _MOMENTS_SCHEMA.split(", ")])


def pair_correlations(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """factor_a, factor_b (in code-point order) and their Pearson correlation for every pair of ``columns``.

    All rows weigh the same and must have all values. A constant column has no
    correlation (NULL).
    """
    names = sorted(columns)
    # These few rows for each task are needed several times below. Checkpointed, they cost one pass over the table.
    checkpoint_root(table.sparkSession)
    parts = table.select(*(F.col(c).cast("double") for c in names)).mapInArrow(_moments, _MOMENTS_SCHEMA).checkpoint()
    # The tasks' means are compared with the common mean, never squared by themselves: large values would cancel out.
    pair = Window.partitionBy("a", "b")
    off = lambda c: F.col(c) - F.sum(F.col("n") * F.col(c)).over(pair) / F.sum("n").over(pair)
    parts = parts.withColumn("between", F.col("n") * off("mean_a") * off("mean_b"))
    varies = lambda c: F.bool_or(F.isnan(c)) | (F.min(c) != F.max(c))
    merged = parts.groupBy("a", "b").agg(F.sum(F.col("product") + F.col("between")).alias("product"), (varies("same_a") & varies("same_b")).alias("varies"))
    own = merged.filter("a = b").select(F.col("a").alias("own"), F.col("product").alias("square"))
    pairs = merged.filter("a < b").join(own.select(F.col("own").alias("a"), F.col("square").alias("square_a")), "a")
    pairs = pairs.join(own.select(F.col("own").alias("b"), F.col("square").alias("square_b")), "b")
    correlation = ratio("product", F.sqrt("square_a") * F.sqrt("square_b"))
    name = lambda i: F.get(F.array(*map(F.lit, names)), F.col(i))
    return pairs.select(name("a").alias("factor_a"), name("b").alias("factor_b"), F.when(F.col("varies"), correlation).alias("correlation"))


def _mean_ranks(values: pa.ChunkedArray) -> np.ndarray:
    """Ranks of the values, less their mean; equal values share their mean rank."""
    # Zero and minus zero are the same value.
    values = pc.add(values.cast(pa.float64()), 0.0).combine_chunks()
    lowest, highest = (pc.rank(values, null_placement="at_start", tiebreaker=side).to_numpy() for side in ("min", "max"))
    return (lowest + highest) / 2.0 - (len(values) + 1) / 2


def rank_correlations(table: DataFrame, columns: Sequence[str], forward: str, day: str = "trade_date") -> DataFrame:
    """factor, day and ic: per day, how well the factor's order of the symbols agrees with that of ``forward``.

    A day's rows, one for each symbol, are ranked together, column by column,
    so each row is shuffled once and never split into one for every factor.
    ``ic`` is NULL for a single row or if either side is constant.
    """

    def run(rows: pa.Table) -> pa.Table:
        ahead = _mean_ranks(rows[forward])
        ranks = (_mean_ranks(rows[c]) for c in columns)
        sums = np.array([(own @ ahead, own @ own) for own in ranks]).reshape(-1, 2)
        spread = np.sqrt(sums[:, 1]) * np.sqrt(ahead @ ahead)
        ic = pa.array(sums[:, 0] / np.where(spread == 0, 1, spread), mask=spread == 0)
        days = pa.chunked_array([rows[day].combine_chunks().take(pa.array(np.zeros(len(columns), int)))])
        return pa.table([days, pa.array(list(columns)), ic], names=[day, "factor", "ic"])

    schema = T.StructType([table.schema[day], T.StructField("factor", T.StringType()), T.StructField("ic", T.DoubleType())])
    return table.select(day, forward, *columns).groupBy(day).applyInArrow(run, schema)


def _order_statistics(points: int):
    """For each side and column, evenly spaced values of the sorted rows, and how many rows each stands for.

    A task sorts up to ``SORTED_ROWS`` rows at a time, so a value is at most half
    of what it stands for away from the place that it is taken to have.
    """

    def summary(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        sides = rows.column(0).to_numpy()
        for side in np.unique(sides):
            of_side = sides == side
            n = int(of_side.sum())
            kept = min(n, points)
            places = ((np.arange(kept) + 0.5) * n / kept).astype(int)
            for i, column in enumerate(rows.columns[1:]):
                values = np.sort(column.to_numpy()[of_side])[places]
                yield pa.RecordBatch.from_pydict({"side": [int(side)], "column": [i], "weight": [n / kept], "points": [values]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= SORTED_ROWS:
                yield from summary(held)
                held, n = [], 0
        if n:
            yield from summary(held)

    return run


def _merged_quantiles(shares: np.ndarray):
    """The values at ``shares`` of one side and column, from the order statistics of all tasks."""

    def run(rows: pa.Table) -> pa.Table:
        points = rows["points"].combine_chunks()
        values = points.flatten().to_numpy()
        weights = np.repeat(rows["weight"].to_numpy(), points.value_lengths().to_numpy())
        order = np.argsort(values)
        below = np.cumsum(weights[order])
        at = np.minimum(np.searchsorted(below, shares * below[-1]), len(values) - 1)
        return pa.table({"column": [rows["column"][0].as_py()], "cuts": [np.unique(values[order][at])]})

    return run


def _cell_counts(cuts: Sequence[np.ndarray]):
    """Rows of each side by column and the first cut that is not below the value; the first field tells the side (0 or 1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros((2, len(own) + 1), np.int64) for own in cuts]
        for batch in batches:
            side = batch.column(0).to_numpy(zero_copy_only=False)
            for own, count, column in zip(cuts, counts, batch.columns[1:]):
                cell = np.searchsorted(own, column.to_numpy(zero_copy_only=False))
                count += np.bincount(side * count.shape[1] + cell, minlength=count.size).reshape(count.shape)
        for i, count in enumerate(counts):
            cell = np.flatnonzero(count.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), i)), pa.array(cell), *(pa.array(n[cell]) for n in count)], ["column", "cell", "before", "after"])

    return run


def distribution_shifts(table: DataFrame, columns: Sequence[str], later: Column, steps: int = 250) -> DataFrame:
    """factor, rows before and after, and drift: how far the distribution of each column has moved between the two.

    ``later`` tells the sides apart. Drift is the largest difference between the
    shares of both sides at or below any value; it is NULL if a side has no
    rows. Shares are exact at about ``steps`` quantiles of either side, so drift
    is at most ``1 / steps`` too small, plus the error of the quantiles. No
    column is sorted, and the shuffle carries at most one row for each task,
    column and quantile. The quantiles, wrong by at most ``1 / (80 * steps)`` of
    a side's rows, are merged from sorted parts for each column by itself. All
    columns must have all values.
    """
    sides = table.select(later.cast("int").alias("_later"), *(F.col(c).cast("double") for c in columns))
    parts = sides.mapInArrow(_order_statistics(40 * steps), "side long, column long, weight double, points array<double>")
    quantiles = parts.groupBy("side", "column").applyInArrow(_merged_quantiles(np.arange(steps + 1) / steps), "column long, cuts array<double>")
    found = quantiles.groupBy("column").agg(F.flatten(F.collect_list("cuts")).alias("cuts")).collect()
    own = {row.column: row.cuts for row in found}
    cuts = [np.unique(own.get(i, [])) for i in range(len(columns))]
    cells = sides.mapInArrow(_cell_counts(cuts), "column long, cell long, before long, after long")
    cells = cells.groupBy("column", "cell").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    whole = Window.partitionBy("column")
    share = lambda c: ratio(F.sum(c).over(running(whole.orderBy("cell"))), F.sum(c).over(whole))
    found = cells.withColumn("gap", F.abs(share("before") - share("after"))).groupBy("column").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"), F.max("gap").alias("drift")
    )
    names = table.sparkSession.createDataFrame(list(enumerate(columns)), "column long, factor string")
    return names.join(found, "column", "left").fillna(0, ["before", "after"]).select("factor", "before", "after", "drift")
