"""What each of several document filters removes, alone, together and in every order.

Each document gets a bit for every filter that it fails. Equal bits are counted
together, so a corpus of any size shrinks to 32 cells for each part. All sets
of filters are then visited in Gray-code order: one filter is switched at a
time, each cell keeps count of its active failures, and the running number of
survivors is stored. Any step of any order is the difference of two sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.storage import read_documents

#: Filters in the order of their bits: few words, few distinct words, many capitals, symbols, a text seen before.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
COUNTS = ("documents", "good", "toxic")
STEPS_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> Column:
    """Bits of the filters that judge a text by itself; a null text counts as empty."""
    text, blanks = F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r")
    trimmed = F.trim(text, blanks)
    words = F.when(F.length(trimmed) == 0, F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    sizes = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    by_words = F.transform(sizes, lambda n: F.when(n["all"] < 200, 1).otherwise(0) + F.when(100 * n["distinct"] < 50 * n["all"], 2).otherwise(0))
    capitals = F.when(100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text), 4).otherwise(0)
    return F.get(by_words, F.lit(0)) + capitals + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)


def failure_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones of every part (a lang) and set of failed filters.

    A text fails as repeated if a smaller doc_id has the same one anywhere in
    the table. Copies are counted before they meet, so a text that a third of
    the corpus repeats is a few rows. Rows without a doc_id are neither
    repeated nor make others so.
    """
    judged = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(F.col("text")).alias("failed"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    )
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    marked = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    same = ["digest", "part", "failed", "good", "toxic"]
    copies = marked.groupBy("doc_id", *same).agg(F.count("*").alias("n")).groupBy(*same)
    unnumbered = F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0))
    copies = copies.agg(F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"), unnumbered.alias("n_unnumbered"))
    original = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    originals = F.col("n_unnumbered") + F.when(original, F.col("n_first")).otherwise(0)
    copies = copies.withColumn("originals", originals)
    both = F.explode(F.array(F.struct(F.col("failed"), F.col("originals").alias("n")), F.struct((F.col("failed") + REPEATED).alias("failed"), (F.col("n") - F.col("originals")).alias("n"))))
    cells = copies.select("part", "good", "toxic", both.alias("cell")).select("part", "good", "toxic", "cell.*")
    total = lambda weight: F.sum(F.col("n") * weight).cast("long")
    return cells.groupBy("part", "failed").agg(total(F.lit(1)).alias("documents"), total(F.col("good")).alias("good"), total(F.col("toxic")).alias("toxic"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left of ``cells``, a row for each set of failed filters, after each set of filters is applied."""
    masks = np.arange(len(cells))
    failures, left, applied = np.zeros(len(cells), np.int64), cells.sum(axis=0), 0
    states = np.zeros_like(cells)
    states[0] = left
    for turn in range(1, len(cells)):
        bit = turn & -turn
        applied ^= bit
        fails = masks & bit > 0
        if applied & bit:
            left = left - cells[fails & (failures == 0)].sum(axis=0)
            failures[fails] += 1
        else:
            failures[fails] -= 1
            left = left + cells[fails & (failures == 0)].sum(axis=0)
        states[applied] = left
    return states


def order_steps(cells: np.ndarray) -> Iterator[tuple]:
    """For every order of the filters and every step: the counts of ``STEPS_SCHEMA`` after the part."""
    states, masks = survivors(cells), np.arange(len(cells))
    rows, total = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        applied = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            gone = states[applied] - states[applied | bit]
            applied |= bit
            total[name] += gone[0]
            rows.append((name, "".join(order), step, states[applied][0], gone[0], cells[masks & bit > 0, 0].sum() - gone[0], cells[bit, 0], gone[1], gone[2]))
    return ((*row, total[name]) for name, *row in rows)


def _part_steps(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    table = np.zeros((1 << len(FILTERS), len(COUNTS)), np.int64)
    table[cells["failed"]] = cells[list(COUNTS)]
    rows = pd.DataFrame(order_steps(table), columns=[field.split()[0] for field in STEPS_SCHEMA.split(", ")][1:])
    rows.insert(0, "part", key[0])
    return rows


def audit_filters(cells: DataFrame) -> DataFrame:
    """For every part, order of the filters and step: what the step's filter removes and what it costs.

    ``kept`` documents are left after the step, ``removed`` go in it,
    ``redundant`` fail its filter but went earlier, ``unique_fails`` fail no
    other, ``good_lost`` and ``toxic_lost`` are among the removed, and
    ``shapley`` is what the filter removes over all orders together. A part
    has at most 32 cells. No cells give no rows.
    """
    return cells.groupBy("part").applyInPandas(_part_steps, STEPS_SCHEMA)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of the five filters over every document, by language."""
    return audit_filters(failure_cells(read_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")))
