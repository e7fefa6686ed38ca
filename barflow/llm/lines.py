"""Removal of boilerplate lines, told by how many distinct sites they stand on.

A HyperLogLog sketch per line estimates its sites; sketches merge map-side, so
a line on every page of the web moves as one small row per task. Only lines
whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.storage import all_columns, read_documents, stored

#: Distinct sites from which on a line is boilerplate.
MIN_SITES = 10
#: Estimates within this factor of the threshold are counted exactly; the sketches err by 1.6 % (one standard deviation).
NEAR = 1.25
LAST_ID = (1 << 63) - 1


def _key(line: Column) -> Column:
    """Hash of a line without the white space around it, a carriage return at its end included."""
    return F.xxhash64(F.trim(line, F.lit(" \t\x0b\f\r")))


def boilerplate_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Lines on ``min_sites`` distinct sources or more: the hash of the trimmed line and the smallest ``doc_id`` with it.

    Blank lines are never boilerplate, and a null source is no site.
    """
    lines = documents.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), "source", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.where("line rlike '[^ \\\\t\\\\x0B\\\\f\\\\r]'").select("id", "source", _key(F.col("line")).alias("line"))
    spread = lines.groupBy("line").agg(F.min("id").alias("first_id"), F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(12))).alias("sites"))
    spread = stored(spread.where(F.col("sites") >= min_sites / NEAR), "line-sites")
    near = spread.where(F.col("sites") < min_sites * NEAR)
    exact = lines.join(near.select("line"), "line", "left_semi").groupBy("line").agg(F.countDistinct("source").alias("exact"))
    sure = spread.where(F.col("sites") >= min_sites * NEAR).select("line", "first_id")
    return sure.union(near.join(exact.where(F.col("exact") >= min_sites), "line").select("line", "first_id"))


def remove_boilerplate_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` with boilerplate lines taken out of the text; all other columns and all rows stay.

    A boilerplate line stays in the document with the smallest ``doc_id``, so
    nothing vanishes from the corpus. A document of which no letter or digit
    would remain is a copy rather than a page with boilerplate around it; it
    is left whole for near-duplicate removal. Null texts stay null. A null
    ``doc_id`` counts as the largest.
    """
    boilerplate = stored(boilerplate_lines(documents, min_sites), "boilerplate-lines")
    lines = documents.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), F.explode(F.split("text", "\n")).alias("line")).select("id", _key(F.col("line")).alias("line"))
    removed = lines.join(boilerplate, "line").where("id > first_id").groupBy("id").agg(F.collect_set("line").alias("lines"))
    rows = documents.select(F.struct(*all_columns(documents)).alias("row"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"))
    text = F.col("row.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("lines", _key(line))), "\n")
    cut = rows.join(removed, "id", "left").select("row", F.when(F.col("lines").isNull(), text).otherwise(kept).alias("kept"))
    cut = cut.select("row", F.when(F.col("kept").rlike(r"[\p{L}\p{N}]"), F.col("kept")).otherwise(text).alias("kept"))
    return cut.select(*(F.col("kept").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))


def cross_site_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten sites or more share."""
    return remove_boilerplate_lines(read_documents(spark, root)).select("doc_id", "source", "text")
