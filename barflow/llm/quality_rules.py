"""Quality rules kept as a ledger: every rule runs once, policies are applied to the stored bits.

``quality_ledger`` measures each document and sets one bit for each rule that
it fails. A policy is a set of rules with a version, so a new policy, or a
report on what each rule costs, reads the ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.storage import read_documents

#: Rules in the order of their bits; each says when a document fails. Measurements are columns of the ledger.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}
#: Rules that each policy applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "prose-1": tuple(RULES),
}
WINDOW = 8
_SPACE = "\\x20\\x09-\\x0D"


def policy_mask(policy: str) -> int:
    """Bits of the rules that a policy applies."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it many times inside one expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows whose content occurs at least twice in the text, the first occurrence included."""
    starts = F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    def covered(found: Column) -> Column:
        places = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
        repeated = _let(places, lambda p: F.transform(p, lambda x, k: F.when(same(x, F.get(p, k - 1)) | same(x, F.get(p, k + 1)), x["i"])))
        gaps = _let(F.sort_array(F.array_compact(repeated)), lambda p: F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def quality_ledger(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, the measurements, and failed, a bit for each of ``RULES``.

    Words are runs of anything but ASCII white space. A null text is measured
    as an empty one. Other columns are ignored and repeated rows are judged
    one by one.
    """
    text = F.coalesce("text", F.lit(""))
    blanks = F.lit(" \t\n\x0b\f\r")
    trimmed = F.trim(text, blanks)
    words = F.when(F.length(trimmed) == 0, F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{_SPACE}]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line, blanks)) > 0)
    measured = documents.select(
        "doc_id",
        _let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                F.when(F.size(w) < WINDOW, 0).otherwise(_let(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words)).cast("long").alias("n_repeat_words"),
            ),
        ).alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
    )
    measured = measured.select("doc_id", "words.*", "n_symbols", "lines.*")
    bits = [F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def policy_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For every rule of a policy: how many documents fail it, and how many would stay if it alone were dropped."""
    mask = policy_mask(policy)
    failed = F.col("failed").bitwiseAND(mask)
    counts = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).alias("bit")) for bit, rule in enumerate(RULES) if mask >> bit & 1)))
    each = counts.select("failed", "n", rules.alias("r")).select("failed", "n", "r.rule", "r.bit")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return each.groupBy("rule").agg(total(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("n_failed"), total(F.col("failed") == F.col("bit")).alias("n_only"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of every document, whether it fails the base policy, and whether the current policy keeps it."""
    failed = F.col("failed")
    return quality_ledger(read_documents(spark, root)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (failed.bitwiseAND(policy_mask("base")) != 0).alias("base_failed"),
        (failed.bitwiseAND(policy_mask("prose-1") | policy_mask("base")) == 0).alias("kept"),
        "failed",
    )
