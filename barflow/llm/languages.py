"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order. A text gets the
language whose profile its own list is least out of place in: every n-gram
adds how many ranks it stands apart, or the length of the profile if missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.storage import filter_in_arrow, held_out, read_documents
from barflow.llm.text_arrays import flat_bytes, mix, slices

#: N-grams in a profile, and in the list of a text.
PROFILE_SIZE = 300
#: Labelled documents of each language that a profile is learned from.
SAMPLE_DOCUMENTS = 1000
#: Languages that are told apart at most, the most frequent ones.
MAX_LANGUAGES = 1000
UNKNOWN = "und"


class Profiles(NamedTuple):
    """Languages in order; the n-grams of any profile, sorted; and the rank of each in each language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


@lru_cache(1)
def _folded() -> np.ndarray:
    """Lower case of every letter's code point, and a space for all other characters."""
    table = np.full(0x110000, 0x20, np.uint64)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            table[i] = ord(c.lower()[0])
    return table


def frequent_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent 1- to 3-grams of each text: text index, hash, count and rank, in that order; ties go by hash."""
    data, offsets = flat_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    first = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), offsets)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    letters = _folded()[codes]
    blank = letters == 0x20
    keys, gram, inside = [], letters, ~blank
    for n in range(1, 4):
        if n > 1:
            # a gram may begin or end with one blank, the word's edge, but not hold one inside
            gram = gram[:-1] << np.uint64(21) | letters[n - 1 :]
            inside = text[: len(gram)] == text[n - 1 :]
            inside &= ~(blank[: len(gram)] & blank[1 : len(gram) + 1])
            if n == 3:
                inside &= ~blank[1 : len(gram) + 1]
        keys.append((text[: len(gram)] << np.uint64(32) | mix(gram + np.uint64(n)) >> np.uint64(32))[inside])
    keys = np.sort(np.concatenate(keys))
    if not len(keys):
        return (np.zeros(0, np.int64),) * 4
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(np.append(begins, len(keys))).astype(np.uint64)
    keys = keys[begins]
    # One number orders by text, falling count and hash. A slice of many texts is small and a long text stands alone, so counts always fit.
    bits = np.uint64(32 - (len(texts) - 1).bit_length())
    most = (np.uint64(1) << bits) - np.uint64(1)
    order = np.sort(((keys >> np.uint64(32)) << bits | most - np.minimum(counts, most)) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF))
    owner = (order >> np.uint64(32) >> bits).astype(np.int64)
    rank = np.arange(len(order)) - np.searchsorted(owner, np.arange(len(texts)))[owner]
    top = rank < PROFILE_SIZE
    order = order[top]
    return owner[top], (order & np.uint64(0xFFFFFFFF)).astype(np.int64), (most - (order >> np.uint64(32) & most)).astype(np.int64), rank[top]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        owner, gram, count, _ = frequent_ngrams(part.column("text"))
        yield pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(owner)), pa.array(gram), pa.array(count)], ["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Profiles from rows of text and lang; rows without a text or language are left out.

    Of each language, about ``SAMPLE_DOCUMENTS`` documents are used, picked by
    the hash of their text; equal texts count once. Only the profiles come to
    the driver.
    """
    labelled = labelled.where("text is not null and lang is not null").select("lang", "text")
    shares = labelled.groupBy("lang").agg((F.lit(SAMPLE_DOCUMENTS * 2.0**30) / F.count("*")).alias("share"))
    # the number of languages bounds what is broadcast
    sample = labelled.join(F.broadcast(shares.orderBy("share", "lang").limit(MAX_LANGUAGES)), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("share")).distinct()
    counts = sample.select("lang", "text").mapInArrow(_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= PROFILE_SIZE).collect()
    languages = sorted({row.lang for row in rows})
    grams = np.array(sorted({row.gram for row in rows}), np.int64)
    ranks = np.full((len(languages), len(grams)), -1, np.int64)
    for row in rows:
        ranks[languages.index(row.lang), np.searchsorted(grams, row.gram)] = row.place - 1
    return Profiles(languages, grams, ranks)


def nearest_language(texts: pa.Array, profiles: Profiles) -> tuple[np.ndarray, np.ndarray]:
    """Index of each text's language, -1 if it has no letter or there are no profiles, and the score."""
    languages, grams, ranks = profiles
    owner, gram, _, rank = frequent_ngrams(texts)
    listed = np.bincount(owner, minlength=len(texts))
    distance = np.full((max(1, len(languages)), len(texts)), 1.0)
    if len(grams):
        at = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
        known = grams[at] == gram
        for i in range(len(languages)):
            apart = np.where(known & (ranks[i, at] >= 0), np.abs(ranks[i, at] - rank), PROFILE_SIZE)
            distance[i] = np.bincount(owner, apart, len(texts)) / np.maximum(1, listed * PROFILE_SIZE)
    found = (listed > 0) & (len(languages) > 0)
    return np.where(found, distance.argmin(0), -1), np.where(found, 1 - distance.min(0), 0.0)


def _predict(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for part in slices(batches):
            best, score = nearest_language(part.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return run


def _identified(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            best, score = nearest_language(part.column("text"), shared.value)
            yield part.filter(pa.array((best >= 0) & (score > 0)))

    return run


def identify_languages(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """Per row of ``documents``: doc_id, lang_pred and score, 1 for a list in the same order as the profile's, 0 for none in common.

    Null texts and texts without a letter get ``und`` and 0, as all texts do
    if there are no profiles; of equally near languages the first by name
    wins. Only the text is looked at.
    """
    shared = documents.sparkSession.sparkContext.broadcast(profiles)
    return documents.select("doc_id", "text").mapInArrow(_predict(shared), "doc_id long, lang_pred string, score double")


def keep_identified(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose language is told, with all their columns; null texts and those without a letter go.

    Profiles are learned from the rows that name their language. Without any
    such row nothing can be told and all rows stay.
    """
    profiles = learn_profiles(documents)
    if not profiles.languages:
        return documents
    return filter_in_arrow(documents, _identified(documents.sparkSession.sparkContext.broadcast(profiles)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by profiles learned from the labelled ones that aren't held out."""
    documents = read_documents(spark, root)
    predicted = identify_languages(documents, learn_profiles(documents.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
