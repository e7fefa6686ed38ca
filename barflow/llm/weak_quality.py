"""Quality scores without hand labels: heuristic votes, their accuracies, and a hashed linear scorer.

Several heuristics vote on every document or abstain. Expectation
maximisation estimates how often each votes which way on good and on bad
documents, from how often votes occur together, and so a probability for every
pattern of votes. These probabilities are the labels of a linear scorer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.linear import fit_logistic, probability
from barflow.llm.storage import read_documents, stored
from barflow.llm.text_arrays import ALPHANUMERIC, NOT_SPACE, byte_class, flat_bytes, lookup, mix, owner, slices, sums, window_hashes, words_of

#: Every labeller calls a document good up to the first value and bad from the second on, and abstains between.
LABELLERS = {
    "signs_per_word": (0.02, 0.1),
    "other_than_letters": (0.12, 0.25),
    "capitals": (0.15, 0.4),
    "exclamations_per_word": (0.01, 0.1),
    "words_said_twice_running": (0.01, 0.05),
    "repeated_triples": (0.1, 0.3),
    "words_without_letters": (0.02, 0.1),
}
GOOD, ABSTAIN, BAD = range(3)
#: Words that every share is taken of at least.
SHORT_WORDS = 20
#: Documents that the linear scorer is fitted on, at most about, and the buckets of its features.
SAMPLE_DOCUMENTS, BUCKETS = 4_000, 512
_SIGNS, _DIGITS = byte_class(b"#*$%&|<>{}[]~^=\\_"), byte_class(range(0x30, 0x3A))
_UPPER, _LOWER, _CALLS = byte_class(range(0x41, 0x5B)), byte_class(range(0x61, 0x7B)), byte_class(b"!?")
_BEYOND = byte_class(range(0x80, 0x100))
#: What a character looks like: capitals, digits and characters beyond ASCII are all alike.
_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[_UPPER], _SHAPE[_DIGITS], _SHAPE[_BEYOND], _SHAPE[~NOT_SPACE] = ord("A"), ord("0"), 0x80, 0x20


class Model(NamedTuple):
    """Probability of a good document by pattern of votes, and the coefficients of the scorer."""

    patterns: np.ndarray
    posteriors: np.ndarray
    coefficients: np.ndarray


def votes(texts: pa.Array) -> np.ndarray:
    """One row for each text and one column for each of ``LABELLERS``; all abstain on a text without words."""
    data, offsets = flat_bytes(texts)
    words = words_of(data, offsets, NOT_SPACE)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    total = lambda kind: sums(lookup(kind, data), offsets)
    # a few odd words don't condemn a short text
    count, solid = np.maximum(SHORT_WORDS, np.diff(words.first)), np.maximum(5 * SHORT_WORDS, total(NOT_SPACE))
    lettered = np.logical_or.reduceat(lookup(ALPHANUMERIC, data), words.starts) if len(words.starts) else np.zeros(0, bool)
    letters = total(_UPPER) + total(_LOWER)
    again = np.bincount(text[1:], (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1]), len(texts))
    triples, at = window_hashes(words, 3)
    held = owner(words.first, at)
    triples = np.sort(held.astype(np.uint64) << np.uint64(52) | triples >> np.uint64(12))
    repeated = np.bincount((triples[1:][triples[1:] == triples[:-1]] >> np.uint64(52)).astype(np.int64), minlength=len(texts))
    measured = [
        total(_SIGNS) / count,
        (total(NOT_SPACE) - letters - total(_BEYOND)) / solid,
        total(_UPPER) / np.maximum(5 * SHORT_WORDS, letters),
        total(_CALLS) / count,
        again / count,
        repeated / count,
        np.bincount(text, ~lettered, len(texts)) / count,
    ]
    cast = np.full((len(texts), len(LABELLERS)), ABSTAIN)
    for i, (value, (good, bad)) in enumerate(zip(measured, LABELLERS.values())):
        cast[value <= good, i], cast[value >= bad, i] = GOOD, BAD
    cast[words.first[1:] == words.first[:-1]] = ABSTAIN
    return cast


def patterns(cast: np.ndarray) -> np.ndarray:
    """Votes as one number each."""
    return cast @ 3 ** np.arange(cast.shape[1])


def label_model(seen: np.ndarray, counts: np.ndarray, labellers: int, rounds: int = 100) -> np.ndarray:
    """Probability that a document with each pattern of votes is good, by expectation maximisation.

    A bad document is bad in one way, which few labellers look at, so at the
    start a bad vote outweighs all good ones; the rounds then find out how far
    each labeller can be trusted.
    """
    cast = seen[:, None] // 3 ** np.arange(labellers) % 3
    good = 1 / (1 + np.exp(-2.0 * ((cast == GOOD).sum(1) - labellers * (cast == BAD).sum(1))))
    for _ in range(rounds):
        logs = []
        for weight in (counts * good, counts * (1 - good)):
            table = np.stack([np.bincount(cast[:, i], weight, 3) + 0.1 for i in range(labellers)])
            table /= table.sum(1, keepdims=True)
            # who abstains says nothing
            logs.append(np.log(weight.sum() + 1) + np.where(cast == ABSTAIN, 0, np.log(table[np.arange(labellers), cast])).sum(1))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
    return good


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and bucket of every run of three characters, told by their looks."""
    data, offsets = flat_bytes(texts)
    shape = _SHAPE[data]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    inside = text[2:] == text[:-2]
    runs = shape[:-2] << np.uint64(16) | shape[1:-1] << np.uint64(8) | shape[2:]
    return text[2:][inside], (mix(runs[inside]) % np.uint64(BUCKETS)).astype(np.int64)


def _vote_columns(cast: np.ndarray) -> np.ndarray:
    return np.concatenate([cast == GOOD, cast == BAD], axis=1).astype(float)


def _cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        seen, counts = np.unique(patterns(votes(part.column("text"))), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts)], ["pattern", "n"])


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        cast = votes(part.column("text"))
        text, bucket = _buckets(part.column("text"))
        held = np.bincount(text * BUCKETS + bucket, minlength=part.num_rows * BUCKETS).reshape(-1, BUCKETS)
        rows = np.concatenate([held / np.maximum(1, held.sum(1, keepdims=True)) * 10, _vote_columns(cast)], axis=1).astype(np.float32)
        ends = np.arange(part.num_rows + 1, dtype=np.int32) * rows.shape[1]
        yield pa.RecordBatch.from_arrays([pa.array(patterns(cast)), pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))], ["pattern", "features"])


def learn_model(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Model:
    """Votes of all documents give the label model; about ``sample`` documents, picked by a hash, the linear scorer.

    Only counts of vote patterns (3 to the power of the labellers at most) and
    the sample's features come to the driver.
    """
    texts = documents.select("text")
    rows = texts.mapInArrow(_cast, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    seen, counts = np.array([row.pattern for row in rows], np.int64), np.array([row.n for row in rows], float)
    posteriors = label_model(seen, counts, len(LABELLERS))
    share = min(1.0, sample / max(1.0, counts.sum()))
    picked = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # equal texts share a hash: a large group of copies counts as one
    trained = stored(picked.distinct().mapInArrow(_training_rows, "pattern long, features array<float>"), "quality-sample").toArrow()
    features = trained["features"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(trained), -1 if len(trained) else BUCKETS + 2 * len(LABELLERS))
    targets = posteriors[np.searchsorted(seen, trained["pattern"].to_numpy())] if len(trained) else np.zeros(0)
    return Model(seen, posteriors, fit_logistic(features, targets))


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, posteriors, coefficients = shared.value
        for part in slices(batches):
            cast = votes(part.column("text"))
            text, bucket = _buckets(part.column("text"))
            size = np.maximum(1, np.bincount(text, minlength=part.num_rows))
            looks = 10 * np.bincount(text, coefficients[bucket], part.num_rows) / size
            score = probability(np.concatenate([looks[:, None], _vote_columns(cast)], axis=1), np.concatenate([[1.0], coefficients[BUCKETS:]]))
            pattern = patterns(cast)
            at = np.minimum(np.searchsorted(seen, pattern), max(0, len(seen) - 1))
            label = posteriors[at] if len(seen) else np.full(part.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(pattern), pa.array(label), pa.array(score)], ["doc_id", "votes", "weak_label", "score"])

    return run


def score_quality(documents: DataFrame, model: Model) -> DataFrame:
    """Per row of ``documents``: doc_id, votes, weak_label and score, the probability of a good document.

    ``votes`` has a base-3 digit for each labeller, the first one lowest: 0
    good, 1 abstains, 2 bad. Null and empty texts get no vote. Only the text
    is looked at; repeated rows are scored one by one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select("doc_id", "text").mapInArrow(_score(shared), "doc_id long, votes long, weak_label double, score double")


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by a scorer that learned from heuristic votes, and whether it is worth keeping."""
    documents = read_documents(spark, root)
    scored = score_quality(documents, learn_model(documents))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).withColumn("kept", F.col("score") >= 0.5)
