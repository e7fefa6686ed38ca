"""Removal of long passages that an earlier document already holds.

Windows are compared level by level. Windows of half the span come first, and
only those found in two documents are extended to twice their length, the full
span. A full window is represented at the first level by the smallest hash
among the half windows inside it, so equal windows always agree on it while
only about one half window in thirteen has to be shuffled.

What is removed is settled at the full span. Doubling then goes on until no
window is shared, to tell how long the copied passages are: a section taken over
as a whole differs from a patchwork of short phrases. These levels need not
compare every window. Of any ``span`` full windows in a row the one with the
smallest hash is an anchor, the same in every copy, and only windows that begin
at an anchor are extended.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.storage import read_documents, stored
from barflow.llm.text_arrays import NOT_SPACE, Words, flat_bytes, owner, range_hashes, slices, window_hashes, words_of

LAST_ID = (1 << 63) - 1


def _slide(values: np.ndarray, width: int, smallest_or_largest: np.ufunc) -> None:
    """Replace every value by the smallest or largest of the ``width`` values from it on; the last ones see fewer."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values[:-step] = smallest_or_largest(values[:-step], values[step:])
        done += step


def _smallest_inside(words: Words, span: int, half: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``span`` words: its first word and the smallest hash of a half window in it."""
    hashes, at = window_hashes(words, half)
    if not len(at):
        return at, hashes
    low = np.full(len(words.hashes) + span, np.iinfo(np.uint64).max, np.uint64)
    low[at] = hashes
    _slide(low, span - half + 1, np.minimum)
    ends = words.first[1:][owner(words.first, at)]
    at = at[at + span <= ends]
    return at, low[at]


def _anchored_windows(words: Words, at: np.ndarray, hashes: np.ndarray, shared: np.ndarray, span: int) -> pa.Array:
    """For every text and anchor, the hashes of the windows of 2, 4, 8, ... spans from there on that may be shared as a whole.

    ``at`` and ``hashes`` are the full windows of all texts, ``shared`` those
    that may stand in two documents. Anchors of a text with the same windows
    count once.
    """
    n = len(words.hashes)
    alike = np.zeros(n + 2 * span, bool)
    alike[at] = shared
    place = np.arange(len(alike))
    # words from each full window's start to the end of the run of shared windows that it belongs to
    reach = np.minimum.accumulate(np.where(alike, len(alike), place)[::-1])[::-1] - place + span - 1
    own = np.full(len(alike), np.iinfo(np.uint64).max, np.uint64)
    own[at] = hashes
    low = own.copy()
    _slide(low, span, np.minimum)
    # a window is an anchor if it has the smallest hash of any ``span`` shared windows in a row that hold it
    chosen = np.zeros(len(alike) + span - 1, np.uint64)
    chosen[span - 1 :] = np.where(alike & (reach >= 2 * span - 1), low, 0)
    _slide(chosen, span, np.maximum)
    anchors = np.flatnonzero(alike & (chosen[: len(alike)] == own) & (reach >= 2 * span))
    levels, length = [], 2 * span
    while (long_enough := reach[anchors] >= length).any():
        level = np.zeros(len(anchors), np.uint64)
        starts = anchors[long_enough]
        level[long_enough] = range_hashes(words.hashes, starts, starts + length)
        levels.append(level)
        length *= 2
    text = owner(words.first, anchors)
    if levels:
        table = np.stack(levels, axis=1)
        depth = np.log2(reach[anchors] // span).astype(np.int64)
        last = table[np.arange(len(anchors)), depth - 1]
        order = np.lexsort((last, depth, text))
        key = np.stack([text.astype(np.uint64), depth.astype(np.uint64), last])[:, order]
        order = order[np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0))]
        text, depth, table = text[order], depth[order], table[order]
        values = table[np.arange(table.shape[1]) < depth[:, None]]
    else:
        depth, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    each = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(depth)), pa.int32()), _long_array(values))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(words.first))), pa.int32()), each)


def _long_array(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _half_windows(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = words_of(*flat_bytes(part.column("text")), NOT_SPACE)
            at, low = _smallest_inside(words, span, span // 2)
            text = owner(words.first, at)
            new = np.ones(len(at), bool)
            new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1])
            yield pa.RecordBatch.from_arrays([_long_array(low[new]), part.column("id").take(pa.array(text[new]))], ["window", "id"])

    return run


def _full_windows(span: int):
    """Hashes of the full windows whose half window is shared; texts without one are finished at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = words_of(*flat_bytes(part.column("text")), NOT_SPACE)
            at, low = _smallest_inside(words, span, span // 2)
            hashes, starts = window_hashes(words, span)
            bounds, found, alike = np.searchsorted(at, words.first), [], np.zeros(len(at), bool)
            for i, shared in enumerate(part.column("shared")):
                own = slice(bounds[i], bounds[i + 1])
                keep = np.isin(low[own].view(np.int64), np.asarray(shared.values)) if shared.is_valid else np.zeros(0, bool)
                found.append(np.unique(hashes[own][keep].view(np.int64)) if keep.any() else None)
                if len(keep):
                    alike[own] = keep
            longer = _anchored_windows(words, starts, hashes, alike, span)
            columns = [part.column("id"), part.column("doc_id"), part.column("text"), pa.array(found, pa.list_(pa.int64())), longer]
            yield pa.RecordBatch.from_arrays(columns, ["id", "doc_id", "text", "windows", "longer"])

    return run


def _kept_words(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = flat_bytes(part.column("text"))
            words = words_of(data, offsets, NOT_SPACE)
            hashes, at = window_hashes(words, span)
            bounds, covered = np.searchsorted(at, words.first), np.zeros(len(words.hashes) + 1, np.int64)
            for i, repeated in enumerate(part.column("repeated")):
                if repeated.is_valid:
                    own = slice(bounds[i], bounds[i + 1])
                    hit = at[own][np.isin(hashes[own].view(np.int64), np.asarray(repeated.values))]
                    np.add.at(covered, hit, 1)
                    np.add.at(covered, hit + span, -1)
            removed = np.cumsum(covered[:-1]) > 0
            body, texts = data.tobytes(), []
            for i in range(part.num_rows):
                own = np.arange(words.first[i], words.first[i + 1])
                own = own[~removed[own]]
                texts.append(b" ".join([body[s:e] for s, e in zip(words.starts[own].tolist(), words.ends[own].tolist())]).decode())
            sums = np.concatenate([[0], np.cumsum(removed)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(sums[words.first])), pa.array(texts, pa.string()), part.column("longest")],
                ["doc_id", "n_words", "n_removed", "kept_text", "longest"],
            )

    return run


def _longest_passages(anchored: DataFrame, span: int) -> DataFrame:
    """Per id, the length of the longest window that a smaller id has too, among windows of 2, 4, 8, ... spans.

    ``anchored`` has an id and the hashes of the windows from one anchor on,
    the shortest first. Every turn keeps the anchors whose window is shared and
    doubles it, until none is left, at the latest when windows are longer than
    the longest text.
    """
    found, length = [], span
    while True:
        length *= 2
        level = anchored.withColumn("window", F.get("windows", F.lit(len(found)))).where("window is not null")
        shared = level.groupBy("window").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("window", "low")
        anchored = stored(level.join(shared, "window").select("id", "windows", "low"), "longer-passages")
        found.append(anchored.where("low < id").select("id", F.lit(length).cast("long").alias("longest")))
        anchored = anchored.drop("low")
        if anchored.isEmpty():
            return reduce(DataFrame.union, found).groupBy("id").agg(F.max("longest").alias("longest"))


def remove_repeated_passages(documents: DataFrame, span: int = 50) -> DataFrame:
    """Per row of ``documents``: doc_id, n_words, n_removed, kept_text and longest.

    ``kept_text`` has the words that stay, joined by one space. ``longest`` is
    the length of the longest window of 1, 2, 4, ... spans found that an earlier
    document holds as a whole, 0 without any. A passage of ``n`` words is
    recognised by a window of at least the largest such length up to
    ``n - span + 1``.

    A word goes if a window of ``span`` consecutive words covers it that also
    stands in a document with a smaller ``doc_id``; windows are judged on the
    input. Windows are compared by 64-bit hashes. Words are runs of anything
    but ASCII white space. A null text has no words. Rows that share a
    ``doc_id`` don't affect each other, and a null ``doc_id`` counts as larger
    than all others. Other columns are ignored.
    """
    rows = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"))
    half = stored(rows.select("id", "text").mapInArrow(_half_windows(span), "window long, id long"), "half-windows")
    twice = stored(half.groupBy("window").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("window"), "shared-half-windows")
    shared = half.join(twice, "window", "left_semi").groupBy("id").agg(F.collect_set("window").alias("shared"))
    texts = stored(
        rows.join(shared, "id", "left").select("id", "doc_id", "text", "shared").mapInArrow(
            _full_windows(span), "id long, doc_id long, text string, windows array<long>, longer array<array<long>>"
        ),
        "candidate-passages",
    )
    full = texts.where("windows is not null").select("id", F.explode("windows").alias("window"))
    first = stored(full.groupBy("window").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("window", "low"), "repeated-windows")
    repeated = full.join(first, "window").where("low < id").groupBy("id").agg(F.collect_set("window").alias("repeated"))
    longest = _longest_passages(texts.select("id", F.explode("longer").alias("windows")), span)
    repeated = repeated.join(longest, "id", "left").withColumn("longest", F.coalesce("longest", F.lit(span)))
    kept = "doc_id long, n_words long, n_removed long, kept_text string, longest long"
    whole = texts.where("windows is null").select("doc_id", "text", F.lit(None).cast("array<long>").alias("repeated"), F.lit(0).cast("long").alias("longest"))
    cut = texts.where("windows is not null").join(repeated, "id", "left").select("doc_id", "text", "repeated", F.coalesce("longest", F.lit(0)).cast("long").alias("longest"))
    return whole.union(cut).mapInArrow(_kept_words(span), kept)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of 50 words known from earlier documents are gone, as a digest."""
    kept = remove_repeated_passages(read_documents(spark, root))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), F.col("longest").alias("longest_passage"))
