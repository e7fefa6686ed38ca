"""Documents that quote benchmark items, found by one Aho-Corasick automaton over normalised text."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.storage import filter_in_arrow, read_documents
from barflow.llm.text_arrays import ALPHANUMERIC, LOWER, flat_bytes, slices, words_of

#: Text of benchmark items that one automaton holds, about 360 MB in each Python worker; more items make more passes over the documents.
BLOCK_CHARACTERS = 1_000_000
_NORMAL = bytes(np.where(ALPHANUMERIC, LOWER, 0x20).astype(np.uint8))


def normalised(text: bytes) -> list[bytes]:
    """Lower-cased words of letters, digits and characters beyond ASCII."""
    return text.translate(_NORMAL).split()


def item_windows(items: list[tuple[str, str | None]], length: int) -> dict[str, tuple[int, list[str]]]:
    """For every window of the items its number of words and the items that hold it; a shorter item is one window."""
    found: dict[str, tuple[int, list[str]]] = {}
    for item, text in items:
        words = normalised((text or "").encode())
        size = min(length, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            key = (b" " + b" ".join(words[i : i + size]) + b" ").decode("latin-1")
            owners = found.setdefault(key, (size, []))[1]
            if item not in owners:
                owners.append(item)
    return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    block, held = [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")), "text").toLocalIterator():
        block.append((row[0], row[1]))
        held += len(row[1] or "")
        if held >= BLOCK_CHARACTERS:
            yield block
            block, held = [], 0
    yield block


def _runs(marks: np.ndarray) -> np.ndarray:
    """Start and end of every run of positive marks, alternating."""
    return np.flatnonzero(np.diff(np.concatenate([[0], (marks > 0).astype(np.int8), [0]])))


def _automaton(windows: dict[str, tuple[int, list[str]]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for key, value in windows.items():
        automaton.add_word(key, value)
    if len(automaton):
        automaton.make_automaton()
    return automaton


def _scan(windows):
    """Add the words and items found by one automaton to those of earlier passes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(windows.value)
        for part in slices(batches):
            data, offsets = flat_bytes(part.column("text"))
            body, counts, runs, items, spans = data.tobytes(), [], [], [], []
            for i, (hit, known) in enumerate(zip(part.column("hit_words").to_pylist(), part.column("items").to_pylist())):
                text = body[offsets[i] : offsets[i + 1]]
                words = normalised(text)
                plain = b" " + b" ".join(words) + b" "
                found = list(automaton.iter(plain.decode("latin-1"))) if words and len(automaton) else []
                if found:
                    blanks = np.flatnonzero(np.frombuffer(plain, np.uint8) == 0x20)
                    last = np.searchsorted(blanks, [end for end, _ in found])
                    marks = np.zeros(len(words) + 1, np.int64)
                    np.add.at(marks, last - [size for _, (size, _) in found], 1)
                    np.add.at(marks, last, -1)
                    np.add.at(marks, hit[::2], 1)
                    np.add.at(marks, hit[1::2], -1)
                    hit = _runs(np.cumsum(marks[:-1])).tolist()
                    known = sorted({*known, *(item for _, (_, owners) in found for item in owners)})
                counts.append(len(words))
                runs.append(hit)
                items.append(known)
                spans.append(_original_spans(text, hit))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text"), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.list_(pa.int32()))],
                ["doc_id", "text", "n_words", "hit_words", "items", "hit_spans"],
            )

    return run


def _original_spans(text: bytes, runs: list[int]) -> list[int]:
    """Runs of words as code-point offsets of the original text."""
    if not runs:
        return []
    data = np.frombuffer(text, np.uint8)
    words = words_of(data, np.array([0, len(data)]), ALPHANUMERIC)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    edges = np.array(runs)
    edges[::2], edges[1::2] = points[words.starts[edges[::2]]], points[words.ends[edges[1::2] - 1]]
    return edges.tolist()


def find_contamination(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Per row of ``documents``: doc_id, text, n_words, hit_words, items and hit_spans.

    ``hit_words`` and ``hit_spans`` alternate start and end (exclusive) of the
    runs of quoted words, counted in words and in code points of the text as
    it came. ``items`` lists the ``item_id`` values found, sorted as strings;
    a null one is called "null". Null and empty texts have no words. An empty
    benchmark finds nothing. Other columns are ignored and repeated rows are
    judged one by one. The benchmark is read in blocks of bounded size, one
    automaton and one pass over the documents for each.
    """
    spark = documents.sparkSession
    empty = "cast(array() as array<int>)"
    rows = documents.select("doc_id", "text", F.expr(empty).alias("hit_words"), F.expr("cast(array() as array<string>)").alias("items"))
    for block in _blocks(benchmark):
        windows = spark.sparkContext.broadcast(item_windows(block, length))
        rows = rows.mapInArrow(_scan(windows), "doc_id long, text string, n_words long, hit_words array<int>, items array<string>, hit_spans array<int>")
    return rows


def _clean(windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(windows.value)
        for part in slices(batches):
            data, offsets = flat_bytes(part.column("text"))
            body, clean = data.tobytes(), []
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                plain = b" " + b" ".join(normalised(body[start:end])) + b" "
                clean.append(not len(automaton) or next(automaton.iter(plain.decode("latin-1")), None) is None)
            yield part.filter(pa.array(clean, pa.bool_()))

    return run


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The rows of ``documents`` that quote no window of a benchmark item, with all their columns.

    Null and empty texts quote nothing and stay.
    """
    spark = documents.sparkSession
    for block in _blocks(benchmark):
        documents = filter_in_arrow(documents, _clean(spark.sparkContext.broadcast(item_windows(block, length))))
    return documents


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in 10-word windows of benchmark items, and which items they are."""
    found = find_contamination(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    hit = F.aggregate(F.transform("hit_words", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0), lambda a, x: a + x).cast("long")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )
