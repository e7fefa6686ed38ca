"""Byte-level BPE over whole columns of text, and back.

Texts are cut into slices without a regular expression. Every character gets a
class, and each class is a function from the state of the slice before it to
the state after it. Composing functions is associative, so blocks of characters
are composed side by side, the blocks' functions are joined by a scan, and then
every character knows its state and whether a slice starts there. Equal slices
are merged once, all new ones of a batch side by side, and kept in a cache.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from barflow.llm.storage import read_documents
from barflow.llm.text_arrays import BYTE_VALUES, flat_bytes, range_hashes, slices

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Letters that a slice starting with an apostrophe may end after.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Slices that the cache of one Python worker holds before it starts anew.
CACHE_SLICES = 500_000
#: Slices longer than this are merged one by one with a heap.
LONG_SLICE = 200
#: Rank of neighbours that don't merge; ids are smaller.
NO_RANK = 1 << 20


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Class of every code point by its Unicode properties."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            table[ord(every[found.start()]) : ord(every[found.end() - 1]) + 1] = kind
    return table


#: Classes beyond the first three. An apostrophe may open a contraction with one or two letters; white
#: space belongs to what follows only if it is the last before something else, and joins it only if it is a blank.
SHORT, LONG, WHITE, GAP, BLANK = range(3, 8)
CLASSES = 8
#: States of the slice that a character leaves open; LAST is one letter, NEXT_TO_LAST two before the end of a contraction.
IN_OTHER, IN_LETTERS, IN_NUMBERS, IN_WHITE, AFTER_BLANK, LAST, NEXT_TO_LAST, CLOSED = range(8)
#: Characters whose functions are composed one after another, in all blocks at once.
BLOCK = 64


@lru_cache(1)
def transitions() -> tuple[np.ndarray, np.ndarray]:
    """By class and state before: the state after, and whether a slice starts. Classes from ``CLASSES`` on begin a text."""
    after = np.zeros((2 * CLASSES, 8), np.uint8)
    starts = np.ones((2 * CLASSES, 8), bool)
    opened = {OTHER: IN_OTHER, LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SHORT: LAST, LONG: NEXT_TO_LAST, WHITE: IN_WHITE, GAP: CLOSED, BLANK: AFTER_BLANK}
    for kind, state in opened.items():
        after[[kind, kind + CLASSES]] = state
    goes_on = [(kind, before, opened[kind]) for kind, own in ((OTHER, IN_OTHER), (LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS)) for before in (own, AFTER_BLANK)]
    # within other characters, or after a blank, an apostrophe is one of them
    goes_on += [(kind, before, IN_OTHER) for kind in (SHORT, LONG) for before in (IN_OTHER, AFTER_BLANK)]
    goes_on += [(LETTER, LAST, CLOSED), (LETTER, NEXT_TO_LAST, LAST), (WHITE, IN_WHITE, IN_WHITE)]
    for kind, before, state in goes_on:
        after[kind, before], starts[kind, before] = state, False
    return after, starts


def slice_classes(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Class of every character, from itself and the few after it; ``offsets`` are the texts' first characters and the end."""
    kinds = character_classes()[codes]
    edge = np.zeros(len(codes) + 3, bool)
    edge[offsets] = True
    white = kinds == SPACE
    before_solid = np.append(~white[1:], False) & ~edge[1 : len(codes) + 1]
    kinds = np.where(white, np.where(before_solid, np.where(codes == 0x20, BLANK, GAP), WHITE), kinds).astype(np.uint8)
    quotes = np.flatnonzero(codes == ord("'"))
    padded = np.concatenate([codes, np.zeros(3, codes.dtype)])
    for ending in CONTRACTIONS:
        found = quotes
        for i, letter in enumerate(ending, 1):
            found = found[(padded[found + i] == ord(letter)) & ~edge[found + i]]
        kinds[found] = SHORT if len(ending) == 1 else LONG
    kinds[offsets[:-1][offsets[:-1] < offsets[1:]]] += CLASSES
    return kinds


def slice_starts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks the characters that start a slice."""
    after, starts = (table.ravel() for table in transitions())
    kinds = slice_classes(codes, offsets)
    # one row for each place in a block, one column for each block; the filling at the end is never read
    steps = np.zeros(-(-len(kinds) // BLOCK) * BLOCK, np.uint8)
    steps[: len(kinds)] = kinds
    steps = np.ascontiguousarray(steps.reshape(-1, BLOCK).T) * np.uint8(8)
    composed = np.tile(np.arange(8, dtype=np.uint8), (steps.shape[1], 1))
    for step in steps:
        composed = after[step[:, None] + composed]
    reach = 1
    while reach < len(composed):
        composed[reach:] = np.take_along_axis(composed[reach:], composed[:-reach].astype(np.intp), 1)
        reach *= 2
    state = np.append(np.uint8(0), composed[:-1, 0])
    marks = np.empty(steps.shape, bool)
    for place, step in enumerate(steps):
        at = step + state
        marks[place], state = starts[at], after[at]
    return marks.T.ravel()[: len(kinds)]


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """Id of every token of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}


class Vocabulary:
    """Ranks of a ``.tiktoken`` file: which neighbours merge, and the bytes of every id."""

    def __init__(self, ranks: bytes):
        self.ids = parse_ranks(ranks)
        tokens = sorted(self.ids, key=self.ids.get)
        self.single = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token in tokens:
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = self.ids[token]
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.lengths = np.zeros(max(self.ids.values()) + 1, np.int64)
        self.lengths[[self.ids[t] for t in tokens]] = [len(t) for t in tokens]
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.known: dict[int, int] = {}
        self.forget()

    def forget(self) -> None:
        self.known.clear()
        self.cached_first = self.cached_counts = self.cached_ids = np.zeros(0, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def merge_long(self, piece: bytes) -> list[int]:
        """Ids of one long slice: always the lowest rank first, the leftmost of equals."""
        ids, after, before = self.single[np.frombuffer(piece, np.uint8)].tolist(), [*range(1, len(piece) + 1)], [*range(-1, len(piece) - 1)]
        heap = [(self.pairs[k], i, k) for i in range(len(ids) - 1) if (k := ids[i] << 32 | ids[i + 1]) in self.pairs]
        heapq.heapify(heap)
        while heap:
            rank, i, key = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= len(ids) or ids[i] << 32 | ids[j] != key:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (k := ids[a] << 32 | ids[b]) in self.pairs:
                    heapq.heappush(heap, (self.pairs[k], a, k))
        return [x for x in ids if x >= 0]

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the slices end to end, and how many each has; every round merges one pair in each slice."""
        sizes = ends - starts
        piece = np.repeat(np.arange(len(starts)), sizes)
        ids = self.single[data[np.arange(len(piece)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)]]
        done_ids, done_piece = [], []
        for i in np.flatnonzero(sizes > LONG_SLICE):
            merged = self.merge_long(data[starts[i] : ends[i]].tobytes())
            done_ids.append(np.array(merged, np.int64))
            done_piece.append(np.full(len(merged), i))
        short = sizes[piece] <= LONG_SLICE
        ids, piece = ids[short], piece[short]
        ranks = np.full(len(ids), NO_RANK, np.int64)
        if len(ids) > 1:
            ranks[:-1] = np.where(piece[1:] == piece[:-1], self.rank(ids[:-1], ids[1:]), NO_RANK)
        while len(ids):
            first = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            best = np.minimum.reduceat(ranks << 40 | np.arange(len(ids)), first)
            going = best >> 40 < NO_RANK
            still = np.repeat(going, np.diff(np.append(first, len(ids))))
            done_ids.append(ids[~still])
            done_piece.append(piece[~still])
            at = best[going] & ((1 << 40) - 1)
            at -= np.cumsum(~still)[at]
            ids, piece, ranks = ids[still], piece[still], ranks[still]
            ids[at] = ranks[at]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            ids, piece, ranks = ids[keep], piece[keep], ranks[keep]
            for left in (at - 1, at):
                left = left[left >= 0]
                right = np.minimum(left + 1, len(ids) - 1)
                joined = (piece[left] == piece[right]) & (right > left)
                ranks[left] = np.where(joined, self.rank(ids[left], ids[right]), NO_RANK)
        piece = np.concatenate(done_piece)
        return np.concatenate(done_ids)[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(starts))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the index of each text's first id (one more than texts)."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        starts = at[slice_starts(codes, np.searchsorted(at, offsets))]
        ends = np.append(starts[1:], len(data))
        hashes, sample, inverse = np.unique(range_hashes(BYTE_VALUES[data], starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHE_SLICES:
            self.forget()
        rows = np.fromiter(map(self.known.get, hashes.tolist(), repeat(-1)), np.int64, len(hashes))
        new = np.flatnonzero(rows < 0)
        if len(new):
            ids, counts = self.merge(data, starts[sample[new]], ends[sample[new]])
            rows[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(hashes[new].tolist(), rows[new].tolist()))
            self.cached_first = np.concatenate([self.cached_first, len(self.cached_ids) + np.cumsum(counts) - counts])
            self.cached_counts = np.concatenate([self.cached_counts, counts])
            self.cached_ids = np.concatenate([self.cached_ids, ids])
        rows = rows[inverse]
        counts = self.cached_counts[rows]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.cached_ids[np.arange(total[-1]) + np.repeat(self.cached_first[rows] - total[:-1], counts)]
        if not np.array_equal(self.decode(ids)[0], data):
            # Different slices can be made to have the same hash. Then every one is merged by itself.
            ids, counts = self.merge(data, starts, ends)
            total = np.concatenate([[0], np.cumsum(counts)])
        return ids, total[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the ids end to end, and the offset of each id's bytes (one more than ids)."""
        sizes = self.lengths[ids]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.bytes[np.arange(total[-1]) + np.repeat(self.begins[ids] - total[:-1], sizes)], total


@lru_cache(2)
def vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def read_ranks(spark: SparkSession, path: str | None = None) -> bytes:
    """A ``.tiktoken`` rank file; by default the multilingual one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def _encode(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(ranks.value)
        for part in slices(batches):
            data, offsets = flat_bytes(part.column("text"))
            ids, first = vocab.encode(data, offsets)
            ends = np.cumsum(vocab.lengths[ids]) - np.repeat(offsets[:-1], np.diff(first))
            lists = (pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int32))) for values in (ids, ends))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *lists], ["doc_id", "tokens", "ends"])

    return run


def _digests(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(ranks.value)
        for batch in batches:
            tokens = batch.column("tokens")
            sizes, encoded, decoded = [], [], []
            for row in tokens:
                ids = np.asarray(row.values) if row.is_valid else np.zeros(0, np.int32)
                sizes.append(len(ids))
                encoded.append(hashlib.sha256(ids.astype("<u4")).hexdigest())
                decoded.append(hashlib.sha256(vocab.decode(ids)[0]).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def _decode(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(ranks.value)
        for batch in batches:
            texts = [vocab.decode(np.asarray(row.values))[0].tobytes().decode("utf-8", "replace") if row.is_valid else None for row in batch.column("tokens")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return run


def encode_texts(documents: DataFrame, ranks_path: str | None = None, with_ends: bool = False) -> DataFrame:
    """Per row of ``documents``: doc_id and tokens, the ids of its whole text without special tokens.

    ``with_ends`` adds ends, the offset in the text's UTF-8 bytes at which each
    token ends and the next one begins, which locates tokens in the text. Null and empty texts have no tokens. Other columns are ignored; repeated
    rows are encoded one by one.
    """
    spark = documents.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))
    encoded = documents.select("doc_id", "text").mapInArrow(_encode(ranks), "doc_id long, tokens array<int>, ends array<int>")
    return encoded if with_ends else encoded.drop("ends")


def decode_tokens(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per row of ``encoded``: doc_id and text. Null tokens give null; bytes that are no UTF-8 become U+FFFD."""
    spark = encoded.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))
    return encoded.select("doc_id", "tokens").mapInArrow(_decode(ranks), "doc_id long, text string")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes they decode to."""
    ranks = spark.sparkContext.broadcast(read_ranks(spark))
    encoded = encode_texts(read_documents(spark, root))
    return encoded.mapInArrow(_digests(ranks), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
