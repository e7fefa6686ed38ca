"""Token counts of whole texts, as a public byte-level BPE tokenizer gives them.

A huge text is encoded in chunks that overlap. Each chunk may begin in the
middle of a word, but the tokenizer finds its words from left to right and
looks only ahead: from the first place where both chunks start a word, the
later one is as good as an encoding of the whole text. The chunks are spliced
there, and the overlap grows while there is no such place. Memory depends on
the chunk, not on the text.

Ordinary texts are cut before white space, where a word always starts, and
each distinct piece is encoded once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from barflow.llm.storage import read_documents
from barflow.llm.text_arrays import slices

#: Characters of a chunk; longer texts are encoded in several.
CHUNK = 1 << 16
#: Characters that neighbouring chunks share at first.
OVERLAP = 256
#: A word can depend on so many characters after its start, as in 're, even if it is shorter.
CONTRACTION = 3
#: Pieces that one Python worker remembers before it starts anew.
CACHE_PIECES = 500_000
#: Unicode white space. A word never goes on from another character into white space.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")


class TokenCounter:
    """Counts tokens by a ``tokenizers`` file with byte-level words and neither normaliser nor prefix space."""

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        described = json.loads(definition)
        words = described["pre_tokenizer"] or {}
        if words.get("type") != "ByteLevel" or words.get("add_prefix_space") or not words.get("use_regex", True) or described["normalizer"]:
            raise ValueError("only byte-level tokenizers without normaliser and prefix space are supported")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [token["content"] for token in described["added_tokens"]]
        if any(PIECE.findall(token) != [token] or token[0].isspace() for token in added):
            raise ValueError("added tokens with white space are not supported")
        self.ahead = max([CONTRACTION, *map(len, added)])
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {}

    def word_starts(self, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words of ``text[begin:end]``, and the tokens before each; the end and all tokens come last."""
        found = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        first = np.flatnonzero(np.diff(np.array(found.word_ids, np.int64), prepend=-1))
        offsets = np.array(found.offsets, np.int64)[first, 0]
        return np.append(offsets + begin, end), np.append(first, len(found))

    def count_chunks(self, text: str) -> int:
        """Tokens of a text from overlapping chunks."""
        total, seam, end = 0, 0, min(self.chunk, len(text))
        places, before = self.word_starts(text, seam, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                begin = max(seam, end - overlap)
                stop = min(len(text), end + max(self.chunk, end - begin))
                next_places, next_before = self.word_starts(text, begin, stop)
                # Near its end, a chunk can't know how its words go on.
                settled = places[(places >= begin) & np.append(places[1:] + self.ahead <= end, False)]
                common = settled[np.isin(settled, next_places[:-1])]
                if len(common) or begin == seam:
                    break
                overlap *= 4
            meet = common[-1] if len(common) else seam
            total += before[np.searchsorted(places, meet)] - before[np.searchsorted(places, seam)]
            places, before, seam, end = next_places, next_before, meet, stop
        return int(total + before[-1] - before[np.searchsorted(places, seam)])

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        pieces = [PIECE.findall(text) if len(text) <= self.chunk else None for text in texts]
        if len(self.known) > CACHE_PIECES:
            self.known.clear()
        new = list(set().union(*filter(None, pieces)) - self.known.keys())
        self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [self.count_chunks(text) if own is None else sum(map(self.known.__getitem__, own)) for text, own in zip(texts, pieces)]


@lru_cache(2)
def token_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _count(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(definition.value)
        for part in slices(batches):
            texts = pc.fill_null(part.column("text"), "")
            counts = pa.array(counter.count(texts.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), counts], ["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Per row of ``documents``: doc_id, n_bytes (UTF-8) and n_tokens of its whole text.

    ``tokenizer_path`` is a ``tokenizers`` file, by default the one for English
    in the folder that TOKENIZER_DIR names. No tokens are added, but special
    strings inside a text count as the one token that they stand for. Null and
    empty texts have no tokens. Other columns are ignored; repeated rows are
    counted one by one.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    return documents.select("doc_id", "text").mapInArrow(_count(definition), "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    return count_tokens(read_documents(spark, root)).withColumn("over_limit", F.col("n_tokens") > limit)
