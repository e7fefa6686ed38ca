"""Leaked credentials: known shapes, and strings that a tokenizer finds no words in.

A subword vocabulary packs written language into few tokens. Random strings
fall apart into short ones, so few characters per token give away keys that
no pattern knows. Digests and identifiers look just as random and are public;
they are told apart by shape first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.storage import read_documents
from barflow.llm.text_arrays import slices
from barflow.llm.tokens import parse_ranks, read_ranks

#: Kinds of spans in the order that equal starts are listed in.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Length from which on a random string counts, and that of its longest part between separators.
MIN_LENGTH, MIN_PART = 16, 8
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_LENGTH},}}")
_UUID = r"(?<![A-Za-z0-9])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])"
PART = re.compile(rf"{_UUID}|[A-Za-z0-9]+")
#: MD5, SHA-1, SHA-2 digests, UUIDs and plain numbers.
PUBLIC = re.compile(rf"[0-9a-fA-F]{{32}}|[0-9a-fA-F]{{40}}|[0-9a-fA-F]{{56}}|[0-9a-fA-F]{{64}}|[0-9a-fA-F]{{96}}|[0-9a-fA-F]{{128}}|{_UUID}|[0-9]+")
#: Random letters and digits give about 1.5 characters a token, written words 2.5 and more.
MOST_CHARACTERS_PER_TOKEN = 2.0
#: The same for letters alone, as long rare words come close to 2.
MOST_LETTERS_PER_TOKEN = 1.9
#: Splits off what the vocabulary was made for: words, digits and signs.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(1)
def _tokenizer(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte-bpe", pat_str=_SPLIT, mergeable_ranks=parse_ranks(ranks), special_tokens={})


def known_shapes(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every assigned secret, access key and long hexadecimal string."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def random_strings(text: str, tokenizer: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """Start, kind and end of strings of ``MIN_LENGTH`` characters or more with few characters per token.

    Parts between separators are judged by themselves, so a path around a key
    doesn't hide it; neighbouring random parts make one string.
    """
    found = []
    for m in CANDIDATE.finditer(text):
        runs, last = [], False
        for part in PART.finditer(text, m.start(), m.end()):
            most = MOST_LETTERS_PER_TOKEN if part[0].isalpha() else MOST_CHARACTERS_PER_TOKEN
            random = not PUBLIC.fullmatch(part[0]) and len(part[0]) <= most * len(tokenizer.encode_ordinary(part[0]))
            if random and last:
                runs[-1] = (runs[-1][0], part.end(), max(runs[-1][2], len(part[0])))
            elif random:
                runs.append((part.start(), part.end(), len(part[0])))
            last = random
        found += [(start, 3, end) for start, end, longest in runs if end - start >= MIN_LENGTH and longest >= MIN_PART]
    return found


def _spans(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks.value)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for part in slices(batches):
            rows = []
            for text in part.column("text").to_pylist():
                found = known_shapes(text) + random_strings(text, tokenizer) if text else []
                rows.append([{"kind": KINDS[k], "start": start, "end": end} for start, k, end in sorted(found)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.list_(kind))], ["doc_id", "secrets"])

    return run


def find_secrets(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per row of ``documents``: doc_id and secrets, an array of kind, start and end (exclusive, in code points).

    Spans of one kind don't overlap; those of different kinds may. Null and
    empty texts have none. Other columns are ignored.
    """
    spark = documents.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))
    return documents.select("doc_id", "text").mapInArrow(_spans(ranks), "doc_id long, secrets array<struct<kind:string,start:int,end:int>>")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of each known shape every document holds, and where all that were found stand."""
    found = find_secrets(read_documents(spark, root))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
