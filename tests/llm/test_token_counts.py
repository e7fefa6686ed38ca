"""Token counts against the tokenizer library itself, over texts made up to be awkward to cut."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barflow.llm.token_counts import TokenCounter, count_tokens, document_token_counts
from tests.conftest import data_root

PARTS = ["word", " word", "  ", "\n\n", "\t", "\x1c", "　", "'re", "'ll", "'", "12345", "!!", "<|endoftext|>", "<|endof", "é", "日本語", "\U0001f600", "A" * 40, " " * 30, "?" * 25]


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def expected(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(("chunk", "overlap"), [(20, 1), (50, 8), (64, 30), (1000, 16)])
def test_chunks_count_as_the_whole_text(definition, expected, chunk, overlap):
    counter = TokenCounter(definition, chunk, overlap)
    chance = random.Random(chunk)
    for _ in range(300):
        text = "".join(chance.choices(PARTS, k=chance.randrange(1, 120)))
        assert counter.count([text]) == [counter.count_chunks(text)] == [expected(text)], text
    for text in ("a" * 5000, " " * 5000, "a" * 3000 + " b" * 900, "x<|endoftext|>" * 300):
        assert counter.count_chunks(text) == expected(text)


def test_counts_of_rows(spark, expected):
    texts = [None, "", " ", "It's <|endoftext|> here", "same", "same", "long words " * 30_000, "ü" * 70_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("other"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(rows).collect()}
    assert got == {i: (len((t or "").encode()), expected(t or "")) for i, t in enumerate(texts)}
    assert count_tokens(rows.limit(0)).count() == 0


def test_counts_of_the_document_table(spark, expected):
    root = data_root("sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = document_token_counts(spark, root).collect()
    assert {r.doc_id: (r.n_tokens, r.over_limit) for r in got} == {i: (n := expected(t), n > 1024) for i, t in texts.items()}


def test_other_kinds_of_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        TokenCounter(file.read())
