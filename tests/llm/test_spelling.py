"""Spelling variants against a comparison of all pairs of words; the words are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((v for v in known if one_edit(v, w)), key=lambda v: (-known[v], v)) for w in known}
    form = {w: v[0] if v and known[v[0]] >= 5 * known[w] else None for w, v in near.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {w: (form[w], root(w), n, len(near[w]), form[w] and known[form[w]]) for w, n in known.items()}


def vocabulary(chance: random.Random) -> dict[str, int]:
    """Words over few letters, so that many are near each other, some of them in long chains of forms."""
    words = {"".join(chance.choices("abé", k=chance.randrange(5, 9))) for _ in range(400)}
    counts = {w: chance.choice([4, 5, 6, 25, 30, 150, 700]) for w in words}
    return counts | {"z" * k: 5 ** (k - 5) for k in range(6, 11)} | {"a" * 70: 5, "a" * 69 + "b": 30}


@pytest.mark.parametrize("group", [500, 8])
def test_variants_match_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group)
    counts = vocabulary(random.Random(group))
    frame = spark.createDataFrame([*counts.items(), (None, 9)], "word string, times int").repartition(3)
    words = frame.select("word", F.explode(F.array_repeat(F.lit(0), F.col("times"))).alias("n"))
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}
    assert got == plain_variants(counts)
    assert sum(v[0] is not None for v in got.values()) > 50
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_near_pairs_of_a_sorted_list():
    chance = random.Random(3)
    for _ in range(50):
        words = sorted({"".join(chance.choices("ab", k=chance.randrange(1, 8))) for _ in range(40)})
        expected = {(i, j) for j in range(len(words)) for i in range(j) if one_edit(words[i], words[j])}
        assert set(spelling.near_pairs(words)) == expected


def test_words_of_documents(spark):
    texts = [None, "", "Straße ÀÉ x1y don't", "one\nONE"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("word", F.lit(1))
    got = Counter((r.doc_id, r.word) for r in spelling.document_words(rows).collect())
    assert got == Counter([(2, w) for w in ("straße", "ÀÉ", "x", "y", "don", "t")] + [(3, "one"), (3, "one")])
