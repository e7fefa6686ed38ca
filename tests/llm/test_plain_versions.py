"""Language, toxicity, line and quality operators against plain versions that look at one text or one word at a time."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm import languages, lines, toxicity, weak_quality
from barflow.llm.text_arrays import mix

ALPHABETS = {"aa": "etaoin shr", "bb": "eéàlu esnt", "cc": "жошеа нитр"}


def _invented_text(chance: random.Random, lang: str, n: int) -> str:
    letters = ALPHABETS[lang]
    return "".join(chance.choices(letters + "7.", weights=[*range(len(letters) + 2, 2, -1), 1, 1], k=n))


def _ngrams(text: str) -> list[tuple[int, int]]:
    """Hash and count of the most frequent 1- to 3-grams; a longer gram may begin or end with a blank but not hold one."""
    folded = [ord(c.lower()[0]) if c.isalpha() else 32 for c in text]
    counts: Counter[tuple[int, ...]] = Counter()
    for n in (1, 2, 3):
        for i in range(len(folded) - n + 1):
            gram = tuple(folded[i : i + n])
            if any(c != 32 for c in gram) and (n < 3 or gram[1] != 32):
                counts[gram] += 1
    number = lambda gram: sum(c << 21 * (len(gram) - 1 - i) for i, c in enumerate(gram)) + len(gram)
    hashed = [(int(mix(np.array([number(gram)], np.uint64))[0]) >> 32, n) for gram, n in counts.items()]
    return sorted(hashed, key=lambda item: (-item[1], item[0]))[: languages.PROFILE_SIZE]


def test_languages(spark):
    chance = random.Random(11)
    rows = [(i, _invented_text(chance, lang, chance.choice([5, 80, 900])), lang) for i, lang in enumerate(chance.choices(list(ALPHABETS), k=60))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    profiles: dict[str, dict[int, int]] = {}
    for lang in sorted(ALPHABETS):
        total: Counter[int] = Counter()
        for text in {text for _, text, known in rows if known == lang}:
            total.update(dict(_ngrams(text)))
        best = sorted(total, key=lambda gram: (-total[gram], gram))[: languages.PROFILE_SIZE]
        profiles[lang] = {gram: rank for rank, gram in enumerate(best)}
    got = {r.doc_id: r for r in languages.identify_languages(frame, languages.learn_profiles(frame)).collect()}
    for i, text, _ in rows:
        own, size = _ngrams(text), languages.PROFILE_SIZE
        apart = {lang: sum(abs(ranks[g] - rank) if g in ranks else size for rank, (g, _) in enumerate(own)) for lang, ranks in profiles.items()}
        nearest = min(apart, key=apart.get) if own else "und"
        assert got[i].lang_pred == nearest, text
        assert got[i].score == pytest.approx(1 - apart[nearest] / (len(own) * size) if own else 0)


def test_counts_of_a_very_long_text():
    """Over a million of each letter: the more frequent one still comes first."""
    for more, less in ("ab", "ba"):
        text = f"{less} " * 1_100_000 + f"{more} " * 1_200_000
        _, gram, count, _ = languages.frequent_ngrams(pa.array([text]))
        single = {letter: int(mix(np.array([ord(letter) + 1], np.uint64))[0]) >> 32 for letter in "ab"}
        place = {letter: gram.tolist().index(h) for letter, h in single.items()}
        assert place[more] < place[less] and count[place[more]] == 1_200_000


def _misspelt(term: str) -> set[str]:
    """All words one edit away, the first letter left as it is."""
    places = range(1, len(term) + 1)
    return {
        *(term[:i] + term[i + 1 :] for i in places[:-1]),
        *(term[:i] + c + term[i + 1 :] for i in places[:-1] for c in "abcx"),
        *(term[:i] + c + term[i:] for i in places for c in "abcx"),
    }


def test_terms_one_edit_away():
    chance = random.Random(3)
    for _ in range(20):
        terms: list[str] = []
        while len(terms) < 5:
            new = "".join(chance.choices("abc", k=chance.randrange(4, 8)))
            if not any(new.startswith(t) or t.startswith(new) for t in terms):
                terms.append(new)
        automaton = toxicity.compile_lexicon(terms)
        near = [_misspelt(t) if len(t) >= toxicity.FUZZY_LENGTH else set() for t in terms]
        words = ["".join(chance.choices("abcx", k=chance.randrange(1, 10))) for _ in range(300)] + [w for words in near for w in sorted(words)] + terms
        owner, _, _, kind, _, _ = toxicity.find_terms(pa.array(words), automaton)
        got = dict(zip(owner.tolist(), kind.tolist()))
        for i, word in enumerate(words):
            exact = [2 * k for k, t in enumerate(terms) if word.startswith(t)]
            expected = exact or [2 * k + 1 for k, others in enumerate(near) if word in others]
            assert got.get(i) == (expected[0] if expected else None), (word, terms)


def test_lines_of_many_sites(spark):
    chance = random.Random(9)
    pool = [f"line {i}" for i in range(12)] + ["", "  ", "---"]
    rows = []
    for i in range(80):
        body = [chance.choice(pool) + chance.choice(["", " ", "\r"]) for _ in range(chance.randrange(6))] + [f"own {i}"] * chance.randrange(2)
        rows.append((i, None if i % 19 == 0 else "\n".join(body), chance.choice([None, *"abcdefg"])))
    rows += [(200 + i, f"seldom {i % 20}\nown", "abcdefg"[i % 7 if i % 20 < 10 else i % 2]) for i in range(60)]
    key = lambda line: line.strip(" \t\x0b\f\r")
    sites: dict[str, set[str]] = {}
    first: dict[str, int] = {}
    for i, text, source in rows:
        for line in (text or "").split("\n"):
            sites.setdefault(key(line), set()).update({source} - {None})
            first.setdefault(key(line), i)
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    for least in (3, 6):
        got = {r.doc_id: r.text for r in lines.remove_boilerplate_lines(frame, least).collect()}
        for i, text, _ in rows:
            kept = text and "\n".join(line for line in text.split("\n") if not key(line) or len(sites[key(line)]) < least or first[key(line)] == i)
            assert got[i] == (kept if kept and any(c.isalnum() for c in kept) else text), (least, text)


def test_label_model_document_by_document():
    """The estimates from counted vote patterns equal those from a loop over single documents."""
    chance = random.Random(1)
    labellers, documents = 3, []
    for _ in range(300):
        bad = chance.random() < 0.3
        documents.append([chance.choices([weak_quality.GOOD, weak_quality.ABSTAIN, weak_quality.BAD], [1, 2, 5] if bad else [6, 2, 1])[0] for _ in range(labellers)])
    seen, counts = np.unique(weak_quality.patterns(np.array(documents)), return_counts=True)
    got = dict(zip(seen.tolist(), weak_quality.label_model(seen, counts.astype(float), labellers, rounds=20).tolist()))
    logistic = lambda x: 1 / (1 + math.exp(-x))
    good = [logistic(2.0 * (d.count(weak_quality.GOOD) - labellers * d.count(weak_quality.BAD))) for d in documents]
    for _ in range(20):
        logs = []
        for weights in (good, [1 - g for g in good]):
            votes = [[0.1] * 3 for _ in range(labellers)]
            for weight, d in zip(weights, documents):
                for i, vote in enumerate(d):
                    votes[i][vote] += weight
            logs.append([math.log(sum(weights) + 1) + sum(math.log(votes[i][v] / sum(votes[i])) for i, v in enumerate(d) if v != weak_quality.ABSTAIN) for d in documents])
        good = [logistic(a - b) for a, b in zip(*logs)]
    for d, g in zip(documents, good):
        assert got[int(weak_quality.patterns(np.array([d]))[0])] == pytest.approx(g, abs=1e-9)
