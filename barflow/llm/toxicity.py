"""Toxicity from a learned lexicon that also recognises misspelt terms.

A Levenshtein automaton is intersected with the trie of the lexicon and
compiled into one table, so all words of a batch step through it together. A
hit counts in full as abuse and less where its surroundings show a quotation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.linear import fit_logistic, probability
from barflow.llm.storage import held_out, read_documents, stored
from barflow.llm.text_arrays import flat_bytes, slices

#: Labelled documents that a model is learned from, at most about.
SAMPLE_DOCUMENTS = 10_000
#: Terms of a lexicon at most, and their lengths; longer words are known by their beginning.
MAX_TERMS, SHORTEST, LONGEST = 300, 4, 12
#: Terms of this length or more are also found with one letter wrong, missing or added after the first.
FUZZY_LENGTH = 5
#: Log-likelihood ratio from which on a term belongs to toxic text.
SIGNIFICANT = 15.0
#: Characters before and after a hit that tell a quotation from abuse, and what a quoted hit counts.
CONTEXT, QUOTED = 40, 0.2
_MARKS = re.compile("[\"“”„«»]")
#: Words that report speech, in the languages of the corpus.
_REPORTED = re.compile(r"\b(?:said|says|called|wrote|quote[ds]?|the (?:word|term)|dit|écrit|le (?:mot|terme)|sagte|schrieb|das wort|dijo|escribió|la palabra)\b", re.IGNORECASE)


class Automaton(NamedTuple):
    """Class of every code point, next state by state and class, and what a word that ends in a state is (-1: nothing).

    A result is twice the term's index, one more if misspelt.
    """

    classes: np.ndarray
    steps: np.ndarray
    results: np.ndarray


class Model(NamedTuple):
    """Terms, the weight of each exact and misspelt hit, and the coefficients of the score."""

    terms: list[str]
    weights: np.ndarray
    coefficients: np.ndarray


def compile_lexicon(terms: list[str]) -> Automaton:
    """The table of all words that begin with a term, or are one edit away from a whole term."""
    children, ends = [{}], {}
    for i, term in enumerate(terms):
        node = 0
        for letter in term:
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
            node = children[node][letter]
        ends[node] = i
    letters = sorted({letter for term in terms for letter in term})
    classes = np.zeros(0x110000, np.uint16)
    classes[[ord(letter) for letter in letters]] = np.arange(1, len(letters) + 1)

    def closed(items: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add the places reached by leaving out one letter; an exact whole term settles the word."""
        done = [(node, 0) for node, edits in items if not edits and node in ends]
        if done:
            return frozenset(done[:1])
        return frozenset(items | {(child, 1) for node, edits in items if node and not edits for child in children[node].values()})

    start = closed({(0, 0)})
    numbers, waiting, steps, results = {frozenset(): 0, start: 1}, [start], [[0] * (len(letters) + 1)], [-1]
    for state in waiting:
        settled = [ends[node] for node, edits in state if not edits and node in ends]
        misspelt = [ends[node] for node, edits in state if edits and node in ends and len(terms[ends[node]]) >= FUZZY_LENGTH]
        results.append(2 * settled[0] if settled else 2 * min(misspelt) + 1 if misspelt else -1)
        row = []
        for letter in [None, *letters]:
            following = state if settled else set()
            if not settled:
                for node, edits in state:
                    if letter in children[node]:
                        following.add((children[node][letter], edits))
                    if node and not edits:
                        following |= {(node, 1), *((child, 1) for other, child in children[node].items() if other != letter)}
                following = closed(following)
            if following not in numbers:
                numbers[following] = len(numbers)
                waiting.append(following)
            row.append(numbers[following])
        steps.append(row)
    return Automaton(classes, np.array(steps, np.int32), np.array(results, np.int32))


@lru_cache(1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Lower case of every code point, and whether it belongs to words."""
    lower, inside = np.arange(0x110000, dtype=np.uint32), np.zeros(0x110000, bool)
    for i in range(0x110000):
        if (c := chr(i)).isalnum():
            lower[i], inside[i] = ord(c.lower()[0]), True
    return lower, inside


def find_terms(texts: pa.Array, automaton: Automaton) -> tuple[np.ndarray, ...]:
    """Text index, start, end, result and context score of every hit, and the number of words of each text."""
    data, offsets = flat_bytes(texts)
    lower, alphanumeric = _characters()
    body = data.tobytes().decode()
    codes = np.frombuffer(body.encode("utf-32-le"), np.uint32)
    first = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), offsets)
    inside = np.concatenate([[False], alphanumeric[codes], [False]])
    # a sign between two letters stands for one
    sign = (codes == ord("*")) | (codes == ord("@")) | (codes == ord("$"))
    inside[1:-1] |= sign & inside[:-2] & inside[2:]
    cut = np.zeros(len(codes) + 1, bool)
    cut[first] = True
    starts = np.flatnonzero(inside[1:-1] & (cut[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (cut[1:] | ~inside[2:])) + 1
    counts = np.diff(np.searchsorted(starts, first))
    letters = automaton.classes[lower[codes]] if len(codes) else np.zeros(0, np.uint16)
    word, state, at, found = np.arange(len(starts)), np.ones(len(starts), np.int32), starts.copy(), []
    while len(word):
        state = automaton.steps[state, letters[at]]
        at += 1
        over = at == ends[word]
        hit = over & (automaton.results[state] >= 0)
        found.append(np.stack([word[hit], automaton.results[state[hit]]]))
        going = ~over & (state > 0)
        word, state, at = word[going], state[going], at[going]
    hits = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    hits = hits[:, np.argsort(hits[0], kind="stable")]
    begin, end = starts[hits[0]], ends[hits[0]]
    owner = np.searchsorted(first, begin, "right") - 1
    scores = np.ones(len(begin))
    for i, (b, e, low, high) in enumerate(zip(begin.tolist(), end.tolist(), first[owner].tolist(), first[owner + 1].tolist())):
        before, after = body[max(low, b - CONTEXT) : b], body[e : min(high, e + CONTEXT)]
        if len(_MARKS.findall(before)) % 2 and _MARKS.search(after) or _REPORTED.search(before):
            scores[i] = QUOTED
    return owner, begin - first[owner], end - first[owner], hits[1], scores, counts


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Beginnings of words that mark toxic texts, from rows of text and toxic.

    Every beginning is judged by the texts that hold it; of nested ones the
    most telling is taken, the longest if they tell the same.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    long_enough = F.filter(words, lambda w: F.length(w) >= SHORTEST)
    cut = F.transform(long_enough, lambda w: F.transform(F.sequence(F.lit(SHORTEST), F.least(F.length(w), F.lit(LONGEST))), lambda n: F.substr(w, F.lit(1), n)))
    terms = labelled.select("toxic", F.explode(F.array_distinct(F.flatten(cut))).alias("term"))
    totals = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("all")).first()
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("a"), F.count("*").alias("n"))
    toxic, clean = max(1, totals[0]), max(1, totals[1] - totals[0])
    share = lambda part, whole: part * F.log(part / whole + F.lit(1e-12))
    a, b, n = F.col("a"), F.col("n") - F.col("a"), F.col("n")
    ratio = 2 * (share(a, n * (toxic / (toxic + clean))) + share(b, n * (clean / (toxic + clean))))
    telling = counts.withColumn("ratio", F.round(ratio, 6)).where((F.col("ratio") >= SIGNIFICANT) & (a * clean > 4 * b * toxic))
    chosen: list[str] = []
    for row in telling.orderBy(F.desc("ratio"), F.desc(F.length("term")), "term").limit(20 * MAX_TERMS).collect():
        if len(chosen) < MAX_TERMS and not any(row.term.startswith(t) or t.startswith(row.term) for t in chosen):
            chosen.append(row.term)
    return chosen


def _features(amounts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.log1p(amounts), np.log1p(100 * amounts / np.maximum(words, 20))], axis=1)


def _amounts(shared):
    """Texts' labels, numbers of words, and what the hits of each kind add up to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compile_lexicon(shared.value)
        for part in slices(batches):
            owner, _, _, kind, context, words = find_terms(part.column("text"), automaton)
            keys, inverse = np.unique(owner * 2 * MAX_TERMS + kind, return_inverse=True)
            ends = np.searchsorted(keys, np.arange(part.num_rows + 1) * 2 * MAX_TERMS).astype(np.int32)
            kinds = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys % (2 * MAX_TERMS)))
            sums = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.bincount(inverse, context, len(keys))))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(words, pa.int64()), kinds, sums], ["toxic", "words", "kinds", "amounts"])

    return run


def learn_model(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Model:
    """Lexicon, weights and score from labelled documents; about ``sample`` of them are used, picked by a hash.

    ``labels`` has doc_id and toxic (0 or 1); null labels and texts are left
    out. Without a labelled toxic text the lexicon is empty and every score
    the smoothed share of toxic texts.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # the sample's size bounds what is broadcast
    labelled = stored(documents.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic"), "labelled-toxicity")
    terms = learn_lexicon(labelled)
    shared = documents.sparkSession.sparkContext.broadcast(terms)
    rows = labelled.mapInArrow(_amounts(shared), "toxic int, words long, kinds array<long>, amounts array<double>").toArrow().combine_chunks()
    toxic, words = rows["toxic"].to_numpy().astype(float), rows["words"].to_numpy()
    lists = rows["kinds"].combine_chunks()
    owner = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
    kinds, amounts = lists.flatten().to_numpy(), rows["amounts"].combine_chunks().flatten().to_numpy()
    held = [np.bincount(kinds, (toxic[owner] == y).astype(float), 2 * MAX_TERMS) for y in (1, 0)]
    weights = np.log((held[0] + 0.5) / (toxic.sum() + 1)) - np.log((held[1] + 0.5) / ((1 - toxic).sum() + 1))
    weights = np.where(held[0] > 0, np.maximum(0, weights), 0)
    # a misspelt term that no labelled text holds counts half of the right one
    exact, misspelt = weights[::2], weights[1::2]
    misspelt[held[0][1::2] + held[1][1::2] == 0] = 0.5 * exact[held[0][1::2] + held[1][1::2] == 0]
    evidence = np.bincount(owner, amounts * weights[kinds], len(rows))
    return Model(terms, weights, fit_logistic(_features(evidence, words), toxic, ridge=0.01))


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, coefficients = shared.value
        automaton, names = compile_lexicon(terms), np.array([*terms, ""], object)
        for part in slices(batches):
            owner, start, end, kind, context, words = find_terms(part.column("text"), automaton)
            telling = weights[kind] > 0
            owner, start, end, kind, context = (x[telling] for x in (owner, start, end, kind, context))
            score = probability(_features(np.bincount(owner, context * weights[kind], part.num_rows), words), coefficients)
            ends = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
            hits = pa.StructArray.from_arrays([pa.array(names[kind // 2], pa.string()), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(kind % 2 == 1), pa.array(context)], ["term", "start", "end", "misspelt", "context"])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.ListArray.from_arrays(pa.array(ends), hits)], ["doc_id", "score", "hits"])

    return run


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Per row of ``documents``: doc_id, score from 0 to 1, and hits, the terms found with their places in code points.

    Null and empty texts have no hits and get the score of a text without
    any. Only the text is looked at; repeated rows are scored one by one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select("doc_id", "text").mapInArrow(_score(shared), "doc_id long, score double, hits array<struct<term:string,start:int,end:int,misspelt:boolean,context:double>>")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model learned from the labelled ones that aren't held out."""
    documents = read_documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    scored = score_toxicity(documents, learn_model(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("hits").alias("n_hits"))
