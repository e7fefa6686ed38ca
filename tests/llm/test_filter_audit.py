"""The filter audit against applying every order of the filters to the documents, one by one; the texts are made up."""

from __future__ import annotations

import random
from itertools import permutations

from pyspark.sql import functions as F

from barflow.llm import filter_audit
from tests.llm.plain import WORD


def plain_audit(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    def failures(doc_id, text):
        text = text or ""
        words = WORD.findall(text)
        repeated = any(i < doc_id and (t or "") == text for i, t, _ in rows if i is not None) if doc_id is not None else False
        capitals = sum("A" <= c <= "Z" for c in text)
        checks = len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text), any(c in "#$%&*|" for c in text), repeated
        return {name for name, failed in zip("ABCDE", checks) if failed}

    out, removed_by = {}, {}
    judged = [(i, part or "", failures(i, t)) for i, t, part in rows]
    for part in {p for _, p, _ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for i, p, f in judged if p == part]
            everything = left
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                marks = [labels.get(i, (0, 0)) for i in gone]
                fails = sum(name in f for _, f in everything)
                alone = sum(f == {name} for _, f in everything)
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
                out[part, order, step] = len(left), len(gone), fails - len(gone), alone, sum(m[0] == 1 for m in marks), sum(m[1] == 1 for m in marks)
    return {(p, o, s): (*v, removed_by[p, o[s - 1]]) for (p, o, s), v in out.items()}


def test_every_order_of_the_filters(spark):
    chance = random.Random(1)
    texts = [None, "", " \n", "ONE", "one | two", "same words " * 150, " ".join(f"w{i}" for i in range(250)), " ".join(f"W{i}" for i in range(250)), "w1\t" * 199]
    rows = [(i, chance.choice(texts), chance.choice(["en", "de", None, ""])) for i in range(1, 120)] + [(None, "ONE", "en"), (None, "ONE", "en")]
    labels = {i: (chance.choice([0, 1, None]), chance.choice([0, 1])) for i in range(0, 120, 2)}
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({c: F.lit(7) for c in ("part", "failed", "good", "toxic", "n")}).repartition(3)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    cells = filter_audit.failure_cells(documents, marks)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(cells).collect()}
    assert got == plain_audit(rows, labels)
    assert filter_audit.audit_filters(filter_audit.failure_cells(documents.limit(0), marks)).count() == 0
