"""Groups spelling variants: every word gets the far more frequent word that is one edit away.

One edit changes one place of the longer word, so two near words share all
that stands before and after a block of it. Words are dealt out by what they
share; where a group is crowded, its block is halved, until few words are left
or the block is a single letter. Each group is a short sorted list. For every
word, the list is scanned once: neighbours share a prefix, so the rows of the
edit matrix for that prefix are reused, and words that share a prefix that is
already two edits away are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.storage import stored

#: Latin letters, with accents.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
MIN_LENGTH, MIN_COUNT = 6, 5
#: A word is a variant of a near one that is so many times as frequent.
DOMINANCE = 5
#: Groups with more words are divided, unless only one letter is left to differ.
GROUP_WORDS = 500
GROUP = ("longer", "start", "stop", "shared")
_FAR = 9


def document_words(documents: DataFrame) -> DataFrame:
    """One row for each run of letters in the texts: doc_id and word, with A-Z in lower case. Null texts have none."""
    words = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    translated = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # lower() is faster, but would change letters with accents too
    return words.withColumn("word", F.when(F.length("word") == F.octet_length("word"), F.lower("word")).otherwise(translated))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n of all words that are long and frequent enough."""
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_count)


def _halves(rows: DataFrame) -> DataFrame:
    """Each row twice, with the first and the second half of its block; ``shared`` is the word without the block."""
    middle = F.expr("(start + stop + 1) div 2").cast("int")
    ends = F.explode(F.array(F.struct(F.col("start"), middle.alias("stop")), F.struct(middle.alias("start"), F.col("stop"))))
    halves = rows.select("word", "n", "longer", ends.alias("half")).select("word", "n", "longer", "half.*")
    after = F.col("longer") - F.col("stop")
    shared = F.concat(F.substring("word", F.lit(1), F.col("start")), F.substring("word", F.length("word") - after + 1, after))
    return halves.withColumn("shared", shared)


def _groups(vocabulary: DataFrame) -> DataFrame:
    """Every word with each group in which it can meet near words."""
    longer = F.explode(F.array(F.length("word"), F.length("word") + 1))
    rows = vocabulary.select("word", "n", longer.alias("longer")).withColumns({"start": F.lit(0), "stop": F.col("longer")})
    done = []
    while True:
        rows = stored(_halves(rows), "spelling-groups")
        crowded = rows.where("stop - start > 1").groupBy(*GROUP).agg(F.count("*").alias("size")).where(F.col("size") > GROUP_WORDS)
        crowded = stored(crowded.select(*GROUP), "spelling-crowded")
        if crowded.isEmpty():
            return reduce(DataFrame.union, [*done, rows])
        done.append(rows.join(crowded, list(GROUP), "left_anti").select(rows.columns))
        rows = rows.join(crowded, list(GROUP), "left_semi").select(rows.columns)


def near_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Indexes of all pairs of a sorted list of distinct words that are one edit apart."""
    shared = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))]
    for i, word in enumerate(words):
        letters = word + "\0\0\0"
        # rows[d]: edits from the first d letters of the scanned word to the first d - 1, d and d + 1 of this one
        rows, far = [(_FAR, 0, 1)], False
        for j in range(i + 1, len(words)):
            if far and shared[j] >= len(rows):
                continue
            other = words[j]
            del rows[shared[j] + 1 :]
            far = False
            for depth in range(len(rows) - 1, len(other)):
                letter = other[depth]
                less, same, more = rows[depth]
                less = min(less + (letters[depth - 1] != letter), same + 1)
                same = min(same + (letters[depth] != letter), more + 1, less + 1)
                more = min(more + (letters[depth + 1] != letter), same + 1)
                if min(less, same, more) > 1:
                    far = True
                    break
                rows.append((less, same, more))
            difference = len(word) - len(other)
            if not far and abs(difference) <= 1 and rows[-1][difference + 1] == 1:
                yield i, j


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every near pair, each from the one group whose block holds the place where the words part."""
    rows = chain.from_iterable(zip(*(batch.column(c).to_pylist() for c in (*GROUP, "word", "n"))) for batch in batches)
    for (longer, start, stop, _), group in groupby(rows, key=lambda row: row[:4]):
        members = [row[4:] for row in group]
        words = [word for word, _ in members]
        pairs = [
            pair
            for i, j in (near_pairs(words) if len(words) > 1 else ())
            if max(len(words[i]), len(words[j])) == longer and start <= len(commonprefix([words[i], words[j]])) < stop
            for pair in ((i, j), (j, i))
        ]
        if pairs:
            columns = [words[i] for i, _ in pairs], [words[j] for _, j in pairs], [members[j][1] for _, j in pairs]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """word and root: the last word that the forms lead to, looking twice as far in every step."""
    links = stored(forms.select("word", F.coalesce("form", "word").alias("root")), "spelling-links")
    for _ in range(steps):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root").select("word", F.col("next").alias("root")), "spelling-links")
    return links


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """The vocabulary of ``words``, a table with a row for every occurrence of a ``word``, and what each is a variant of.

    Returns word, n, n_near (words one inserted, deleted or replaced letter
    away), form (the most frequent of them, of equals the first by code
    points, if it is ``dominance`` times as frequent), form_n and root (where
    the forms end). Null words and other columns are ignored; an empty table
    gives an empty one.
    """
    vocabulary = stored(count_words(words, min_length, min_count), "spelling-vocabulary")
    groups = _groups(vocabulary).select(*GROUP, "word", "n").repartition(*GROUP).sortWithinPartitions(*GROUP, "word")
    near = groups.mapInArrow(_scan, "word string, near string, near_n long")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= dominance * F.col("n")
    forms = vocabulary.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    forms = stored(forms, "spelling-forms")
    # Each form is ``dominance`` times as frequent as the word before it, which bounds the way to the root.
    most = forms.agg(F.max("n")).first()[0] or 1
    longest = max(1, math.floor(math.log(max(1, most / min_count), dominance) + 1e-9))
    return forms.join(_roots(forms, math.ceil(math.log2(longest))), "word").select("word", "form", "root", "n", "n_near", "form_n")
