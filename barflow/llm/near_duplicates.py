"""Groups of near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

Each document is a weighted set of five-word shingles. A shingle's weight is
its count times its inverse document frequency, taken over documents that are
no copies of each other: boilerplate counts for less, the text of a large group
of copies doesn't. Improved consistent
weighted sampling draws the same sample from two documents with a probability
equal to their weighted Jaccard similarity; samples are banded into buckets,
and a pair from one bucket counts only if its true similarity reaches the
threshold. Within a bucket every document is first compared with a few heads,
in turns with other heads until one links nothing new, which gathers large
groups in few comparisons. Then all pairs of a bucket that are still in
different groups are compared. Where those are many, as on pages made from one
template, blocks of documents are compared by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.storage import all_columns, read_documents, stored
from barflow.llm.text_arrays import ALPHANUMERIC, LOWER, flat_bytes, lookup, mix, range_hashes, slices, window_hashes, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair of similarity 0.8 shares a bucket with probability 1 - (1 - 0.8**3)**16 = 0.99999.
BANDS, BAND_ROWS = 16, 3
#: Document frequencies are told apart from this share of documents on; rarer shingles all weigh the most.
LEAST_SHARE = 0.01
#: Documents without any shared text that every frequency assumes besides the given ones.
PRIOR_DOCUMENTS = 100
#: Counters of a task's summary of frequent shingles: many times the mean shingles of a document / LEAST_SHARE.
COUNTERS = 1 << 18
#: Two documents of similarity 0.8 share one of these bands of plain min-hashes with probability 1 - (1 - 0.8**2)**5 = 0.994.
COPY_BANDS, COPY_ROWS = 5, 2
#: Documents of a bucket that all its others are compared with in the first turn.
HEADS = 3
#: Turns with heads. They only gather large groups: all pairs that they leave are compared afterwards.
TURNS = 2
#: Documents outside a bucket's largest group up to which each pair is compared by itself, and not in blocks.
FEW = 32
#: Size of a block of documents: characters, and so many more per document.
BLOCK_SIZE, DOCUMENT_SIZE = 2_000_000, 1000
#: Shingles that one matrix product covers.
BLOCK_SHINGLES = 2048
_ID_BITS = np.uint64(52)
_ID = np.uint64((1 << 52) - 1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text as text index << 52 | shingle, sorted; how often each occurs; and a hash of each text's words.

    Words are lower-cased runs of letters, digits and characters beyond ASCII.
    Fewer than five words make one shingle, no words none and the hash 0.
    """
    data, offsets = flat_bytes(texts)
    words = words_of(lookup(LOWER, data), offsets, ALPHANUMERIC)
    hashes, at = window_hashes(words, SHINGLE_WORDS)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(words.first))[at]
    whole = np.where(words.first[1:] > words.first[:-1], range_hashes(words.hashes, words.first[:-1], words.first[1:]), np.uint64(0))
    short = np.flatnonzero((np.diff(words.first) < SHINGLE_WORDS) & (np.diff(words.first) > 0))
    keys = np.sort(np.concatenate([text << _ID_BITS | hashes >> np.uint64(12), short.astype(np.uint64) << _ID_BITS | whole[short] >> np.uint64(12)]))
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[begins], np.diff(np.append(begins, len(keys))), whole


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's most frequent shingles by the number of its texts with them, in bounded memory (Misra and Gries).

    Those in less than half the least share of its texts are left out, so no
    share over all tasks is too low by more than that.
    """
    known, counts, rows = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    for part in slices(batches):
        rows += part.num_rows
        new, times = np.unique(shingles(part.column("text"))[0] & _ID, return_counts=True)
        known, inverse = np.unique(np.concatenate([known, new]), return_inverse=True)
        counts = np.bincount(inverse, np.concatenate([counts, times]), len(known)).astype(np.int64)
        if len(known) > COUNTERS:
            counts -= np.partition(counts, -COUNTERS - 1)[-COUNTERS - 1]
            known, counts = known[counts > 0], counts[counts > 0]
    often = counts > LEAST_SHARE / 2 * rows
    yield pa.RecordBatch.from_arrays([pa.array(np.append(known[often].astype(np.int64), -1)), pa.array(np.append(counts[often], rows))], ["shingle", "n"])


def _first_of_each(text: np.ndarray) -> np.ndarray:
    """Indexes where a new text begins."""
    return np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])) if len(text) else np.zeros(0, np.int64)


def _survey(frequent):
    """Per text with any of the ``frequent`` shingles: which it has, and bands of plain min-hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1001, 1001 + COPY_BANDS * COPY_ROWS, dtype=np.uint64))
        for part in slices(batches):
            keys, known = shingles(part.column("text"))[0], frequent.value
            has = known[np.minimum(np.searchsorted(known, keys & _ID), len(known) - 1)] == keys & _ID
            keys = keys[np.isin(keys >> _ID_BITS, keys[has] >> _ID_BITS)]
            text, ids = (keys >> _ID_BITS).astype(np.int64), keys & _ID
            first = _first_of_each(text)
            if not len(first):
                continue
            smallest = np.stack([np.minimum.reduceat((ids ^ seed) * (seed | np.uint64(1)) >> np.uint64(8), first) for seed in seeds], 1)
            ends = np.arange(1, len(first) * COPY_BANDS + 1) * COPY_ROWS
            bands = mix(range_hashes(mix(smallest.ravel()), ends - COPY_ROWS, ends).reshape(-1, COPY_BANDS) + np.arange(COPY_BANDS, dtype=np.uint64))
            at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
            has = known[at] == ids
            ends = np.cumsum(np.add.reduceat(has, first, dtype=np.int64))
            lists = (
                pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * COPY_BANDS), pa.array(bands.view(np.int64).ravel())),
                pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(at[has].astype(np.int32))),
            )
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(text[first])), *lists], ["id", "bands", "frequent"])

    return run


def discounted_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in more than ``LEAST_SHARE`` of the documents, sorted, and their inverse document frequency relative to all others.

    There are at most twice the mean distinct shingles of a document /
    LEAST_SHARE of them. They are found over all documents, then counted over
    those that come first in all their bands: of a group of copies, hardly more
    than one.
    """
    counts = stored(texts.select("text").mapInArrow(_frequent, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "frequent-shingles")
    documents = counts.where("shingle = -1").agg(F.sum("n")).first()[0] or 0
    rows = counts.where((F.col("shingle") >= 0) & (F.col("n") > LEAST_SHARE / 2 * documents)).select("shingle").orderBy("shingle").collect()
    frequent = np.array([row.shingle for row in rows], np.uint64)
    if not len(frequent):
        return frequent, np.zeros(0)
    surveyed = texts.mapInArrow(_survey(texts.sparkSession.sparkContext.broadcast(frequent)), "id long, bands array<long>, frequent array<int>")
    surveyed = stored(surveyed, "surveyed-texts")
    leaders = surveyed.select("id", F.explode("bands").alias("band")).groupBy("band").agg(F.min("id").alias("id"))
    originals = stored(leaders.groupBy("id").agg(F.count("*").alias("n")).where(F.col("n") == COPY_BANDS).select("id"), "original-texts")
    found = surveyed.join(originals, "id").select(F.explode("frequent").alias("place")).groupBy("place").agg(F.count("*").alias("n"))
    share = np.zeros(len(frequent))
    for row in found.collect():
        share[row.place] = row.n
    copies = surveyed.count() - originals.count()
    share = np.maximum(share / (documents - copies + PRIOR_DOCUMENTS), LEAST_SHARE)
    return frequent, np.log1p(1 / share) / np.log1p(1 / LEAST_SHARE)


def _weights(keys: np.ndarray, counts: np.ndarray, discounts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """TF-IDF weight of each shingle of a text."""
    weights, (known, factors) = counts.astype(float), discounts
    if len(known):
        at = np.minimum(np.searchsorted(known, keys & _ID), len(known) - 1)
        weights *= np.where(known[at] == keys & _ID, factors[at], 1.0)
    return weights


@lru_cache(1)
def _gamma_quantiles() -> tuple[np.ndarray, np.ndarray]:
    """65,536 quantiles of the Gamma(2, 1) distribution, and their logarithms."""
    x = np.linspace(0, 40, 2_000_001)
    values = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + x) * np.exp(-x), x)
    return values, np.log(values)


def samples(ids: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Consistent weighted samples of each text, one row each; ``first`` are the indices of the texts' first shingles.

    The smallest key of a draw identifies the shingle and quantised weight it came from.
    """
    quantile, log_quantile = _gamma_quantiles()
    low, log_weights = np.uint64(0xFFFFFFFF), np.log(weights)
    drawn = np.empty((BANDS * BAND_ROWS, len(first)))
    for k, seed in enumerate(mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64))):
        bits = (ids ^ seed) * (seed | np.uint64(1))
        bits ^= bits >> np.uint64(32)
        bits *= np.uint64(0x9E3779B97F4A7C15)
        r = quantile[bits >> np.uint64(48)]
        beta = (bits & low) * 2.0**-32
        steps = np.floor(log_weights / r + beta)
        drawn[k] = np.minimum.reduceat(log_quantile[bits >> np.uint64(32) & np.uint64(0xFFFF)] - r * (steps - beta + 1), first)
    return drawn.T


def _sign(discounts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            keys, counts, whole = shingles(part.column("text"))
            text = (keys >> _ID_BITS).astype(np.int64)
            first = _first_of_each(text)
            buckets = np.zeros((0, BANDS), np.int64)
            if len(first):
                rows = np.ascontiguousarray(samples(keys & _ID, _weights(keys, counts, discounts.value), first)).view(np.uint64).reshape(-1, BAND_ROWS)
                ends = np.arange(1, len(rows) + 1) * BAND_ROWS
                buckets = mix(range_hashes(mix(rows.ravel()), ends - BAND_ROWS, ends).reshape(-1, BANDS) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            sizes = np.zeros(part.num_rows + 1, np.int32)
            sizes[text[first] + 1] = BANDS
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(buckets.ravel()))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(whole.view(np.int64)), lists], ["id", "words", "buckets"])

    return run


def _similar(discounts, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            (left, left_n, _), (right, right_n, _) = shingles(part.column("text")), shingles(part.column("other_text"))
            left_w, right_w = _weights(left, left_n, discounts.value), _weights(right, right_n, discounts.value)
            both, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
            total = lambda keys, weights: np.bincount((keys >> _ID_BITS).astype(np.int64), weights, part.num_rows)
            common = total(both, np.minimum(left_w[i], right_w[j]))
            alike = common >= threshold * (total(left, left_w) + total(right, right_w) - common) - 1e-9
            yield part.select(["class", "other_class"]).filter(pa.array(alike))

    return run


def _similar_in_blocks(discounts, threshold: float):
    """Classes linked by a pair of one document of block ``low`` and one of block ``high``."""

    def run(table: pa.Table) -> pa.Table:
        owners, features, factors, rows = [], [], [], 0
        for part in slices(table.combine_chunks().to_batches()):
            keys, counts, _ = shingles(part.column("text"))
            # the second occurrence of a shingle is a feature of its own, so that products add up the smaller counts
            at = np.repeat(np.arange(len(keys)), counts)
            nth = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
            owners.append((keys >> _ID_BITS).astype(np.int64)[at] + rows)
            features.append(mix(keys & _ID)[at] + nth.astype(np.uint64))
            factors.append(_weights(keys, np.ones(len(keys)), discounts.value)[at])
            rows += part.num_rows
        owner, feature, factor = np.concatenate(owners), np.concatenate(features), np.concatenate(factors)
        total = np.bincount(owner, factor, rows)
        _, feature, times = np.unique(feature, return_inverse=True, return_counts=True)
        column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[feature]
        order = np.argsort(column, kind="stable")
        owner, factor, column = owner[order], factor[order], column[order]

        block, low, high = (table.column(c).to_numpy() for c in ("block", "low", "high"))
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        common = np.zeros((len(left), len(right)))
        for start in range(0, int(column.max(initial=-1)) + 1, BLOCK_SHINGLES):
            some = slice(*np.searchsorted(column, [start, start + BLOCK_SHINGLES]))
            has, weight = np.zeros((rows, BLOCK_SHINGLES)), np.zeros((rows, BLOCK_SHINGLES))
            has[owner[some], column[some] - start] = 1
            weight[owner[some], column[some] - start] = factor[some]
            common += weight[left] @ has[right].T
        i, j = np.nonzero(common >= threshold * (total[left][:, None] + total[right] - common) - 1e-9)
        classes = table.column("class").to_numpy()
        links = np.stack([classes[left[i]], classes[right[j]]], 1)
        links = np.unique(links[links[:, 0] != links[:, 1]], axis=0)
        return pa.table({"node": links[:, 0], "root": links[:, 1]})

    return run


def _in_blocks(crowded: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every two blocks of a bucket that must be compared, as rows of bucket, low, high, block, class and text.

    Documents outside the largest class fill the first blocks, which meet all
    blocks; those of the largest class needn't meet each other.
    """
    texts = crowded.join(candidates, "id").withColumn("outside", F.col("class") != F.col("largest"))
    blocks = lambda outside: F.ceil(F.sum(F.when(F.col("outside") == outside, DOCUMENT_SIZE + F.length("text")).otherwise(0)) / BLOCK_SIZE).cast("int")
    counts = texts.groupBy("bucket").agg(blocks(True).alias("n_outside"), blocks(False).alias("n_largest"))
    dealt = F.xxhash64("id")
    block = F.when(F.col("outside"), F.pmod(dealt, "n_outside")).otherwise(F.col("n_outside") + F.pmod(dealt, "n_largest")).cast("int")
    last = F.when(F.col("outside"), F.col("n_outside") + F.col("n_largest")).otherwise(F.col("n_outside")) - 1
    met = texts.join(counts, "bucket").select("bucket", "class", "text", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    return met.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "class", "text")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member (``root``) of every node's component; ``links`` has node and root, in any order.

    Every node takes the smallest label around it, then that label's own
    label, so long chains shrink by halves. Joins can split a hot node.
    """
    both = stored(links.union(links.select("root", "node")), "links")
    labels = both.groupBy("node").agg(F.least("node", F.min("root")).alias("root"))
    while True:
        near = both.join(labels.toDF("root", "label"), "root").groupBy("node").agg(F.min("label").alias("label"))
        lower = labels.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "label").alias("low"))
        own = labels.toDF("low", "label")
        labels = stored(lower.join(own, "low").select("node", F.least("low", "label").alias("root"), "old"), "labels")
        if labels.where("root != old").isEmpty():
            return labels.select("node", "root")
        labels = labels.select("node", "root")


def _heads(members: DataFrame, turn: int) -> DataFrame:
    """Documents that all others of a bucket are compared with: ``HEADS`` at first, then one a turn.

    The first is the one that shares most buckets with others: it is likely
    what they were copied from. The rest are picked by hashes that change from
    turn to turn.
    """
    document = F.struct("id", "class")
    orders = [F.struct(-F.col("company"), "id"), *(F.xxhash64("id", F.lit(-i)) for i in range(1, HEADS))] if turn == 0 else [F.xxhash64("id", F.lit(turn))]
    heads = F.array_distinct(F.array(*(F.min_by(document, order) for order in orders)))
    return members.groupBy("bucket").agg(heads.alias("heads"), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("bucket", "heads")


def _unlinked(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is left to compare in buckets with several classes: pairs of documents, and the members of crowded buckets.

    ``members`` has id, bucket and class. Documents of a bucket's largest
    class aren't paired with each other, so there are at most ``FEW`` pairs a
    member.
    """
    per_class = members.groupBy("bucket", "class").agg(F.count("*").alias("n"))
    largest = per_class.groupBy("bucket").agg(F.max_by("class", F.struct("n", "class")).alias("largest"), (F.sum("n") - F.max("n")).alias("others"))
    members = stored(members.join(largest.where("others > 0"), "bucket"), "unlinked-members")
    few = members.where(F.col("others") <= FEW)
    others = few.where("class != largest").select("bucket", F.col("id").alias("other"), F.col("class").alias("other_class"))
    # two documents outside the largest class meet twice
    once = (F.col("class") == F.col("largest")) | (F.col("id") < F.col("other"))
    pairs = few.join(others, "bucket").where((F.col("class") != F.col("other_class")) & once)
    return stored(pairs.select("id", "class", "other", "other_class").distinct(), "unlinked-pairs"), members.where(F.col("others") > FEW)


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per row of ``documents``: doc_id and class_id, the smallest ``doc_id`` of its group of near duplicates.

    Documents are linked if the weighted Jaccard similarity of their shingles
    is ``similarity`` or more; groups are what links connect. Equal word
    sequences are always linked. A text without words, null ones included, is
    alone. Rows that share a ``doc_id`` count as one document. Rows with a
    null ``doc_id`` aren't compared and get a null class.
    """
    spark = documents.sparkSession
    texts = documents.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text")
    discounts = spark.sparkContext.broadcast(discounted_shingles(texts))
    signed = stored(texts.mapInArrow(_sign(discounts), "id long, words long, buckets array<long>"), "signatures")
    leaders = stored(signed.where("words != 0").groupBy("words").agg(F.min("id").alias("leader")), "distinct-texts")
    copies = signed.join(leaders, "words").where("id != leader").select(F.col("id").alias("node"), F.col("leader").alias("root"))

    entries = signed.join(leaders.select("words", F.col("leader").alias("id")), ["words", "id"], "left_semi").select("id", F.explode("buckets").alias("bucket"))
    shared = stored(entries.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("bucket"), "shared-buckets")
    entries = stored(entries.join(shared, "bucket", "left_semi"), "bucket-entries")
    candidates = stored(texts.join(entries.select("id").distinct(), "id", "left_semi"), "candidate-texts")

    sizes = entries.groupBy("bucket").agg(F.count("*").alias("n"))
    central = entries.join(sizes, "bucket").groupBy("id").agg(F.sum("n").alias("company"))
    entries = stored(entries.join(central, "id"), "ranked-entries")
    groups = copies

    def linked(pairs: DataFrame) -> DataFrame:
        with_text = pairs.join(candidates, "id").join(candidates.toDF("other", "other_text"), "other").select("class", "other_class", "text", "other_text")
        return stored(with_text.mapInArrow(_similar(discounts, similarity), "class long, other_class long").toDF("node", "root").distinct(), "linked-classes")

    def joined(found: DataFrame) -> DataFrame:
        merged = connected_components(found)
        moved = groups.join(merged.toDF("root", "new"), "root", "left").select("node", F.coalesce("new", "root").alias("root"))
        return stored(moved.union(merged.where("node != root")), "groups")

    for turn in range(TURNS):
        members = entries.join(groups.toDF("id", "root"), "id", "left").select("id", "bucket", "company", F.coalesce("root", "id").alias("class"))
        pairs = members.join(_heads(members, turn), "bucket").select("id", "class", F.explode("heads").alias("head"))
        pairs = stored(pairs.where("class != head.class").select("id", "class", F.col("head.id").alias("other"), F.col("head.class").alias("other_class")).distinct(), "candidate-pairs")
        found = linked(pairs)
        if found.isEmpty():
            break
        groups = joined(found)
    members = entries.join(groups.toDF("id", "root"), "id", "left").select("id", "bucket", F.coalesce("root", "id").alias("class"))
    pairs, crowded = _unlinked(members)
    # Dealt out anew, or all blocks of a bucket would stay in the task that joined them.
    blocks = _in_blocks(crowded, candidates).repartition("bucket", "low", "high").groupBy("bucket", "low", "high")
    in_blocks = blocks.applyInArrow(_similar_in_blocks(discounts, similarity), "node long, root long")
    found = stored(linked(pairs).union(in_blocks).distinct(), "last-links")
    if not found.isEmpty():
        groups = joined(found)
    classes = documents.select("doc_id").join(groups.toDF("doc_id", "root"), "doc_id", "left")
    return classes.select("doc_id", F.coalesce("root", "doc_id").alias("class_id"))


def keep_one_of_each_class(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The row of ``documents`` with the smallest ``doc_id`` of each group of near duplicates, with all its columns.

    Of rows that share a ``doc_id`` one with the last text in code-point order
    stays, so none without text if another has some. Rows with a null
    ``doc_id`` all stay.
    """
    classes = near_duplicate_classes(documents, similarity)
    gone = classes.where("doc_id != class_id").select("doc_id").distinct()
    left = documents.where("doc_id is not null").join(gone, "doc_id", "left_anti")
    row = F.struct(*all_columns(documents))
    left = left.groupBy("doc_id").agg(F.max_by(row, F.coalesce("text", F.lit(""))).alias("row")).select("row.*")
    return left.union(documents.where("doc_id is null"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicate_classes(read_documents(spark, root))
