"""Texts that share most of their five-word shingles, joined by MinHash with Bayesian pruning.

Texts with equal shingle sets are one class from the start.  Classes that agree on
a band of MinHash values share a bucket, where all are compared with all.  In a small
bucket a comparison reads a few MinHash values at a time and is dropped once the
posterior probability of reaching the threshold is negligible; what remains is verified
with the exact Jaccard index.  A large bucket is cut into blocks of shingle sets, and a
matrix product gives the exact index of all pairs of two blocks.  It returns one row per
member, not per pair, so a large group of copies doesn't make rows by the square of its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.llm import tables
from estatelake.llm.shingles import mixed, run_hashes, word_hashes
from estatelake.session import shared_dir

WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 4
# Values compared at a time, and the posterior probability below which a pair is dropped.
STEP, TOLERANCE = 16, 1e-4
_PART = 2048
# Members of a bucket that are compared pair by pair; larger buckets are compared in blocks.
FEW = 9
# Shingles in a block, about, and how many a member counts as besides its own.
BLOCK, MEMBER = 1 << 18, 256
_SEEDS = mixed(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's runs of five words; of all its words where there are fewer."""
    words, _ = word_hashes((text or "").encode())
    return np.unique(run_hashes(words, min(WORDS, max(1, len(words)))))


def set_id(shingles: np.ndarray) -> int:
    return int(mixed(mixed(shingles ^ _SEEDS[0]).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_SEEDS), (1 << 64) - 1, np.uint64)
    for i in range(0, len(shingles), _PART):
        np.minimum(least, (shingles[i:i + _PART] * _SEEDS[:, None]).min(1), out=least)
    return (least >> np.uint64(33)).astype(np.int32)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, row, set_id, size, signature`` for every row; ``row`` tells apart rows that share an id or have none."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "row": batch["row"], "set_id": [set_id(s) for s in sets],
                                "size": [len(s) for s in sets], "signature": [_signature(s) for s in sets]})

    rows = docs.select("doc_id", "text", _row_id())
    return rows.mapInPandas(sign, "doc_id long, row long, set_id long, size long, signature array<int>")


def _row_id() -> Column:
    return F.xxhash64("doc_id", "text").alias("row")


def fewest_matches(compared: int, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values of ``compared`` that leave the threshold a chance of ``tolerance`` or more.

    With every similarity equally likely beforehand, that chance is a binomial tail.
    """
    chance = 0.0
    for equal in range(compared + 1):
        n = compared + 1
        chance += comb(n, equal) * similarity ** equal * (1 - similarity) ** (n - equal)
        if chance >= tolerance:
            return equal
    return compared


def survives(a: Column, b: Column, similarity: float = SIMILARITY) -> Column:
    """Whether a pair of signatures is still in question after each step of comparisons."""
    equal, alive = F.lit(0), F.lit(True)
    for start in range(0, len(_SEEDS), STEP):
        size = min(STEP, len(_SEEDS) - start)
        pairs = F.arrays_zip(F.slice(a, start + 1, size).alias("a"), F.slice(b, start + 1, size).alias("b"))
        equal = equal + F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
        alive = alive & (equal >= fewest_matches(start + size, similarity))
    return alive


def buckets(signature: Column) -> Column:
    """A bucket for each band of the signature."""
    return F.array(*[F.xxhash64(F.lit(i), F.slice(signature, i * BAND_ROWS + 1, BAND_ROWS)) for i in range(BANDS)])


def similar_sets(docs: DataFrame, classes: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``a, b, links`` by ids of shingle sets: ``a`` and ``b`` belong together, and ``a`` has ``links`` links.

    Every link is counted in one row of each of its ends: where the two meet in the least of the buckets they share.
    """
    places = classes.where("size > 0").select(F.explode(buckets(F.col("signature"))).alias("bucket"), "set_id", "size")
    shared = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("size") + MEMBER).alias("volume"))
    met = places.join(shared.where("n > 1"), "bucket").join(classes.select("set_id", "signature"), "set_id").checkpoint()
    order = Window.partitionBy("bucket").orderBy("set_id")
    other = F.struct("set_id", "size", "signature")
    few = met.where(F.col("n") <= FEW).withColumn("others", F.array(*[F.lead(other, i).over(order) for i in range(1, FEW)]))
    few = few.select("bucket", "set_id", "size", "signature", F.explode("others").alias("o")).where("o IS NOT NULL")
    close = (F.least("size", "o.size") >= F.lit(similarity) * F.greatest("size", "o.size")) & survives(
        F.col("signature"), F.col("o.signature"), similarity)
    least = F.array_min(F.array_intersect(buckets(F.col("signature")), buckets(F.col("o.signature"))))
    pairs = few.where(close).where(least == F.col("bucket")).select(F.col("set_id").alias("a"), F.col("o.set_id").alias("b")).checkpoint()
    crowded = met.where(F.col("n") > FEW)
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).union(crowded.select("set_id")).distinct()
    sets = shingle_sets(docs.select(_row_id(), "text"), classes.join(needed, "set_id").select("row", "set_id"))
    links = verified(pairs, sets, similarity).withColumn("links", F.lit(1).cast("long"))
    return links.union(links.select("b", "a", "links")).union(linked_in_blocks(crowded, sets, similarity))


def shingle_sets(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """``set_id, shingles`` of the ``chosen`` rows (``row, set_id``) of ``texts`` (``row, text``)."""
    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch["text"]]
            yield pd.DataFrame({"set_id": batch["set_id"], "shingles": [s.view(np.int64) for s in sets]})

    return texts.join(chosen, "row").select("set_id", "text").mapInPandas(
        shingle, "set_id long, shingles array<long>").dropDuplicates(["set_id"])


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose shingle sets have the exact Jaccard index ``similarity`` or more."""
    both = (pairs.join(sets.withColumnsRenamed({"set_id": "a", "shingles": "x"}), "a")
            .join(sets.withColumnsRenamed({"set_id": "b", "shingles": "y"}), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(shared >= F.lit(similarity) * (F.size("x") + F.size("y") - shared)).select("a", "b")


def linked_in_blocks(crowded: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``a, b, links`` as in ``similar_sets`` for members of large buckets, a row for each pair of blocks at most."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        linked = _similar(list(rows["shingles"]), similarity)
        if rows["low"].iat[0] != rows["high"].iat[0]:  # pairs within a block are compared elsewhere
            block = rows["block"].to_numpy()
            linked &= block[:, None] != block
        for column in np.stack(rows["buckets"]).T:
            linked &= (column[:, None] != column) | (column >= rows["bucket"].iat[0])
        np.fill_diagonal(linked, False)
        ids, links = rows["set_id"].to_numpy(), linked.sum(1)
        return pd.DataFrame({"a": ids, "b": ids[_reached_from(linked)], "links": links})[links > 0]

    blocks = F.ceil(F.col("volume") / BLOCK)
    dealt = crowded.select("bucket", "set_id", buckets(F.col("signature")).alias("buckets"),
                           F.pmod(F.xxhash64("set_id", "bucket"), blocks).alias("block"),
                           F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    return dealt.join(sets, "set_id").groupBy("bucket", "low", "high").applyInPandas(link, "a long, b long, links long")


def _similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Whether each two of the sets have the Jaccard index ``similarity`` or more."""
    sizes = np.array([len(s) for s in sets])
    _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of a single set are in no intersection.
    common = holders[shingle] > 1
    shingle, owner = (np.cumsum(holders > 1) - 1)[shingle[common]], np.repeat(np.arange(len(sets)), sizes)[common]
    order = np.argsort(shingle)
    shingle, owner = shingle[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int((holders > 1).sum()), _PART):
        part = slice(*np.searchsorted(shingle, [start, start + _PART]))
        table = np.zeros((len(sets), _PART), np.float32)
        table[owner[part], shingle[part] - start] = 1
        shared += table @ table.T
    shared = shared.astype(np.int64)
    return shared >= similarity * (sizes[:, None] + sizes - shared)


def _reached_from(linked: np.ndarray) -> np.ndarray:
    """For each member the first one from which links lead to it."""
    first = np.full(len(linked), -1)
    for i in range(len(linked)):
        reached = np.array([i] if first[i] < 0 else [], np.int64)
        while len(reached):
            first[reached] = i
            reached = np.flatnonzero(linked[reached].any(0) & (first < 0))
    return first


def components(links: DataFrame) -> DataFrame:
    """``set_id, class_id``: the least id that can be reached over ``links``; sets without links are left out."""
    edges = links.union(links.select("b", "a")).toDF("a", "b").distinct().checkpoint()
    labels = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).checkpoint()
    while True:
        near = edges.join(labels.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(near, "a").select("a", F.least("label", "near").alias("to"), "label")
        # Jump on to the label of the label, which halves the way left.
        far = labels.select(F.col("a").alias("to"), F.col("label").alias("far"))
        moved = step.join(far, "to", "left").select("a", F.least("to", F.coalesce("far", "to")).alias("label"),
                                                    F.col("label").alias("before")).checkpoint()
        labels = moved.select("a", "label")
        if moved.where("label <> before").isEmpty():
            return labels.toDF("set_id", "class_id")


def _classified(docs: DataFrame, similarity: float) -> DataFrame:
    """``near_duplicates`` with the ``row`` and the ``group`` that its class has also where it has no id."""
    shared_dir(docs.sparkSession)
    signed = signatures(docs).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("z"), "doc_id", "row")).alias("first")
    classes = signed.groupBy("set_id").agg(first, F.first("size").alias("size"), F.first("signature").alias("signature"))
    classes = classes.select("set_id", "first.doc_id", "first.row", "size", "signature").checkpoint()
    links = similar_sets(docs, classes, similarity).checkpoint()
    counts = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    grouped = classes.select("set_id", "doc_id").join(components(links.select("a", "b")), "set_id", "left").join(counts, "set_id", "left")
    grouped = grouped.withColumn("group", F.coalesce("class_id", "set_id"))
    names = grouped.groupBy("group").agg(F.min("doc_id").alias("name"))
    named = grouped.join(names, "group").select(
        "set_id", "group", F.col("name").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    return signed.select("doc_id", "row", "set_id").join(named, "set_id")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id, class_id, links``.

    ``class_id`` is the smallest ``doc_id`` of the texts linked to this one, directly or through others; ``links``
    counts the other shingle sets that are similar.  Texts without words form one class.  Rows that repeat an id are
    each judged by their own text; a class without any id has none.  Further columns are ignored.
    """
    return _classified(docs, similarity).select("doc_id", "class_id", "links")


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The row with the smallest ``doc_id`` of each class, all columns kept.

    A row without an id stays only where its whole class has none.  Rows equal in id and text are one document stored
    several times, of which one row stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("z"), "doc_id", "row")
    stays = _classified(docs, similarity).groupBy("group").agg(F.min(order).alias("first")).select("first.row")
    rows = docs.select(_row_id(), F.struct(*docs.columns).alias("doc")).join(stays, "row")
    return rows.groupBy("row").agg(F.first("doc").alias("doc")).select("doc.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates(tables.read(spark, folder, "documents"))
