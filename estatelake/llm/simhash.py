"""Near copies found by SimHash fingerprints that differ in two bits at most.

A fingerprint has four blocks of 16 bits.  Two differing bits leave two blocks whole, so close fingerprints agree in
one of the six pairs of blocks, and all fingerprints are joined on these.  What the members of a block pair differ in
is known from two aggregates, so nobody is compared with everybody: each member names itself and the values one such
bit away.  Fingerprints that name the same value are at most two bits apart, and all that are so close do.  No value is
named by more than 65 fingerprints, however many near copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from estatelake.llm import tables
from estatelake.llm.jaccard_join import components
from estatelake.session import shared_dir

WORDS = 3
SEED = 42
BLOCKS, BLOCK_BITS = 4, 16
# Shingles whose bits are counted at a time.
_PART = 1 << 14


def fingerprint(text: str | None) -> int:
    """The bits set in more than half of the hashes of the text's runs of three words, as a signed number.

    A text of fewer words is one run; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()  # both know ASCII only
    runs = map(b" ".join, zip(*[islice(words, i, None) for i in range(min(WORDS, len(words)))]))
    count, votes = max(0, len(words) - WORDS) + 1 if words else 0, np.zeros(64, np.int64)
    for start in range(0, count, _PART):
        size = min(_PART, count - start)
        hashes = np.fromiter(map(xxh64_intdigest, islice(runs, size), repeat(SEED)), "<u8", size)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` for every row."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "fingerprint": [fingerprint(t) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(sign, "doc_id long, fingerprint long")


def links(distinct: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that connect all fingerprints two bits apart or less, from a row for each ``fingerprint``."""
    def block(i: int) -> F.Column:
        return F.shiftrightunsigned("fingerprint", BLOCK_BITS * i).bitwiseAND((1 << BLOCK_BITS) - 1)

    pairs = [F.struct(F.lit(n).alias("choice"), (F.shiftleft(F.lit(n).cast("long"), 2 * BLOCK_BITS) + F.shiftleft(
        block(i), BLOCK_BITS) + block(j)).alias("blocks")) for n, (i, j) in enumerate(combinations(range(BLOCKS), 2))]
    placed = distinct.select("fingerprint", F.explode(F.array(*pairs)).alias("place")).select("fingerprint", "place.*")
    # Grouping by both columns but joining by one makes Spark deal out both sides of the join,
    # so that adaptive execution can split blocks that many fingerprints share.
    varying = placed.groupBy("blocks", "choice").agg(
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")).where("varying <> 0")
    mates = placed.join(varying.select("blocks", "varying"), "blocks").groupBy("fingerprint").agg(
        F.bit_or("varying").alias("varying"))
    near = F.expr("transform(filter(sequence(0, 63), i -> getbit(varying, i) = 1), i -> fingerprint ^ shiftleft(1L, i))")
    named = mates.select("fingerprint", F.explode(F.concat(F.array("fingerprint"), near)).alias("value"))
    met = named.groupBy("value").agg(F.collect_list("fingerprint").alias("all")).where("size(all) > 1")
    return met.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b").distinct()


def linked_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over fingerprints two bits apart or less, the
    document's own included.  Texts that are NULL, empty or without words share fingerprint zero and are linked like
    any other.  Rows that repeat an id are each judged by their own text; a component without any id has none.
    Further columns are ignored, and no documents give no rows.
    """
    shared_dir(docs.sparkSession)
    signed = fingerprints(docs).checkpoint()
    distinct = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    classes = components(links(distinct)).withColumnsRenamed({"set_id": "fingerprint"})
    grouped = distinct.join(classes, "fingerprint", "left").withColumn("class_id", F.coalesce("class_id", "fingerprint"))
    names = grouped.groupBy("class_id").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "class_id").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits and the component of near copies that it belongs to."""
    return linked_copies(tables.read(spark, folder, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
