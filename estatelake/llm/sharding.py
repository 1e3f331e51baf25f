"""Placing documents on shards by a weighted hash tree: region, then rack, then shard.

At each node a document draws one number per child from a hash of its id and the
child's name, scaled by the child's weight, and descends into the smallest.  A
child's draw does not depend on its siblings, so changing a weight moves
documents only into or out of the subtree whose weight changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm import tables
from estatelake.llm.numbering import with_slot

SHARDS = 16
SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2


@dataclass(frozen=True)
class Shard:
    number: int
    rack: str
    region: str
    weight: float = 1.0


def layout(count: int, founded: int = SHARDS) -> list[Shard]:
    """``founded`` shards in full racks and regions; each later shard opens a region of its own.

    A new region only draws documents to itself, so a shard added later takes rows and no other gains any.
    """
    per_region = SHARDS_PER_RACK * RACKS_PER_REGION
    first = [Shard(i, f"rack{i // SHARDS_PER_RACK}", f"region{i // per_region}") for i in range(min(count, founded))]
    return first + [Shard(i, f"rack+{i}", f"region+{i}") for i in range(founded, count)]


def _draw(key: Column, children: dict[str, float]) -> Column:
    """The child with the least exponential draw; chances are in proportion to the weights."""
    draws = []
    for name, weight in children.items():
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(u) / F.lit(weight)).alias("draw"), F.lit(name).alias("name")))
    return F.array_min(F.array(*draws))["name"] if len(draws) > 1 else F.lit(next(iter(children)))


def _descend(key: Column, at: Column, below: dict[str, dict[str, float]]) -> Column:
    choice = None
    for node, children in below.items():
        picked = _draw(key, children)
        choice = F.when(at == node, picked) if choice is None else choice.when(at == node, picked)
    return choice


def with_shard(rows: DataFrame, key: str, shards: Sequence[Shard], out: str) -> DataFrame:
    """``rows`` with the integer ``out``; shards of weight 0 get nothing.  A NULL key has a place like any other."""
    regions: dict[str, float] = {}
    racks: dict[str, dict[str, float]] = {}
    leaves: dict[str, dict[str, float]] = {}
    for s in shards:
        if s.weight > 0:
            regions[s.region] = regions.get(s.region, 0.0) + s.weight
            racks.setdefault(s.region, {}).setdefault(s.rack, 0.0)
            racks[s.region][s.rack] += s.weight
            leaves.setdefault(s.rack, {})[str(s.number)] = s.weight
    if not regions:
        raise ValueError("at least one shard needs a weight above 0")
    k = F.col(key)
    return (rows.withColumn("_region", _draw(k, regions))
            .withColumn("_rack", _descend(k, F.col("_region"), racks))
            .withColumn(out, _descend(k, F.col("_rack"), leaves).cast("int")).drop("_region", "_rack"))


def shard_documents(docs: DataFrame, shards: Sequence[Shard], grown: Sequence[Shard] | None = None) -> DataFrame:
    """One row per document: ``doc_id, text, size, text_crc32, shard, slot, grown_shard``.

    ``size`` is the length of the text in UTF-8 bytes plus 1 (1 for a NULL or empty text).  ``grown_shard`` is
    the shard under the layout ``grown``.  Only ``doc_id`` decides the shard: rows that repeat an id, or have
    none, lie on one shard with a slot each.  Further columns are ignored.
    """
    text = tables.filled(F.col("text"))
    rows = docs.select("doc_id", "text", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = with_shard(rows, "doc_id", shards, "shard")
    placed = with_shard(placed, "doc_id", grown, "grown_shard") if grown else placed.withColumn(
        "grown_shard", F.lit(None).cast("int"))
    return with_slot(placed, "shard", ["doc_id", "text_crc32", "size"], "slot", docs.count())


def shards_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 16, its slot there, and its shard once a 17th is added."""
    placed = shard_documents(tables.read(spark, folder, "documents"), layout(SHARDS), layout(SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
