"""Exact copies of texts, found with a two-pass Bloom filter.

Pass one probes two cells of a filter for every text and keeps the cells that
were hit more than once; only cell numbers are shuffled, summed before they
leave a task.  Pass two tests every row against that filter: a row with a cell
hit once has no copy and passes straight through.  Only the other rows are
shuffled, as digests, and grouped exactly, so a full filter costs time but
never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm import tables

# Cells per row, and the largest filter: 2^30 bits are 128 MB to broadcast.
CELLS_PER_ROW = 16
MAX_CELLS = 1 << 30


def _probes(key: Column, cells: int) -> list[Column]:
    # Bitmap functions count positions from 1.
    return [F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(cells)) + 1 for seed in (1, 2)]


def repeated_cells(keys: DataFrame, key: str, cells: int) -> DataFrame:
    """The filter of pass one: bitmaps (``block``, ``bits``) of the cells that several rows hit."""
    hits = (keys.select(F.explode(F.array(*_probes(F.col(key), cells))).alias("cell"))
            .groupBy("cell").agg(F.count(F.lit(1)).alias("hits")).where("hits > 1"))
    return hits.groupBy(F.bitmap_bucket_number("cell").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))


def _bit(bits: Column, cell: Column) -> Column:
    place = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.call_function("getbit", byte, F.pmod(place, F.lit(8)).cast("int")) == 1, F.lit(False))


def maybe_repeated(rows: DataFrame, key: str, seen: DataFrame, cells: int, out: str) -> DataFrame:
    """``rows`` with the boolean ``out``: false only where ``key`` surely occurs once."""
    tested, answers = rows, []
    for i, cell in enumerate(_probes(F.col(key), cells)):
        # At most MAX_CELLS / 32768 bitmaps of 4 KB: bounded whatever the input.
        side = F.broadcast(seen.select(F.col("block").alias(f"_block{i}"), F.col("bits").alias(f"_bits{i}")))
        tested = tested.join(side, F.bitmap_bucket_number(cell) == F.col(f"_block{i}"), "left")
        answers.append(_bit(F.col(f"_bits{i}"), cell))
    return tested.select(*rows.columns, (answers[0] & answers[1]).alias(out))


def mark_exact_copies(docs: DataFrame, max_cells: int = MAX_CELLS) -> DataFrame:
    """One row per document: ``doc_id, text_sha256, keep_id, group_size, kept``.

    Texts are equal when they are identical without white space, which is what
    ``text_sha256`` is taken of; NULL counts as empty, and all empty texts are one group.  Of each group the
    row with the longest original text stays, then the one with the smallest
    ``doc_id`` (a NULL id after all others).  Rows that share text and id are one
    document stored twice and share its outcome.  Further columns are ignored.
    """
    cells = 1 << max(15, min(max_cells, CELLS_PER_ROW * max(1, docs.count())).bit_length() - 1)
    bare = tables.without_blanks(tables.filled(F.col("text")))
    # From here on texts are left behind: only digests and lengths travel.
    rows = docs.select("doc_id", F.sha2(bare, 256).alias("text_sha256"), F.char_length(tables.filled(F.col("text"))).alias("_length"))
    keyed = rows.withColumn("_key", F.xxhash64("text_sha256"))
    tested = maybe_repeated(keyed, "_key", repeated_cells(keyed, "_key", cells), cells, "_maybe")
    alone = tested.where(~F.col("_maybe")).select(
        "doc_id", "text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))

    maybe = tested.where("_maybe").withColumn(
        "_rank", F.struct((-F.col("_length")).alias("n"), F.col("doc_id").isNull().alias("z"), F.col("doc_id").alias("id")))
    # Grouping by both hashes but joining by one makes Spark deal out both sides of the join,
    # so that adaptive execution can split a digest that holds a large share of the rows.
    groups = maybe.groupBy("_key", "text_sha256").agg(F.min("_rank").alias("_best"), F.count(F.lit(1)).alias("group_size"))
    marked = maybe.join(groups.drop("_key"), "text_sha256").select(
        "doc_id", "text_sha256", F.col("_best.id").alias("keep_id"), "group_size", (F.col("_rank") == F.col("_best")).alias("kept"))
    return alone.unionByName(marked)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stands for its text, the size of its group and a digest."""
    return mark_exact_copies(tables.read(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
