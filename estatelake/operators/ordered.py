"""Order-dependent helpers that stay safe when one key holds a large share of rows.

Exact medians are found in two passes: counts of narrow zones of values tell which
zones hold a group's middle ranks, then only the different values inside these are ranked.
The previous row of a key is found per (key, day) bucket, with the last row of
the latest earlier bucket standing in for the first row of each bucket.  No
step puts a whole hot key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Zones into which values are cut for each doubling.
_ZONES = 1024


def _zone(value: Column) -> Column:
    """A number that never falls as ``value`` grows; values in one zone differ by less than a thousandth."""
    # No exponent is below -1074, so 2000 more keeps the order within each sign.
    return F.rint(F.signum(value) * F.coalesce(F.log2(F.abs(value)) + 2000, F.lit(0.0)) * _ZONES)


def exact_median(df: DataFrame, groups: Sequence[str], value: str, out: str = "median",
                 count_col: str | None = "n") -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of the two middle ones.

    NULL values are ignored.  Returns groups, ``count_col`` (non-NULL values) and ``out``.
    """
    groups = list(groups)
    vals = df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # Ranks are those of different values, so rows with one value are never gathered.
    counts = vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c")).withColumn("_zone", _zone(F.col("_v")))
    every = Window.partitionBy(*groups)
    zones = counts.groupBy(*groups, "_zone").agg(F.sum("_c").alias("_in")).select(
        *groups, "_zone", (F.sum("_in").over(every.orderBy("_zone")) - F.col("_in")).alias("_base"), "_in",
        F.sum("_in").over(every).alias("_n"))
    ranks = (F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1)
    middle = zones.where((F.col("_base") < ranks[1]) & (F.col("_base") + F.col("_in") >= ranks[0])).drop("_in")
    # At most two zones of a group hold its middle ranks.
    last = F.sum("_c").over(Window.partitionBy(*groups, "_zone").orderBy("_v")) + F.col("_base")
    ranked = counts.join(middle, [*groups, "_zone"]).withColumn("_last", last)
    taken = sum(F.when(k.between(F.col("_last") - F.col("_c") + 1, F.col("_last")), 1).otherwise(0) for k in ranks)
    picked = ranked.withColumn("_m", taken).where("_m > 0").groupBy(*groups).agg(
        (F.sum(F.col("_v") * F.col("_m")) / 2).alias(out), F.first("_n").alias("_n"))
    cols = [*groups] + ([F.col("_n").cast("long").alias(count_col)] if count_col else []) + [out]
    return picked.select(*cols)


def previous_in_order(df: DataFrame, keys: Sequence[str], time_col: str, tie_cols: Sequence[str],
                      payload: Sequence[str], bucket_ms: int = 86_400_000) -> DataFrame:
    """Adds ``prev_<c>`` for ``c`` in time, ties and payload: the previous row of the same key.

    Rows are ordered by (time, ties); the first row of a key gets NULLs.
    """
    keys = list(keys)
    order = [time_col, *tie_cols]
    fields = list(dict.fromkeys(order + list(payload)))
    b = df.withColumn("_b", F.floor(F.col(time_col) / F.lit(bucket_ms)).cast("long"))
    packed = F.struct(*[F.col(c) for c in fields])
    w_in = Window.partitionBy(*keys, "_b").orderBy(*order)
    local = b.withColumn("_prev", F.lag(packed).over(w_in))
    last = b.groupBy(*keys, "_b").agg(F.max(packed).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy("_b")
    carry = last.select(*keys, "_b", F.lag("_last").over(w_b).alias("_carry"))
    joined = local.join(carry, [*keys, "_b"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.select(*df.columns, *[prev[c].alias(f"prev_{c}") for c in fields])


def row_hash(df: DataFrame) -> Column:
    """64-bit hash of every column: identical rows share it."""
    return F.xxhash64(*[F.col(c) for c in df.columns])
