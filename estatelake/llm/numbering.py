"""Numbering rows without gaps and without sorting them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one place and bucket that a window sorts, at most about.
ROWS_PER_BUCKET = 100_000


def with_slot(rows: DataFrame, place: str, order: Sequence[str], out: str, total: int) -> DataFrame:
    """``rows`` numbered from 0 without gaps within each ``place``.

    Rows are dealt into hash buckets, numbered there, and moved up by the sizes of the buckets before, so no
    place is sorted in one task.  ``total`` is the number of rows, about; it sets the number of buckets.
    """
    buckets = max(64, total // ROWS_PER_BUCKET)
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = dealt.groupBy(place, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(place).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(place, "_bucket", F.coalesce(before, F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(place, "_bucket").orderBy(*order))
    return (dealt.withColumn("_row", within).join(starts, [place, "_bucket"])
            .select(*rows.columns, (F.col("_start") + F.col("_row") - 1).alias(out)))
