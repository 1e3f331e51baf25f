"""Building blocks shared by operators: feeds, bounded broadcasts, latest rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.specs import FEEDS


def feeds_frame(spark: SparkSession) -> DataFrame:
    """The eight (deal, kind) feeds as a DataFrame."""
    return spark.createDataFrame(list(FEEDS), "deal string, kind string")


def feed_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a per-feed table: at most one row per feed by construction."""
    return F.broadcast(df)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL lowest), remaining columns breaking ties.

    Runs as a hash aggregate of ``max(struct(...))``: partial aggregation map-side
    means a key holding a large share of rows never lands whole in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + rest]).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the least by ``order`` (NULL lowest), as a partial-aggregated min."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + rest]).select(*df.columns)


def most_frequent(df: DataFrame, groups: Sequence[str], value: Column | str, value_name: str = "value") -> DataFrame:
    """Most frequent non-NULL value per group, ties to the smallest; with its count.

    Two aggregates: (group, value) counts first, which stay small for code
    columns, then the best value per group.
    """
    v = F.col(value) if isinstance(value, str) else value
    counts = (df.where(v.isNotNull()).groupBy(*groups, v.alias(value_name)).agg(F.count(F.lit(1)).alias("_n")))
    # Highest count first, then smallest value: min over (-count, value).
    best = counts.groupBy(*groups).agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col(value_name).alias("v"))).alias("_b"))
    return best.select(*groups, F.col("_b.v").alias(value_name), (-F.col("_b.k")).alias("value_count"))
