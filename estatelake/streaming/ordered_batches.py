"""Micro-batch helpers for streams whose rule depends on arrival order.

Raw documents arrive in ``stored_at`` order (ties by ``doc_id``).  Each
micro-batch is processed as a static DataFrame in ``foreachBatch`` and its
result is written to its own ``batch_id`` partition with a dynamic overwrite,
so a batch replayed after a failure replaces, rather than repeats, its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.functions.temporal import instant_millis

RAW_SCHEMA = "doc_id bigint, deal string, kind string, stored_at timestamp, doc string"
SLICE_MS = 3_600_000


def prior_max(df: DataFrame, value: str, seed: F.Column) -> DataFrame:
    """Adds ``prior_max``: the greatest ``value`` among rows earlier in (stored_at, doc_id) order.

    Rows are cut into stored-at hour slices; a window runs within each slice and
    the slices' maxima are carried forward over the (few) slices, so no task
    holds the whole batch.  ``seed`` is the maximum carried from earlier batches.
    """
    sliced = df.withColumn("_slice", F.floor(instant_millis(F.col("stored_at")) / SLICE_MS).cast("long"))
    w = Window.partitionBy("_slice").orderBy("stored_at", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    within = sliced.withColumn("_within", F.max(value).over(w))
    per_slice = sliced.groupBy("_slice").agg(F.max(value).alias("_smax"))
    carry = per_slice.select("_slice", F.max("_smax").over(
        Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    out = within.join(F.broadcast(carry), "_slice")
    return out.select(*df.columns, F.greatest("_within", "_carry", seed).alias("prior_max"))


def batch_state(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame | None:
    """State rows recorded by earlier batches (``batch_id`` below the given one)."""
    from estatelake.sources import stores
    state = stores.read_store(spark, state_dir)
    if state is None:
        return None
    return state.where(F.col("batch_id") < batch_id)
