"""Streaming hourly listing counts with a 48-hour lateness allowance.

A document is late, and dropped, when its ``list_time`` is more than the
allowance before the greatest ``list_time`` of the documents that arrived
before it.  The only state carried between micro-batches is that running
maximum; per-batch hour counts are written to the batch's own partition and
summed when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelake.functions.temporal import utc_hour_start
from estatelake.sources import stores
from estatelake.sources.documents import listing_times
from estatelake.streaming.ordered_batches import RAW_SCHEMA, batch_state, prior_max

HOUR_MS = 3_600_000


def hourly_counts(docs: DataFrame, seed_max, allowance_hours: float = 48) -> DataFrame:
    """Kept documents of one ordered batch counted by (deal, kind, UTC listing hour)."""
    timed = listing_times(docs.select("doc_id", "deal", "kind", "stored_at", "doc")).where(F.col("list_time").isNotNull())
    ranked = prior_max(timed.drop("doc", "orig_list_time"), "list_time", F.lit(seed_max).cast("long"))
    kept = ranked.where(F.col("prior_max").isNull()
                        | (F.col("list_time") >= F.col("prior_max") - F.lit(int(allowance_hours * HOUR_MS))))
    return kept.groupBy("deal", "kind", utc_hour_start(F.col("list_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("documents"))


def hourly_listings_batch(raw: DataFrame, allowance_hours: float = 48) -> DataFrame:
    """The whole stream's final result computed in one ordered pass over a static table."""
    return hourly_counts(raw, None, allowance_hours)


def start_hourly_listings(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                          allowance_hours: float = 48, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream; batches must arrive in stored_at order (files land in that order)."""
    state_dir = f"{out_dir}/_max_list_time"

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = batch_state(spark, state_dir, batch_id)
        seed = earlier.agg(F.max("max_list_time")).first()[0] if earlier is not None else None
        counts = hourly_counts(batch, seed, allowance_hours).withColumn("batch_id", F.lit(batch_id))
        stores.replace_partitions(counts, f"{out_dir}/counts", ["batch_id"])
        top = listing_times(batch.select("deal", "kind", "doc")).agg(F.max("list_time").alias("m")).first()[0]
        new_max = max(v for v in (seed, top) if v is not None) if (seed is not None or top is not None) else None
        state = spark.createDataFrame([(batch_id, new_max)], "batch_id long, max_list_time long")
        stores.replace_partitions(state, state_dir, ["batch_id"])

    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.parquet(landing_dir).writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_hourly_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final counts: per-batch partial counts summed per (deal, kind, hour)."""
    counts = stores.read_store(spark, f"{out_dir}/counts")
    if counts is None:
        return spark.createDataFrame([], "deal string, kind string, hour timestamp, documents bigint")
    return counts.groupBy("deal", "kind", "hour").agg(F.sum("documents").cast("long").alias("documents"))
