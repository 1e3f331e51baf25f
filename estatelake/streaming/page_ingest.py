"""Continuous page ingest: landed pages -> new ads appended to the raw store.

Each feed's watermark is fixed when the stream first starts and saved beside
the checkpoint, so a restart uses the same cut even though the stream's own
appends have since moved the raw store's watermark.  The file sink commits
each micro-batch exactly once through its metadata log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelake.operators.watermarks import ingest_watermarks
from estatelake.plans.ingest import INGEST_COLUMNS, new_ads
from estatelake.sources import stores

SINK_SCHEMA = "ad_id bigint, list_id bigint, list_time bigint, ad string, deal string, kind string"
PAGE_SCHEMA = ("page_id bigint, request_type string, category int, page_no int, fetched_at timestamp, body string")


def start_watermarks(spark: SparkSession, raw: DataFrame, state_dir: str) -> DataFrame:
    """The per-feed watermarks the stream started with (computed and saved on the first start)."""
    path = f"{state_dir}/start_watermarks"
    if stores.read_marker(spark, f"{path}/_done") is None:
        ingest_watermarks(raw).coalesce(1).write.mode("overwrite").parquet(path)
        stores.write_marker(spark, f"{path}/_done", {"saved": True})
    # At most eight rows: one per feed.
    return F.broadcast(spark.read.parquet(path))


def start_page_ingest(spark: SparkSession, landing_dir: str, raw: DataFrame, sink_dir: str, checkpoint_dir: str,
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``landing_dir`` into ``sink_dir`` (parquet, partitioned by feed)."""
    marks = start_watermarks(spark, raw, f"{checkpoint_dir}/state")
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pages = reader.parquet(landing_dir)
    ads = new_ads(pages, raw, marks).select(*INGEST_COLUMNS)
    writer = (ads.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/sink")
              .partitionBy("deal", "kind").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_dir)


def read_ingested(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Everything the stream has committed so far."""
    # With the schema given, a stream that found nothing new reads as an empty table.
    return spark.read.schema(SINK_SCHEMA).parquet(sink_dir).select(*INGEST_COLUMNS)
