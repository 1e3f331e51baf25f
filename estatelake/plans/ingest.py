"""Landed API pages -> new ads appended to the raw document store.

An ad is new when its numeric ``list_time`` is strictly after its feed's raw
watermark (the greatest list or original listing time stored, 0 for an empty
feed).  Nothing is deduplicated: a page landed twice gives its ads twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators.watermarks import feed_ingest_counts, ingest_watermarks
from estatelake.sources import stores
from estatelake.sources.documents import conform_documents
from estatelake.sources.pages import page_ads_with_feed

RAW_STORE_SCHEMA = "doc_id long, stored_at timestamp, doc string, batch_id string, deal string, kind string"
# The batch that stands for all documents stored before the first one.
STORED_BEFORE = "stored-before"
INGEST_COLUMNS = ("deal", "kind", "ad_id", "list_id", "list_time", "ad")


def page_ads(pages: DataFrame) -> DataFrame:
    """Page ads with their feed and the ids and time read from each ad."""
    ads = page_ads_with_feed(pages)
    typed = conform_documents(ads.withColumnRenamed("ad", "doc"),
                              [("ad_id", "long"), ("list_id", "long"), ("list_time", "long")],
                              keep=("deal", "kind", "page_id", "position", "doc"), with_bad_number=False)
    return typed.withColumnRenamed("doc", "ad")


def new_ads(pages: DataFrame, raw: DataFrame, watermarks: DataFrame | None = None) -> DataFrame:
    """Page ads strictly newer than their feed's raw watermark (ads without a numeric time are dropped)."""
    marks = watermarks if watermarks is not None else ingest_watermarks(raw)
    ads = page_ads(pages).join(F.broadcast(marks), ["deal", "kind"])  # one row per feed
    return ads.where(F.col("list_time") > F.col("watermark_ms")).select(*INGEST_COLUMNS, "page_id", "position")


def ingest_counts(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Per feed: crawled ads and new ads."""
    return feed_ingest_counts(page_ads(pages), ingest_watermarks(raw))


def as_raw_documents(ads: DataFrame, batch_id: str) -> DataFrame:
    """New ads in the raw store layout; doc_id is derived from (page_id, position), so reruns agree."""
    return ads.select(
        F.abs(F.xxhash64(F.lit("page-ad"), "page_id", "position")).alias("doc_id"),
        "deal", "kind", F.current_timestamp().alias("stored_at"), F.col("ad").alias("doc"),
        F.lit(batch_id).alias("batch_id"))


def run_ingest(spark: SparkSession, pages: DataFrame, raw: DataFrame, raw_store_dir: str, batch_id: str) -> DataFrame:
    """Append this batch's new ads to the raw store and return per-feed counts.

    The batch lands in its own ``batch_id`` partition, replaced on a retry, so a
    rerun of the same batch never doubles it; an empty batch writes nothing.  A
    new batch after a completed one finds nothing new, because the stored ads
    have moved the watermark past them.

    Each batch leaves its feeds' watermarks under ``<raw_store_dir>_watermarks``, so only the first one parses ``raw``,
    the documents stored by other means before.
    """
    marks = _frozen(saved_watermarks(spark, raw, raw_store_dir, batch_id))
    ads = new_ads(pages, raw, marks)
    docs = as_raw_documents(ads, batch_id)
    stores.replace_partitions(docs, raw_store_dir, ["batch_id", "deal", "kind"])
    written = stores.read_store(spark, raw_store_dir, RAW_STORE_SCHEMA)
    if written is not None:
        _save_watermarks(ingest_watermarks(written.where(F.col("batch_id") == batch_id)), raw_store_dir, batch_id)
    return feed_ingest_counts(page_ads(pages), marks)


def saved_watermarks(spark: SparkSession, raw: DataFrame, raw_store_dir: str, batch_id: str) -> DataFrame:
    """Per feed the greatest time stored before this batch, from what earlier batches saved."""
    folder, schema = f"{raw_store_dir}_watermarks", "deal string, kind string, watermark_ms long, batch_id string"
    saved = stores.read_store(spark, folder, schema)
    if saved is None or saved.where(F.col("batch_id") == STORED_BEFORE).isEmpty():
        _save_watermarks(ingest_watermarks(raw), raw_store_dir, STORED_BEFORE)
        saved = stores.read_store(spark, folder, schema)
    return saved.where(F.col("batch_id") != batch_id).groupBy("deal", "kind").agg(F.max("watermark_ms").alias("watermark_ms"))


def _save_watermarks(marks: DataFrame, raw_store_dir: str, batch_id: str) -> None:
    stores.replace_partitions(marks.withColumn("batch_id", F.lit(batch_id)).coalesce(1), f"{raw_store_dir}_watermarks", ["batch_id"])


def _frozen(marks: DataFrame) -> DataFrame:
    """Fix the (at most eight-row) watermark table before writing moves it."""
    return marks.sparkSession.createDataFrame(marks.collect(), marks.schema)
