"""Loads valid ads that incremental clean loads passed over.

A clean load takes the documents listed after its feed's newest clean row.  An ad that reaches the raw store later than
that is skipped by every load to come.  The backfill compares the two stores by ad version instead of by time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.temporal import wall_clock_text
from estatelake.operators.common import feed_broadcast, latest_per_key
from estatelake.operators.watermarks import clean_watermarks
from estatelake.plans.clean_feeds import cleaned_documents, passing_documents, stacked
from estatelake.plans.warehouse import enlarge_store
from estatelake.session import shared_dir
from estatelake.sources import stores
from estatelake.specs import KINDS, MARKET_UTC_OFFSET_HOURS

VERSION = ["deal", "kind", "ad_id", "list_id"]


def missed_ads(raw: DataFrame, lookups: Mapping[str, DataFrame], clean: DataFrame,
               offset_hours: float = MARKET_UTC_OFFSET_HOURS) -> DataFrame:
    """``deal, kind, ad_id, list_id, list_time, date, doc_id`` of each ad that no clean load will take any more.

    Its newest valid version is not after the feed's newest clean row, and the clean store doesn't hold it.
    """
    docs = passing_documents(raw, lookups, [("list_id", "long"), ("list_time", "long")]).fillna(0, ["list_id", "list_time"])
    newest = latest_per_key(docs.select(*VERSION, "list_time", "doc_id"), ["deal", "kind", "ad_id"], ["list_time", "list_id"])
    dated = newest.withColumn("date", wall_clock_text(F.col("list_time"), offset_hours))
    marks = feed_broadcast(clean_watermarks(clean).select("deal", "kind", "watermark"))
    late = dated.join(marks, ["deal", "kind"]).where(F.col("date") <= F.col("watermark"))
    return late.join(clean.select(*VERSION), VERSION, "left_anti").select(*VERSION, "list_time", "date", "doc_id")


def run_backfill(spark: SparkSession, raw: DataFrame, lookups: Mapping[str, DataFrame], clean: DataFrame, out_dir: str,
                 run_id: str, offset_hours: float = MARKET_UTC_OFFSET_HOURS) -> dict:
    """Appends the cleaned row of each missed ad to the clean store, as one batch under ``<out_dir>/clean_batches``.

    A rerun after a stop works against the store without its own batch and replaces that, so no row lands twice.
    """
    done = stores.read_marker(spark, f"{out_dir}/_runs/{run_id}")
    if done:
        return done
    batches, store = stores.read_batches(spark, f"{out_dir}/clean_batches", clean), clean
    if batches is not None:
        store = enlarge_store(clean, batches.where(F.col("batch_id") != run_id).drop("batch_id"))
    shared_dir(spark)
    missed = missed_ads(raw, lookups, store, offset_hours).checkpoint()
    rows = stacked([cleaned_documents(raw, lookups, k, offset_hours, missed.where(F.col("kind") == k)) for k in KINDS])
    stores.replace_partitions(enlarge_store(clean.limit(0), rows).withColumn("batch_id", F.lit(run_id)),
                              f"{out_dir}/clean_batches", stores.BATCH_PARTITIONS)
    written = stores.read_batches(spark, f"{out_dir}/clean_batches", clean)
    report = {"run_id": run_id, "rows": 0 if written is None else written.where(F.col("batch_id") == run_id).count()}
    stores.write_marker(spark, f"{out_dir}/_runs/{run_id}", report)
    return report
