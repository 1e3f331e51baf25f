"""Streams fed in two landings (a restart in between) equal their one-pass results."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from estatelake import jobs
from estatelake.operators.common import first_per_key
from estatelake.sources.documents import conform_documents
from estatelake.sources.tables import read_table
from estatelake.streaming import dedup_documents, hourly_listings, page_ingest


def _land(df, folder, order, files, start_index=0):
    """Write ``df`` as ordered files with increasing modification times (test input)."""
    tmp = tempfile.mkdtemp(prefix="landing-part-")
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.mode("overwrite").parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    parts = sorted(n for n in os.listdir(tmp) if n.startswith("part-"))
    base = time.time() - 1000 + 10 * start_index
    for i, name in enumerate(parts):
        target = os.path.join(folder, f"{start_index + i:05d}-{name}")
        os.replace(os.path.join(tmp, name), target)
        os.utime(target, (base + 10 * i, base + 10 * i))
    return len(parts)


def test_page_ingest_restart(spark, medium):
    work = tempfile.mkdtemp(prefix="page-stream-")
    pages = read_table(spark, medium, "ad_pages")
    raw = read_table(spark, medium, "raw_ads")
    cut = pages.agg(F.percentile_approx(F.unix_micros("fetched_at"), 0.5)).first()[0]
    early = pages.where(F.unix_micros("fetched_at") <= cut)
    late = pages.where(F.unix_micros("fetched_at") > cut)
    landing = f"{work}/landing"
    n = _land(early, landing, ["fetched_at", "page_id"], 2)
    page_ingest.start_page_ingest(spark, landing, raw, f"{work}/sink", f"{work}/cp", files_per_batch=1).awaitTermination()
    # The raw store now holds the first appends; the restarted stream must keep its start watermarks.
    moved = raw.unionByName(spark.read.parquet(f"{work}/sink").select(
        F.lit(0).cast("long").alias("doc_id"), "deal", "kind", F.current_timestamp().alias("stored_at"),
        F.col("ad").alias("doc")))
    _land(late, landing, ["fetched_at", "page_id"], 2, start_index=n)
    page_ingest.start_page_ingest(spark, landing, moved, f"{work}/sink", f"{work}/cp", files_per_batch=1).awaitTermination()
    got = sorted(map(tuple, page_ingest.read_ingested(spark, f"{work}/sink").collect()))
    want = sorted(map(tuple, jobs.ingest_ad_pages(spark, medium).collect()))
    assert got == want


def test_hourly_listings_restart(spark, medium):
    work = tempfile.mkdtemp(prefix="hourly-stream-")
    raw = read_table(spark, medium, "raw_ads")
    cut = raw.agg(F.percentile_approx(F.unix_micros("stored_at"), 0.5)).first()[0]
    landing = f"{work}/landing"
    n = _land(raw.where(F.unix_micros("stored_at") <= cut), landing, ["stored_at", "doc_id"], 3)
    hourly_listings.start_hourly_listings(spark, landing, f"{work}/out", f"{work}/cp", files_per_batch=1).awaitTermination()
    _land(raw.where(F.unix_micros("stored_at") > cut), landing, ["stored_at", "doc_id"], 3, start_index=n)
    hourly_listings.start_hourly_listings(spark, landing, f"{work}/out", f"{work}/cp", files_per_batch=1).awaitTermination()
    got = sorted(map(tuple, hourly_listings.read_hourly_listings(spark, f"{work}/out").collect()))
    want = sorted(map(tuple, hourly_listings.hourly_listings_batch(raw).collect()))
    assert got == want


def test_hourly_lateness_rule_on_invented_rows(spark):
    # Made-up documents: the third arrives 49 hours behind the newest one seen before it.
    h = 3_600_000
    rows = [(1, "sell", "house", 0, '{"list_time": %d}' % (100 * h)),
            (2, "sell", "house", 1, '{"list_time": %d}' % (150 * h)),
            (3, "sell", "house", 2, '{"list_time": %d}' % (101 * h)),
            (4, "sell", "house", 3, '{"list_time": %d}' % (102 * h + 1)),
            (5, "sell", "house", 4, '{"list_time": "soon"}')]
    df = spark.createDataFrame(rows, "doc_id long, deal string, kind string, s long, doc string").select(
        "doc_id", "deal", "kind", F.timestamp_seconds("s").alias("stored_at"), "doc")
    got = {r["hour"].timestamp() * 1000 // h: r["documents"]
           for r in hourly_listings.hourly_listings_batch(df).collect()}
    assert got == {100: 1, 150: 1, 102: 1}


def test_dedup_documents_restart(spark, medium):
    work = tempfile.mkdtemp(prefix="dedup-stream-")
    raw = read_table(spark, medium, "raw_ads")
    cut = raw.agg(F.percentile_approx(F.unix_micros("stored_at"), 0.5)).first()[0]
    landing = f"{work}/landing"
    n = _land(raw.where(F.unix_micros("stored_at") <= cut), landing, ["stored_at", "doc_id"], 2)
    dedup_documents.start_dedup_documents(spark, landing, f"{work}/out", f"{work}/cp", files_per_batch=1).awaitTermination()
    _land(raw.where(F.unix_micros("stored_at") > cut), landing, ["stored_at", "doc_id"], 2, start_index=n)
    dedup_documents.start_dedup_documents(spark, landing, f"{work}/out", f"{work}/cp", files_per_batch=1).awaitTermination()
    got = sorted(r["doc_id"] for r in dedup_documents.read_kept(spark, f"{work}/out").collect())
    typed = conform_documents(raw, [("list_id", "long")], keep=("doc_id", "deal", "kind", "stored_at"),
                              with_bad_number=False)
    firsts = first_per_key(typed.where(F.col("list_id").isNotNull()), ["deal", "kind", "list_id"], ["stored_at", "doc_id"])
    want = sorted([r["doc_id"] for r in firsts.collect()]
                  + [r["doc_id"] for r in typed.where(F.col("list_id").isNull()).collect()])
    assert got == want
