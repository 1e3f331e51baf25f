"""Stored dates, months and empty streams."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from estatelake.functions.temporal import parse_stored_date
from estatelake.operators import reports
from estatelake.sources.tables import read_table
from estatelake.streaming import page_ingest


def test_stored_dates_do_not_depend_on_the_session_zone(spark):
    # 02:30 on 31 March 2024 was skipped in Berlin.
    texts = ["2024-03-31 02:30:00", "2024-03-31", "2024-02-30", "2024-3-1", "soon", None, "2024-01-01 10:00"]
    want = [dt.datetime(2024, 3, 31, 2, 30), dt.datetime(2024, 3, 31), None, None, None, None, None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("Europe/Berlin", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r[0] for r in rows.sort("i").select(parse_stored_date(F.col("t"))).collect()] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_an_unreadable_month_has_no_change(spark, small):
    clean = read_table(spark, small, "clean_listings").where("price_million_per_m2 > 0").limit(40)
    broken = clean.withColumn("date", F.when(F.col("kind") == "house", "unknown").otherwise(F.col("date")))
    assert broken.where("kind = 'house'").count()
    assert {r.mom_change for r in reports.monthly_price_index(broken).where("month = 'unknown'").collect()} == {None}


def test_a_stream_that_finds_nothing_reads_as_empty(spark, small):
    work = tempfile.mkdtemp(prefix="pages-")
    pages = read_table(spark, small, "ad_pages")
    pages.withColumn("body", F.lit("{}")).write.parquet(f"{work}/landing")
    page_ingest.start_page_ingest(spark, f"{work}/landing", read_table(spark, small, "raw_ads"), f"{work}/sink",
                                  f"{work}/checkpoint").awaitTermination()
    assert page_ingest.read_ingested(spark, f"{work}/sink").count() == 0
