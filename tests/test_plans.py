"""Physical plans: dimension joins broadcast, scans pruned and filtered, no Python in hot paths."""

from pyspark.sql import functions as F

from estatelake import jobs
from estatelake.operators.watermarks import fact_watermark
from estatelake.operators.dimensions import date_dim


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_joins_are_broadcast_and_pure_jvm(spark, medium):
    plan = _plan(jobs.daily_market_fact(spark, medium))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan


def test_clean_scan_is_filtered_and_pruned(spark, medium):
    plan = _plan(jobs.clean_office_feeds(spark, medium))
    assert "EqualTo(kind,office)" in plan
    assert "EvalPython" not in plan
    scans = [line for line in plan.splitlines() if "raw_ads" in line and "ReadSchema" in line]
    assert scans and all("stored_at" not in s for s in scans)


def test_report_reads_only_needed_columns(spark, medium):
    plan = _plan(jobs.market_summary(spark, medium))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "body" not in scan and "subject" not in scan


def test_fact_watermark_reads_dates(spark, medium):
    fact = jobs.daily_market_fact(spark, medium)
    got = fact_watermark(fact, date_dim(spark.read.parquet(f"{medium}/clean_listings.parquet"))).first()[0]
    top = fact.agg(F.max("date_key")).first()[0]
    assert got.strftime("%Y%m%d") == str(top)
