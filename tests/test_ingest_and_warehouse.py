"""Page ingest, warehouse refresh and nightly load: results and repeatable writes."""

import json
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from estatelake import jobs
from estatelake.operators import dimensions
from estatelake.operators.facts import daily_fact
from estatelake.plans import ingest, warehouse
from estatelake.sources import snapshots
from estatelake.sources.pages import explode_pages
from estatelake.sources.tables import read_table
from tests.conftest import assert_same_rows, duckdb_rows


def _lookups(spark, base):
    return {c: read_table(spark, base, f"{c}_info") for c in ("ward", "area", "region", "category")}


def test_explode_pages_keeps_every_element(spark, medium):
    got = jobs.explode_ad_pages(spark, medium).collect()
    pages = duckdb_rows(medium, "SELECT page_id, body FROM ad_pages")
    want = {}
    for page_id, body in pages:
        ads = json.loads(body).get("ads")
        if isinstance(ads, list):
            for i, ad in enumerate(ads, 1):
                want[(page_id, i)] = ad
    assert len(got) == len(want)
    for r in got:
        assert json.loads(r["ad"]) == want[(r["page_id"], r["position"])]


def test_text_nan_and_number_nan_stay_apart(spark):
    # An invented page: "NaN" is text in one field and a number in another.
    ad = '{"size":NaN,"subject":"NaN","list":["NaN",NaN,-Infinity],"body":"say \\"NaN\\", \\"NaN"}'
    pages = spark.createDataFrame([(1, "s", 1010, f'{{"ads": [{ad}]}}')], "page_id long, request_type string, category int, body string")
    assert explode_pages(pages).first().ad == ad


def test_ingest_matches_python_and_counts_agree(spark, medium):
    marks = {}
    for deal, kind, doc in duckdb_rows(medium, "SELECT deal, kind, doc FROM raw_ads"):
        d = json.loads(doc)
        for f in ("list_time", "orig_list_time"):
            v = d.get(f)
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                marks[(deal, kind)] = max(marks.get((deal, kind), 0), int(v))
    kinds = {1010: "apartment", 1020: "house", 1030: "office", 1040: "land"}
    want = []
    for rt, cat, body in duckdb_rows(medium, "SELECT request_type, category, body FROM ad_pages"):
        for ad in json.loads(body).get("ads") or []:
            feed = ("rent" if rt == "u" else "sell", kinds.get(cat))
            t = ad.get("list_time")
            if isinstance(t, (int, float)) and int(t) > marks.get(feed, 0):
                want.append((*feed, ad.get("ad_id"), ad.get("list_id"), int(t)))
    got = jobs.ingest_ad_pages(spark, medium).collect()
    assert_same_rows([tuple(r)[:5] for r in got], want)
    counts = {(r["deal"], r["kind"]): r["new_ads"] for r in jobs.feed_ingest_counts(spark, medium).collect()}
    assert len(counts) == 8
    for feed, n in counts.items():
        assert n == sum(1 for w in want if w[:2] == feed)


def test_run_ingest_rerun_adds_nothing(spark, small):
    store = tempfile.mkdtemp(prefix="raw-store-")
    raw = read_table(spark, small, "raw_ads")
    pages = read_table(spark, small, "ad_pages")
    first = {(r["deal"], r["kind"]): r["new_ads"] for r in ingest.run_ingest(spark, pages, raw, store, "b1").collect()}
    written = spark.read.parquet(store)
    assert written.count() == sum(first.values())
    again = ingest.run_ingest(spark, pages, raw, store, "b1").collect()
    assert spark.read.parquet(store).count() == sum(first.values())
    enlarged = raw.unionByName(spark.read.parquet(store).select("doc_id", "deal", "kind", "stored_at", "doc"))
    second = ingest.run_ingest(spark, pages, enlarged, store, "b2").collect()
    assert sum(r["new_ads"] for r in second) == 0
    assert spark.read.parquet(store).count() == sum(first.values())
    assert len(again) == 8


def test_later_batches_do_not_parse_the_raw_store(spark, small):
    store = tempfile.mkdtemp(prefix="raw-store-")
    raw, pages = read_table(spark, small, "raw_ads"), read_table(spark, small, "ad_pages")
    first, rest = pages.where("page_id % 2 = 0"), pages.where("page_id % 2 = 1")
    ingest.run_ingest(spark, first, raw, store, "b1")
    stored = raw.unionByName(spark.read.parquet(store).select("doc_id", "deal", "kind", "stored_at", "doc"))
    want = {tuple(r) for r in ingest.ingest_counts(rest, stored).collect()}
    unreadable = raw.withColumn("doc", F.raise_error(F.lit("the raw store was parsed")).cast("string"))
    assert {tuple(r) for r in ingest.run_ingest(spark, rest, unreadable, store, "b2").collect()} == want
    # A retry of the batch isn't held back by what it left itself.
    marks = ingest.saved_watermarks(spark, unreadable, store, "b2").collect()
    assert_same_rows(marks, ingest.ingest_watermarks(stored).collect())


def test_refresh_fact_is_the_fact_after_the_loaded_day(spark, medium):
    clean = read_table(spark, medium, "clean_listings")
    cat = read_table(spark, medium, "category_info")
    dim = read_table(spark, medium, "region_dim")
    full = daily_fact(clean, cat, dim)
    assert_same_rows(warehouse.refresh_fact(clean, cat, dim).collect(), full.collect())
    part = warehouse.refresh_fact(clean, cat, dim, "2024-06-30").collect()
    assert_same_rows(part, full.where(F.col("date_key") > 20240630).collect())
    through = warehouse.complete_through(clean)
    assert warehouse.refresh_fact(clean, cat, dim, through).count() == 0


def _fact(spark, folder):
    return warehouse.read_fact(spark, folder).collect()


def test_run_refresh_is_repeatable(spark, medium):
    out = tempfile.mkdtemp(prefix="warehouse-")
    clean = read_table(spark, medium, "clean_listings")
    cat = read_table(spark, medium, "category_info")
    dim = read_table(spark, medium, "region_dim")
    assert _fact(spark, out) == []
    # A write that happened without being published, as after a crash: nobody reads it.
    warehouse.refresh_fact(clean, cat, dim).write.partitionBy("date_key").parquet(f"{out}/{warehouse.FACT_DIR}/load=0123")
    report = warehouse.run_refresh(spark, clean, cat, dim, out)
    assert report["loaded_through"] == report["complete_through"] and report["rows"] > 0
    assert_same_rows(_fact(spark, out), daily_fact(clean, cat, dim).collect())
    again = warehouse.run_refresh(spark, clean, cat, dim, out)
    assert again["rows"] == 0
    assert_same_rows(_fact(spark, out), daily_fact(clean, cat, dim).collect())


def test_refresh_refuses_a_fact_with_repeated_keys(spark, medium, monkeypatch):
    out = tempfile.mkdtemp(prefix="warehouse-")
    clean = read_table(spark, medium, "clean_listings")
    cat = read_table(spark, medium, "category_info")
    dim = read_table(spark, medium, "region_dim")
    sound = warehouse.aggregate_fact
    monkeypatch.setattr(warehouse, "aggregate_fact", lambda rows: sound(rows).unionByName(sound(rows)))
    with pytest.raises(warehouse.FactRefused, match="fact integrity.*repeated_key"):
        warehouse.run_refresh(spark, clean, cat, dim, out)
    assert snapshots.current(spark, out).number == 0 and _fact(spark, out) == []


def test_both_loads_refuse_days_without_a_dimension_row(spark, small):
    out = tempfile.mkdtemp(prefix="warehouse-")
    raw, clean, cat, dim = (read_table(spark, small, t) for t in ("raw_ads", "clean_listings", "category_info", "region_dim"))
    dims = warehouse.stored_dimensions(spark, out, snapshots.current(spark, out), {"region_dim": dim})
    snapshots.publish(spark, out, snapshots.current(spark, out), snapshots.stage(out, dims))
    with pytest.raises(warehouse.FactRefused, match="missing_date"):
        warehouse.run_refresh(spark, clean, cat, dim, out)
    with pytest.raises(warehouse.FactRefused, match="missing_date"):
        warehouse.run_nightly_load(spark, raw, _lookups(spark, small), clean, cat, dim, out, "night-1")
    assert _fact(spark, out) == []
    warehouse.run_update_dimensions(spark, clean, cat, out)
    assert warehouse.run_refresh(spark, clean, cat, dim, out)["rows"] > 0


def test_each_kind_of_change_reaches_the_fact(spark, medium):
    out = tempfile.mkdtemp(prefix="warehouse-")
    clean = read_table(spark, medium, "clean_listings")
    cat = read_table(spark, medium, "category_info")
    dim = read_table(spark, medium, "region_dim")
    warehouse.run_refresh(spark, clean, cat, dim, out)
    days = [r[0] for r in daily_fact(clean, cat, dim).select("date_key").distinct().sort("date_key").limit(3).collect()]
    text = [f"{str(d)[:4]}-{str(d)[4:6]}-{str(d)[6:]}" for d in days]
    # One day loses all its listings, one gets another price, one loses a listing or two.
    day = F.substring("date", 1, 10)
    changed = clean.where((day != text[0]) & ~((day == text[2]) & (F.col("kind") == "house"))).withColumn(
        "price", F.when(day == text[1], F.col("price") + 1).otherwise(F.col("price")))
    full = daily_fact(changed, cat, dim)
    assert warehouse.run_refresh(spark, changed, cat, dim, out)["rows"] == full.where(F.col("date_key").isin(days)).count()
    assert_same_rows(_fact(spark, out), full.collect())
    # Places that the dimension gains bring in listings of days long loaded; other days still wait for all feeds.
    warehouse.run_update_dimensions(spark, changed, cat, out, {"region_dim": dim})
    report = warehouse.run_refresh(spark, changed, cat, dim, out)
    past = F.col("date_key") <= int(report["loaded_through"].replace("-", ""))
    extended = daily_fact(changed, cat, dimensions.extend_region_dim(changed, dim))
    want = extended.where(past).union(extended.where(~past).join(full.select("date_key").distinct(), "date_key", "left_semi").select(
        *extended.columns))
    assert report["rows"] > 0
    assert_same_rows(_fact(spark, out), want.collect())


def test_reading_the_fact_opens_only_current_loads(spark, medium):
    out = tempfile.mkdtemp(prefix="warehouse-")
    clean, cat, dim = (read_table(spark, medium, t) for t in ("clean_listings", "category_info", "region_dim"))
    warehouse.run_refresh(spark, clean, cat, dim, out)
    old, = snapshots.read(spark, out, snapshots.current(spark, out), warehouse.LOADED_DAYS).select("load").distinct().first()
    warehouse.run_refresh(spark, clean.withColumn("price", F.lit(-7.5)), cat, dim, out)
    files = warehouse.read_fact(spark, out)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*load", files) and old not in files


def test_late_listings_of_a_loaded_day_reach_the_fact(spark, medium):
    out = tempfile.mkdtemp(prefix="warehouse-")
    clean = read_table(spark, medium, "clean_listings")
    cat = read_table(spark, medium, "category_info")
    dim = read_table(spark, medium, "region_dim")
    day = F.col("date").startswith(str(warehouse.complete_through(clean)))
    late = day & ~((F.col("deal") == "rent") & (F.col("kind") == "land"))  # the slowest feed keeps its newest day
    assert clean.where(late).count() and clean.where(day & ~late).count()
    warehouse.run_refresh(spark, clean.where(~late), cat, dim, out)
    assert warehouse.run_refresh(spark, clean, cat, dim, out)["rows"] > 0
    assert_same_rows(_fact(spark, out), daily_fact(clean, cat, dim).collect())
