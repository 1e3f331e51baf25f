"""Property checks of the order-sensitive building blocks on generated rows."""

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estatelake import jobs
from estatelake.operators.common import latest_per_key, most_frequent
from estatelake.operators.ordered import exact_median, previous_in_order
from estatelake.operators.facts import daily_fact
from tests.conftest import assert_same_rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

groups_and_values = st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 40).map(float)), min_size=1, max_size=60)


@SETTINGS
@given(rows=groups_and_values)
def test_exact_median_matches_statistics(spark, rows):
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: (r["n"], r["median"]) for r in exact_median(df, ["g"], "v").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g]
        want[g] = (len(vals), statistics.median(vals))
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 50), st.integers(0, 5), st.integers(0, 9)),
                     min_size=1, max_size=60))
def test_latest_per_key_keeps_the_greatest(spark, rows):
    df = spark.createDataFrame(rows, "k int, t int, tie int, payload int").repartition(3)
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t", "tie"]).collect())
    want = sorted(max((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2], r[3])) for k in {r[0] for r in rows})
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 5 * 86_400_000), st.integers(0, 1000)),
                     min_size=1, max_size=50, unique_by=lambda r: (r[0], r[1])))
def test_previous_in_order_across_day_buckets(spark, rows):
    df = spark.createDataFrame(rows, "k int, t long, p int")
    got = {(r["k"], r["t"]): r["prev_t"] for r in previous_in_order(df, ["k"], "t", [], ["p"]).collect()}
    for k in {r[0] for r in rows}:
        ts = sorted(r[1] for r in rows if r[0] == k)
        for i, t in enumerate(ts):
            assert got[(k, t)] == (ts[i - 1] if i else None)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 1), st.one_of(st.none(), st.integers(1, 4))), min_size=1, max_size=40))
def test_most_frequent_ties_to_smallest(spark, rows):
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r["g"]: (r["value"], r["value_count"]) for r in most_frequent(df, ["g"], "v").collect()}
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g and v is not None]
        if not vals:
            assert g not in got
            continue
        best = min(set(vals), key=lambda v: (-vals.count(v), v))
        assert got[g] == (best, vals.count(best))


def test_fact_ignores_partitioning(spark, medium):
    clean = spark.read.parquet(f"{medium}/clean_listings.parquet")
    cat = spark.read.parquet(f"{medium}/category_info.parquet")
    dim = spark.read.parquet(f"{medium}/region_dim.parquet")
    a = daily_fact(clean, cat, dim).collect()
    b = daily_fact(clean.repartition(13, "ward").orderBy(F.rand(3)), cat, dim).collect()
    assert_same_rows(a, b, abs_tol=1e-9)


def test_reconciliation_is_a_partition_of_the_documents(spark, medium):
    rows = jobs.clean_reconciliation(spark, medium).collect()
    rejected = jobs.clean_rejects(spark, medium).groupBy("deal", "kind").count().collect()
    per_feed = {(r["deal"], r["kind"]): r["count"] for r in rejected}
    for r in rows:
        assert r["rejected"] == per_feed.get((r["deal"], r["kind"]), 0)
        assert r["documents"] == r["rejected"] + r["superseded"] + r["kept"]
