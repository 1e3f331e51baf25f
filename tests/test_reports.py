"""Market reports against reference SQL, and approximate ones against exact answers."""

import math

import pytest

from estatelake import jobs
from estatelake.operators import reports
from tests.conftest import assert_same_rows, duckdb_rows

EXACT = [
    ("market_summary", reports.MARKET_SUMMARY_SQL),
    ("area_ward_rollup", reports.AREA_WARD_ROLLUP_SQL),
    ("subtype_price_pivot", reports.SUBTYPE_PRICE_PIVOT_SQL),
    ("area_median_price", reports.AREA_MEDIAN_PRICE_SQL),
    ("top_accounts_per_feed", reports.TOP_ACCOUNTS_PER_FEED_SQL),
    ("agency_share_by_month", reports.AGENCY_SHARE_BY_MONTH_SQL),
    ("relisting_price_changes", reports.RELISTING_PRICE_CHANGES_SQL),
    ("monthly_price_index", reports.MONTHLY_PRICE_INDEX_SQL),
    ("rolling_7day_ad_counts", reports.ROLLING_7DAY_AD_COUNTS_SQL),
    ("price_outliers", reports.PRICE_OUTLIERS_SQL),
    ("rent_yield_by_area", reports.RENT_YIELD_BY_AREA_SQL),
    ("geo_grid_density", reports.GEO_GRID_DENSITY_SQL),
    ("weekday_listing_profile", reports.WEEKDAY_LISTING_PROFILE_SQL),
    ("price_per_m2_histogram", reports.PRICE_PER_M2_HISTOGRAM_SQL),
    ("account_activity_summary", reports.ACCOUNT_ACTIVITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[n for n, _ in EXACT])
def test_report_matches_sql(spark, medium, name, sql):
    df = getattr(jobs, name)(spark, medium)
    assert_same_rows(df.collect(), duckdb_rows(medium, sql), rel=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("name,sql", EXACT, ids=[n for n, _ in EXACT])
def test_report_matches_sql_on_odd_rows(spark, odd, name, sql):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df.collect(), duckdb_rows(odd, sql), rel=1e-9, abs_tol=1e-6)


def test_ward_quantiles_within_rank_error(spark, medium):
    got = {tuple(r[:4]): r for r in jobs.ward_price_quantiles(spark, medium).collect()}
    vals = duckdb_rows(medium, """SELECT deal, kind, area_name, ward_name, list(price_million_per_m2 ORDER BY price_million_per_m2)
                                  FROM clean_listings WHERE price_million_per_m2 > 0 GROUP BY ALL""")
    assert len(got) == len(vals)
    for *key, xs in vals:
        row = got[tuple(key)]
        n = len(xs)
        assert row["listings"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (key, v)
            assert min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)


def test_distinct_accounts_close_to_exact(spark, medium):
    got = {(r["month"], r["area_name"]): r for r in jobs.distinct_accounts_by_area(spark, medium).collect()}
    exact = duckdb_rows(medium, """SELECT substr(date, 1, 7), area_name, count(*), count(DISTINCT account_id)
                                   FROM clean_listings GROUP BY ALL""")
    assert len(got) == len(exact)
    for month, area, n, d in exact:
        row = got[(month, area)]
        assert row["listings"] == n
        assert row["accounts"] == d if d < 100 else abs(row["accounts"] - d) <= 0.05 * d


def test_newest_listings_per_ward(spark, odd):
    got = jobs.newest_listings_per_ward(spark, odd).collect()
    want = duckdb_rows(odd, """
        WITH d AS (SELECT DISTINCT * FROM clean_listings),
        r AS (SELECT area_name, ward_name, row_number() OVER (PARTITION BY area_name, ward_name
                     ORDER BY list_time DESC, list_id DESC) AS rank, list_id, CAST(list_time AS BIGINT) AS t FROM d)
        SELECT area_name, ward_name, CAST(rank AS INTEGER), t FROM r WHERE rank <= 5""")
    assert_same_rows([(r["area_name"], r["ward_name"], r["rank"], r["list_time"]) for r in got], want)


def test_audit_sample_is_reproducible_and_sized(spark, medium):
    a = jobs.audit_sample(spark, medium)
    b = reports.audit_sample(spark.read.parquet(f"{medium}/clean_listings.parquet").repartition(7), 0.01, 0)
    assert sorted(a.collect()) == sorted(b.collect())
    per_feed = duckdb_rows(medium, "SELECT deal, kind, count(DISTINCT list_id) FROM clean_listings GROUP BY ALL")
    counts = {(r[0], r[1]): r[2] for r in a.groupBy("deal", "kind").count().collect()}
    for deal, kind, n in per_feed:
        k = counts.get((deal, kind), 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    big = reports.audit_sample(spark.read.parquet(f"{medium}/clean_listings.parquet"), 0.5, 3).count()
    distinct = duckdb_rows(medium, "SELECT count(*) FROM (SELECT DISTINCT deal, kind, list_id, ad_id FROM clean_listings)")[0][0]
    assert abs(big - 0.5 * distinct) <= 4 * math.sqrt(0.25 * distinct) + 1
