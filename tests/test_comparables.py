"""Comparable listings against a search over all pairs."""

import pytest

from estatelake import jobs
from estatelake.operators import comparables
from estatelake.sources.tables import TABLE_SCHEMAS
from tests.conftest import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_comparables_match_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    got = jobs.comparable_listings(spark, base).collect()
    assert got
    assert_same_rows(got, duckdb_rows(base, comparables.COMPARABLE_LISTINGS_SQL))


def test_a_busy_ward_matches_all_pairs(spark):
    # Invented listings of one ward: few sizes, many at one time, ads listed again.
    import random
    rng = random.Random(4)
    day = 86_400_000
    rows = [(i, rng.randrange(60), rng.choice([0, 1, 89, 90, 91, rng.randrange(400)]) * day, rng.choice([50.0, 50.004, 61.5, rng.random() * 90 + 1]))
            for i in range(700)]
    names = [c.split()[0] for c in TABLE_SCHEMAS["clean_listings"].split(", ")]
    listings = spark.createDataFrame([("sell", "house", i, float(t), s, 3.5, a, 7, "made up") for i, a, t, s in rows],
                                     "deal string, kind string, list_id long, list_time double, size double, "
                                     "price_million_per_m2 double, ad_id long, ward int, body string")
    assert set(listings.columns) <= set(names)
    want = []
    for i, ad, time, size in rows:
        near = sorted((round(abs(s - size), 2), -t, o, s) for o, a, t, s in rows if a != ad and 0 < time - t <= 90 * day)
        want += [("sell", "house", i, rank, o, s, 3.5) for rank, (_, _, o, s) in enumerate(near[:5], 1)]
    got = comparables.comparable_listings(listings)
    assert_same_rows(got.collect(), want)
