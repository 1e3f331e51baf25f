"""Raw-store profiles, watermarks, dimensions and checks against reference SQL."""

import pytest

from estatelake import jobs
from estatelake.operators import checks, dimensions, facts, quality, watermarks
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    ("exact_duplicate_documents", quality.EXACT_DUPLICATE_DOCUMENTS_SQL),
    ("misfiled_documents", quality.MISFILED_DOCUMENTS_SQL),
    ("late_documents", quality.LATE_DOCUMENTS_SQL),
    ("unparseable_numbers", quality.UNPARSEABLE_NUMBERS_SQL),
    ("field_fill_rates", quality.FIELD_FILL_RATES_SQL),
    ("schema_drift_report", quality.SCHEMA_DRIFT_REPORT_SQL),
    ("dedup_latest_ads", quality.DEDUP_LATEST_ADS_SQL),
    ("column_modes", quality.COLUMN_MODES_SQL),
    ("relisted_ads", quality.RELISTED_ADS_SQL),
    ("daily_crawl_volume", quality.DAILY_CRAWL_VOLUME_SQL),
    ("raw_feed_watermarks", watermarks.RAW_FEED_WATERMARKS_SQL),
    ("global_raw_watermark", watermarks.GLOBAL_RAW_WATERMARK_SQL),
    ("clean_feed_watermarks", watermarks.CLEAN_FEED_WATERMARKS_SQL),
    ("slowest_feed_watermark", watermarks.SLOWEST_FEED_WATERMARK_SQL),
    ("orphan_places", checks.ORPHAN_PLACES_SQL),
    ("build_region_dim", dimensions.BUILD_REGION_DIM_SQL),
    ("build_date_dim", dimensions.BUILD_DATE_DIM_SQL),
    ("build_deal_dim", dimensions.BUILD_DEAL_DIM_SQL),
    ("build_property_dim", dimensions.BUILD_PROPERTY_DIM_SQL),
    ("build_lookups", dimensions.BUILD_LOOKUPS_SQL),
    ("place_name_variants", quality.PLACE_NAME_VARIANTS_SQL),
    ("check_lookup_keys", checks.CHECK_LOOKUP_KEYS_SQL),
    ("check_column_limits", checks.CHECK_COLUMN_LIMITS_SQL),
    ("standardize_listings", facts.STANDARDIZE_LISTINGS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_sql(spark, request, scale, name, sql):
    base = request.getfixturevalue(scale)
    assert_same_rows(getattr(jobs, name)(spark, base).collect(), duckdb_rows(base, sql))


def test_documents_with_bare_nan_count_in_the_drift_report(spark):
    # Invented documents: a bare NaN is what the listing API sends for an unknown size.
    rows = [(1, "house", '{"ad_id": 1, "size": NaN, "extra": 2}'), (2, "house", '{"extra": "x"}'), (3, "house", "[1]")]
    found = quality.schema_drift_report(spark.createDataFrame(rows, "doc_id long, kind string, doc string")).collect()
    assert [tuple(r) for r in found] == [("house", "extra", 2, 1)]


def test_only_text_counts_as_a_bad_number(spark):
    # Invented documents with values of every JSON type in number fields.
    docs = ['{"price": NaN, "size": "NaN", "length": true, "width": [1]}', '{"price": "true", "size": {"a": "x"}, "length": " 1.5 "}',
            '{"price": null, "size": 1e3, "width": "[1]", "length": ""}']
    raw = spark.createDataFrame([(i, "sell", "house", d) for i, d in enumerate(docs)], "doc_id long, deal string, kind string, doc string")
    found = quality.unparseable_numbers(raw).select("doc_id", "field", "value").collect()
    assert sorted(map(tuple, found)) == [(0, "size", "NaN"), (1, "price", "true"), (2, "length", ""), (2, "width", "[1]")]
