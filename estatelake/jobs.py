"""Runnable jobs over a folder of listing tables.

Each function takes a SparkSession and the folder holding the tables
(``raw_ads.parquet``, ``clean_listings.parquet``, the lookups, ...) and returns
the job's result as a DataFrame; nothing is collected.  Jobs that also write
(clean loads, warehouse refresh, streams) have runners in ``plans`` and
``streaming`` that take output folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators import (
    accounts, checks, comparables, cube, dimensions, fact_repair, facts, models, properties, quality, reports, wards, watermarks)
from estatelake.plans import backfill, clean_feeds, ingest, warehouse
from estatelake.sources import pages
from estatelake.sources.tables import read_table


def _lookups(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {code: read_table(spark, base, f"{code}_info") for code in ("ward", "area", "region", "category")}


# ---- cleaning -------------------------------------------------------------

def _clean(kind: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return clean_feeds.clean_kind(read_table(spark, base, "raw_ads"), _lookups(spark, base),
                                      read_table(spark, base, "clean_listings"), kind)
    job.__name__ = f"clean_{kind}_feeds"
    job.__doc__ = f"New {kind} ads of both deals, cleaned for the clean store (one row per deal and ad)."
    return job


clean_apartment_feeds = _clean("apartment")
clean_house_feeds = _clean("house")
clean_office_feeds = _clean("office")
clean_land_feeds = _clean("land")


def clean_all_feeds(spark: SparkSession, base: str) -> DataFrame:
    """New clean rows of all eight feeds, in the stacked clean-store layout."""
    return clean_feeds.clean_all_kinds(read_table(spark, base, "raw_ads"), _lookups(spark, base),
                                       read_table(spark, base, "clean_listings"))


def clean_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every raw document cleaning rejects, with the first rule it fails."""
    return clean_feeds.document_rejects(read_table(spark, base, "raw_ads"), _lookups(spark, base))


def clean_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per feed: every raw document is kept, superseded or rejected."""
    return clean_feeds.reconcile(read_table(spark, base, "raw_ads"), _lookups(spark, base))


def backfill_missed_ads(spark: SparkSession, base: str) -> DataFrame:
    """Valid ads that the clean loads passed over because they were stored too late."""
    return backfill.missed_ads(_raw(spark, base), _lookups(spark, base), _clean_store(spark, base)).drop("doc_id")


def recover_missing_wards(spark: SparkSession, base: str) -> DataFrame:
    """Ads without a usable ward code, with the one that their district and ward name stand for."""
    return wards.recovered_wards(_raw(spark, base), read_table(spark, base, "ward_info"))


# ---- warehouse ------------------------------------------------------------

def standardize_listings(spark: SparkSession, base: str) -> DataFrame:
    """Calendar parts, deal label, property labels and place names of every clean row."""
    return facts.standardize(read_table(spark, base, "clean_listings"))


def daily_market_fact(spark: SparkSession, base: str) -> DataFrame:
    """Daily fact over the whole clean store: count and mean price, size, price per m2."""
    return facts.daily_fact(read_table(spark, base, "clean_listings"), read_table(spark, base, "category_info"),
                            read_table(spark, base, "region_dim"))


def build_date_dim(spark: SparkSession, base: str) -> DataFrame:
    """Calendar dimension from the first to the last clean listing day."""
    return dimensions.date_dim(read_table(spark, base, "clean_listings"))


def build_property_dim(spark: SparkSession, base: str) -> DataFrame:
    """Property type and subtype dimension (18 rows)."""
    return dimensions.property_dim(read_table(spark, base, "category_info"))


def build_region_dim(spark: SparkSession, base: str) -> DataFrame:
    """Place dimension extended with unseen clean-store triples, existing keys kept."""
    return dimensions.extend_region_dim(read_table(spark, base, "clean_listings"), read_table(spark, base, "region_dim"))


def build_deal_dim(spark: SparkSession, base: str) -> DataFrame:
    """Deal-type dimension from the type letters in the clean store."""
    return dimensions.deal_dim(read_table(spark, base, "clean_listings"))


def build_lookups(spark: SparkSession, base: str) -> DataFrame:
    """Code-to-name lookups derived from the names raw ads carry."""
    return dimensions.derived_lookups(read_table(spark, base, "raw_ads"))


# ---- watermarks -----------------------------------------------------------

def raw_feed_watermarks(spark: SparkSession, base: str) -> DataFrame:
    """Per raw feed: latest listing or original listing time stored."""
    return watermarks.raw_watermarks(read_table(spark, base, "raw_ads"))


def global_raw_watermark(spark: SparkSession, base: str) -> DataFrame:
    """The single crawl cut-off over all raw feeds."""
    return watermarks.global_raw_watermark(read_table(spark, base, "raw_ads"))


def clean_feed_watermarks(spark: SparkSession, base: str) -> DataFrame:
    """Per clean feed: newest loaded time (floored) and row count."""
    return watermarks.clean_watermarks(read_table(spark, base, "clean_listings"))


def slowest_feed_watermark(spark: SparkSession, base: str) -> DataFrame:
    """The day all clean feeds are complete through, and the feeds holding it back."""
    return watermarks.slowest_feed(read_table(spark, base, "clean_listings"))


def feed_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Per feed: is a clean load due?"""
    return watermarks.freshness(read_table(spark, base, "raw_ads"), read_table(spark, base, "clean_listings"))


# ---- market reports -------------------------------------------------------

def _clean_store(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "clean_listings")


def market_summary(spark: SparkSession, base: str) -> DataFrame:
    """Monthly listings and exact means by district, deal and kind, with city totals."""
    return reports.market_summary(_clean_store(spark, base))


def area_ward_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Listing counts by district and ward with subtotals and totals per feed."""
    return reports.area_ward_rollup(_clean_store(spark, base))


def subtype_price_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Mean price per m2 of each subtype side by side per district and feed."""
    return reports.subtype_price_pivot(_clean_store(spark, base))


def ward_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of price per m2 by ward and feed."""
    return reports.ward_price_quantiles(_clean_store(spark, base))


def area_median_price(spark: SparkSession, base: str) -> DataFrame:
    """Exact median price per m2 by district and feed."""
    return reports.area_median_price(_clean_store(spark, base))


def distinct_accounts_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct posting accounts per district and month."""
    return reports.distinct_accounts_by_area(_clean_store(spark, base))


def top_accounts_per_feed(spark: SparkSession, base: str) -> DataFrame:
    """The ten accounts with most clean listings in each feed."""
    return reports.top_accounts_per_feed(_clean_store(spark, base))


def agency_share_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly share of listings posted by company accounts per feed."""
    return reports.agency_share_by_month(_clean_store(spark, base))


def relisting_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Price change from each listing version of an ad to the next."""
    return reports.relisting_price_changes(_clean_store(spark, base))


def monthly_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Monthly mean price per m2 with month-over-month change."""
    return reports.monthly_price_index(_clean_store(spark, base))


def rolling_7day_ad_counts(spark: SparkSession, base: str) -> DataFrame:
    """Daily listings and trailing seven-day totals per district and feed."""
    return reports.rolling_7day_ad_counts(_clean_store(spark, base))


def price_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Listings far from their ward's median price per m2 (more than 3 MADs)."""
    return reports.price_outliers(_clean_store(spark, base))


def rent_yield_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Gross rental yield per district and kind from median rent and sale prices per m2."""
    return reports.rent_yield_by_area(_clean_store(spark, base))


def geo_grid_density(spark: SparkSession, base: str) -> DataFrame:
    """Listing density and mean price per m2 on a 0.01 degree grid."""
    return reports.geo_grid_density(_clean_store(spark, base))


def weekday_listing_profile(spark: SparkSession, base: str) -> DataFrame:
    """Listings by local weekday and hour per feed."""
    return reports.weekday_listing_profile(_clean_store(spark, base))


def price_per_m2_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Price per m2 distribution in logarithmic buckets per feed."""
    return reports.price_per_m2_histogram(_clean_store(spark, base))


def newest_listings_per_ward(spark: SparkSession, base: str) -> DataFrame:
    """The five newest clean listings in every ward."""
    return reports.newest_listings_per_ward(_clean_store(spark, base))


def account_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per posting account: volume, reach, active period and median price per m2."""
    return reports.account_activity_summary(_clean_store(spark, base))


def comparable_listings(spark: SparkSession, base: str) -> DataFrame:
    """The most similar earlier listings nearby of each listing, with their prices."""
    return comparables.comparable_listings(_clean_store(spark, base))


def audit_sample(spark: SparkSession, base: str) -> DataFrame:
    """Reproducible one-percent sample of clean listings for manual review."""
    return reports.audit_sample(_clean_store(spark, base))


# ---- raw-store quality ----------------------------------------------------

def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_ads")


def column_modes(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent value of each imputed code column per raw feed."""
    return quality.column_modes(_raw(spark, base))


def dedup_latest_ads(spark: SparkSession, base: str) -> DataFrame:
    """The newest raw version of each ad per feed."""
    return quality.dedup_latest_ads(_raw(spark, base))


def exact_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Raw documents stored more than once with identical text in one feed."""
    return quality.exact_duplicate_documents(_raw(spark, base))


def relisted_ads(spark: SparkSession, base: str) -> DataFrame:
    """Ads posted again under a new listing id."""
    return quality.relisted_ads(_raw(spark, base))


def misfiled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Raw documents whose category or type disagrees with their feed."""
    return quality.misfiled_documents(_raw(spark, base))


def schema_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Undeclared top-level fields in raw documents, per kind."""
    return quality.schema_drift_report(_raw(spark, base))


def field_fill_rates(spark: SparkSession, base: str) -> DataFrame:
    """How often each declared field is filled, per feed."""
    return quality.field_fill_rates(_raw(spark, base))


def unparseable_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Number fields holding non-numeric text."""
    return quality.unparseable_numbers(_raw(spark, base))


def late_documents(spark: SparkSession, base: str) -> DataFrame:
    """Raw documents stored more than 48 hours after their listing time."""
    return quality.late_documents(_raw(spark, base))


def daily_crawl_volume(spark: SparkSession, base: str) -> DataFrame:
    """Documents stored per feed and day, new listing versions and late documents."""
    return quality.daily_crawl_volume(_raw(spark, base))


def place_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Codes whose names appear in several spellings in raw ads."""
    return quality.place_name_variants(_raw(spark, base))


def ward_heavy_hitters(spark: SparkSession, base: str) -> DataFrame:
    """Wards holding a large share of each raw feed."""
    return quality.ward_heavy_hitters(_raw(spark, base))


# ---- integrity checks -----------------------------------------------------

def check_lookup_keys(spark: SparkSession, base: str) -> DataFrame:
    """Null or repeated keys in the code lookups and the place dimension."""
    lookups = {code: read_table(spark, base, f"{code}_info") for code in ("ward", "area", "region", "category")}
    return checks.lookup_key_problems(lookups, read_table(spark, base, "region_dim"))


def orphan_places(spark: SparkSession, base: str) -> DataFrame:
    """Places in listings but not in the dimension, and the reverse."""
    return checks.orphan_places(_clean_store(spark, base), read_table(spark, base, "region_dim"))


def check_column_limits(spark: SparkSession, base: str) -> DataFrame:
    """Clean values too long or too large for the warehouse columns."""
    return checks.column_limit_violations(_clean_store(spark, base))


# ---- crawl ingest ---------------------------------------------------------

def explode_ad_pages(spark: SparkSession, base: str) -> DataFrame:
    """Landed response pages as one row per ad with its position."""
    return pages.explode_pages(read_table(spark, base, "ad_pages"))


def ingest_ad_pages(spark: SparkSession, base: str) -> DataFrame:
    """Crawled ads newer than their feed's raw watermark, ready to append to the raw store."""
    return ingest.new_ads(read_table(spark, base, "ad_pages"), _raw(spark, base)).select(*ingest.INGEST_COLUMNS)


def feed_ingest_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per feed: crawled ads and how many are new."""
    return ingest.ingest_counts(read_table(spark, base, "ad_pages"), _raw(spark, base))


# ---- warehouse loads ------------------------------------------------------

def refresh_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows for the days after the last loaded day (none loaded yet), gated on the slowest feed."""
    return warehouse.refresh_fact(_clean_store(spark, base), read_table(spark, base, "category_info"),
                                  read_table(spark, base, "region_dim"))


def nightly_market_load(spark: SparkSession, base: str) -> DataFrame:
    """The daily fact after cleaning new raw ads of all feeds into the store."""
    return warehouse.nightly_fact(_raw(spark, base), _lookups(spark, base), _clean_store(spark, base),
                                  read_table(spark, base, "category_info"), read_table(spark, base, "region_dim"))


def _dimensions(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base, name) for name in dimensions.DIMENSION_KEYS}


def update_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Days, property types, deal types and places that listings need and the stored dimensions lack."""
    return dimensions.member_list(dimensions.new_members(_clean_store(spark, base), read_table(spark, base, "category_info"),
                                                         _dimensions(spark, base)))


def fact_integrity_report(spark: SparkSession, base: str) -> DataFrame:
    """Fact keys that are incomplete, repeat or have no dimension row, with all problems of each."""
    return checks.fact_integrity(read_table(spark, base, "market_fact"), _dimensions(spark, base))


def fact_watermark(spark: SparkSession, base: str) -> DataFrame:
    """The last day loaded into the fact, where the next load starts."""
    return watermarks.fact_watermark(read_table(spark, base, "market_fact"), read_table(spark, base, "date_dim"))


def repair_market_fact(spark: SparkSession, base: str) -> DataFrame:
    """The stored fact with one row for each usable key: double loads undone, parts of one key merged."""
    return fact_repair.repaired_fact(read_table(spark, base, "market_fact"), _dimensions(spark, base))


def dashboard_cube(spark: SparkSession, base: str) -> DataFrame:
    """Totals of the stored fact by every combination of year, district, property type and deal type."""
    return cube.dashboard_cube(read_table(spark, base, "market_fact"), _dimensions(spark, base))


# ---- accounts and text ----------------------------------------------------

def account_posting_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each account's postings grouped into sessions split by 30-minute gaps."""
    return accounts.posting_sessions(_raw(spark, base))


def shared_text_account_groups(spark: SparkSession, base: str) -> DataFrame:
    """Accounts linked by identical descriptions, as connected groups."""
    from estatelake.session import shared_dir
    shared_dir(spark)
    return accounts.shared_text_groups(_clean_store(spark, base))


def near_duplicate_listings(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of listings by different accounts with nearly the same description."""
    return accounts.near_duplicate_pairs(_clean_store(spark, base))


def identify_properties(spark: SparkSession, base: str) -> DataFrame:
    """The property that each ad offers, with its numbers of ads and accounts."""
    return properties.identified_properties(_clean_store(spark, base))


# ---- models ---------------------------------------------------------------

def price_per_m2_model(spark: SparkSession, base: str) -> DataFrame:
    """Price per m2 learned on sale listings before October 2024 and predicted for later ones."""
    return models.price_per_m2_model(_clean_store(spark, base))[1]


def subtype_imputation_model(spark: SparkSession, base: str) -> DataFrame:
    """Subtype codes predicted from text and attributes, with held-out rows for evaluation."""
    return models.subtype_imputation(_raw(spark, base))


def location_clusters(spark: SparkSession, base: str) -> DataFrame:
    """K-means market micro-areas on listing coordinates."""
    return models.location_clusters(_clean_store(spark, base))
