"""Parquet table scans by name under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LISTING_TABLES = (
    "raw_ads",
    "ad_pages",
    "clean_listings",
    "ward_info",
    "area_info",
    "region_info",
    "category_info",
    "region_dim",
    "date_dim",
    "property_type_dim",
    "type_dim",
    "market_fact",
)


def _clean_store_ddl() -> str:
    from estatelake.specs import CLEAN_STORE_COLUMNS
    sql = {"long": "bigint", "int": "int", "double": "double", "bool": "boolean", "string": "string"}
    # The stored clean tables keep both listing times as doubles.
    return ", ".join(f"{n} {'double' if n in ('list_time', 'orig_list_time') else sql[t]}" for n, t in CLEAN_STORE_COLUMNS)


# Declared schemas of the listing tables: reading with them skips schema inference.
TABLE_SCHEMAS = {
    "raw_ads": "doc_id bigint, deal string, kind string, stored_at timestamp, doc string",
    "ad_pages": "page_id bigint, request_type string, category int, page_no int, fetched_at timestamp, body string",
    "clean_listings": _clean_store_ddl(),
    "ward_info": "ward int, ward_name string",
    "area_info": "area int, area_name string",
    "region_info": "region int, region_name string",
    "category_info": "category int, category_name string",
    "region_dim": "region_key int, region string, area string, ward string",
    "date_dim": "date_key int, date date, day int, month int, year int, day_of_week string",
    "property_type_dim": "property_type_key int, property_subtype_key int, property_type string, property_subtype string",
    "type_dim": "type_key int, type_name string",
    "market_fact": "row_id bigint, property_type_key int, property_subtype_key int, type_key int, region_key int, "
                   "date_key int, number_of_ad bigint, avg_price double, avg_size double, avg_price_per_m2 double",
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan ``<base>/<name>.parquet``; column pruning and filters push into the scan."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}
