"""The daily market fact and the standardised listing rows it is built from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.codes import deal_type_key, deal_type_name, subtype_code, subtype_label
from estatelake.functions.temporal import date_key, day_of_text, weekday_name
from estatelake.operators.dimensions import property_matches

FACT_KEYS = ("property_type_key", "property_subtype_key", "type_key", "region_key", "date_key")
FACT_COLUMNS = FACT_KEYS + ("number_of_ad", "avg_price", "avg_size", "avg_price_per_m2")


def standardize(clean: DataFrame) -> DataFrame:
    """Calendar parts, deal label, property labels and place names for every clean row."""
    day = day_of_text(F.col("date"))
    return clean.select(
        "deal", "kind", "ad_id", "list_id",
        day.alias("day_date"),
        F.dayofmonth(day).alias("day"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
        weekday_name(day).alias("day_of_week"),
        deal_type_name(F.col("type")).alias("type_name"),
        F.col("category_name").alias("property_type"),
        subtype_label(F.col("kind"), subtype_code(F.col("kind"))).alias("property_subtype"),
        F.col("region_name").alias("region"),
        F.col("area_name").alias("area"),
        F.col("ward_name").alias("ward"),
        "price", "size", "price_million_per_m2",
    )


def fact_inputs(clean: DataFrame, category_info: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Clean rows resolved to the five fact keys, with the three measures.

    Rows of unknown deal type, place or property are dropped, as inner joins do.
    """
    rows = clean.select(
        deal_type_key(F.col("type")).alias("type_key"),
        date_key(day_of_text(F.col("date"))).alias("date_key"),
        F.col("region_name").alias("region"), F.col("area_name").alias("area"), F.col("ward_name").alias("ward"),
        "category_name",
        subtype_label(F.col("kind"), subtype_code(F.col("kind"))).alias("property_subtype"),
        "price", "size", "price_million_per_m2",
    ).where(F.col("type_key").isNotNull() & F.col("date_key").isNotNull())
    # The place dimension is broadcast by the planner when its measured size is small.
    places = region_dim.select("region_key", "region", "area", "ward")
    # The category lookup holds one row per code, so this is at most the 18 subtype rows.
    props = F.broadcast(property_matches(category_info))
    joined = rows.join(places, ["region", "area", "ward"]).join(props, ["category_name", "property_subtype"])
    return joined.select(*FACT_KEYS, "price", "size", "price_million_per_m2")


def aggregate_fact(inputs: DataFrame) -> DataFrame:
    """One row per five-part key: ad count and means rounded half up to 3 decimals."""
    return inputs.groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("number_of_ad"),
        F.round(F.avg("price"), 3).alias("avg_price"),
        F.round(F.avg("size"), 3).alias("avg_size"),
        F.round(F.avg("price_million_per_m2"), 3).alias("avg_price_per_m2"),
    ).select(*[F.col(k).cast("int").alias(k) for k in FACT_KEYS], "number_of_ad", "avg_price", "avg_size", "avg_price_per_m2")


def daily_fact(clean: DataFrame, category_info: DataFrame, region_dim: DataFrame) -> DataFrame:
    """The daily star-schema fact over the given clean rows."""
    return aggregate_fact(fact_inputs(clean, category_info, region_dim))


def _fact_sql() -> str:
    from estatelake.functions.codes import subtype_values_sql
    return f"""
WITH sub(category, kind, subtype, label) AS (VALUES {subtype_values_sql()}),
rows AS (
  SELECT CASE type WHEN 's' THEN 1 WHEN 'u' THEN 2 END AS type_key,
         CAST(strftime(TRY_CAST(substr(date, 1, 10) AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
         region_name, area_name, ward_name, category_name, kind,
         CASE kind WHEN 'apartment' THEN apartment_type WHEN 'house' THEN house_type
                   WHEN 'office' THEN commercial_type WHEN 'land' THEN land_type END AS code,
         price, size, price_million_per_m2
  FROM clean_listings),
labelled AS (SELECT r.*, s.label FROM rows r JOIN sub s ON s.kind = r.kind AND s.subtype = r.code),
props AS (SELECT DISTINCT c.category, c.category_name, s.subtype, s.label
          FROM category_info c JOIN sub s ON s.category = c.category)
SELECT p.category AS property_type_key, p.subtype AS property_subtype_key, l.type_key, d.region_key, l.date_key,
       count(*) AS number_of_ad, round(avg(l.price), 3) AS avg_price, round(avg(l.size), 3) AS avg_size,
       round(avg(l.price_million_per_m2), 3) AS avg_price_per_m2
FROM labelled l
JOIN region_dim d ON d.region = l.region_name AND d.area = l.area_name AND d.ward = l.ward_name
JOIN props p ON p.category_name = l.category_name AND p.label = l.label
WHERE l.type_key IS NOT NULL AND l.date_key IS NOT NULL
GROUP BY ALL
"""


# Reference SQL (DuckDB dialect) for the daily fact over the whole clean store.
DAILY_MARKET_FACT_SQL = _fact_sql()


def _standardize_sql() -> str:
    from estatelake.functions.codes import subtype_values_sql
    return f"""
WITH sub(category, kind, subtype, label) AS (VALUES {subtype_values_sql()}),
c AS (SELECT *, TRY_CAST(substr(date, 1, 10) AS DATE) AS d,
             CASE kind WHEN 'apartment' THEN apartment_type WHEN 'house' THEN house_type
                       WHEN 'office' THEN commercial_type WHEN 'land' THEN land_type END AS code
      FROM clean_listings)
SELECT c.deal, c.kind, c.ad_id, c.list_id, c.d AS day_date, day(c.d), month(c.d), year(c.d), dayname(c.d),
       CASE c.type WHEN 's' THEN 'Mua bán' WHEN 'u' THEN 'Thuê' END AS type_name, c.category_name, s.label,
       c.region_name, c.area_name, c.ward_name, c.price, c.size, c.price_million_per_m2
FROM c LEFT JOIN sub s ON s.kind = c.kind AND s.subtype = c.code
"""


# Reference SQL (DuckDB dialect) for the standardised listing rows.
STANDARDIZE_LISTINGS_SQL = _standardize_sql()
