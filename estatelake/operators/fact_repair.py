"""Makes the declared keys of a stored market fact hold again."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.operators.checks import with_problems
from estatelake.operators.facts import FACT_COLUMNS, FACT_KEYS

MEASURES = ("avg_price", "avg_size", "avg_price_per_m2")


def unusable_rows(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """The fact rows whose key is incomplete or unknown to a dimension, with their ``problems``."""
    return with_problems(fact, dims).where(F.size("problems") > 0)


def repaired_fact(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each usable fact key.

    Rows alike in key and measures are one load run twice and count once.  Others with one key are parts of a whole:
    their ads are added up, and each mean is weighted by them, over the parts that have that mean.
    """
    usable = with_problems(fact.select(*FACT_COLUMNS), dims).where(F.size("problems") == 0)
    parts = usable.select(*FACT_COLUMNS).distinct()
    ads = F.coalesce("number_of_ad", F.lit(0))
    means = []
    for measure in MEASURES:
        known = F.col(measure).isNotNull() & ~F.isnan(measure)
        weight = F.sum(F.when(known, ads))
        mean = F.sum(F.when(known, F.col(measure) * ads)) / F.nullif(weight, F.lit(0))
        means.append(F.when(F.count(F.lit(1)) == 1, F.max(measure)).otherwise(mean).alias(measure))
    total = F.when(F.count(F.lit(1)) == 1, F.max("number_of_ad")).otherwise(F.sum(ads)).alias("number_of_ad")
    return parts.groupBy(*FACT_KEYS).agg(total, *means)


REPAIRED_FACT_SQL = """
WITH usable AS (
  SELECT DISTINCT f.* EXCLUDE (row_id) FROM market_fact f
  WHERE date_key IN (SELECT date_key FROM date_dim) AND type_key IN (SELECT type_key FROM type_dim)
    AND region_key IN (SELECT region_key FROM region_dim)
    AND (property_type_key, property_subtype_key) IN (SELECT (property_type_key, property_subtype_key) FROM property_type_dim)),
w AS (SELECT *, coalesce(number_of_ad, 0) AS n FROM usable)
SELECT property_type_key, property_subtype_key, type_key, region_key, date_key,
       CASE count(*) WHEN 1 THEN any_value(number_of_ad) ELSE CAST(sum(n) AS BIGINT) END,
       CASE count(*) WHEN 1 THEN any_value(avg_price) ELSE
         sum(avg_price * n) FILTER (WHERE NOT isnan(avg_price)) / nullif(sum(n) FILTER (WHERE NOT isnan(avg_price)), 0) END,
       CASE count(*) WHEN 1 THEN any_value(avg_size) ELSE
         sum(avg_size * n) FILTER (WHERE NOT isnan(avg_size)) / nullif(sum(n) FILTER (WHERE NOT isnan(avg_size)), 0) END,
       CASE count(*) WHEN 1 THEN any_value(avg_price_per_m2) ELSE
         sum(avg_price_per_m2 * n) FILTER (WHERE NOT isnan(avg_price_per_m2))
         / nullif(sum(n) FILTER (WHERE NOT isnan(avg_price_per_m2)), 0) END
FROM w GROUP BY ALL
"""
