"""Totals of the market fact for dashboards, by any combination of its attributes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ("year", "area", "property_type", "type_name")
MEASURES = ("avg_price", "avg_size", "avg_price_per_m2")


def dashboard_cube(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Ads and weighted means for each combination of values of each subset of ``ATTRIBUTES``.

    ``totalled`` names the attributes that a row sums over; an attribute that is NULL and not named there is unknown.
    """
    types = dims["property_type_dim"].groupBy("property_type_key", "property_subtype_key").agg(
        F.min("property_type").alias("property_type"))
    rows = (fact.join(dims["date_dim"].select("date_key", "year"), "date_key", "left")
            .join(dims["region_dim"].select("region_key", "area"), "region_key", "left")
            .join(types, ["property_type_key", "property_subtype_key"], "left")
            .join(dims["type_dim"].select("type_key", "type_name"), "type_key", "left"))
    ads, sums = F.coalesce("number_of_ad", F.lit(0)), []
    for m in MEASURES:
        known = F.col(m).isNotNull() & ~F.isnan(m)
        sums += [F.sum(F.when(known, F.col(m) * ads)).alias(f"{m}_sum"), F.sum(F.when(known, ads)).alias(f"{m}_ads")]
    # The fact is read once; all sixteen subsets are made from its finest totals.
    finest = rows.groupBy(*ATTRIBUTES).agg(F.sum(ads).alias("number_of_ad"), *sums)
    totalled = F.concat_ws(",", *[F.when(F.grouping(a) == 1, a) for a in ATTRIBUTES])
    means = [(F.sum(f"{m}_sum") / F.nullif(F.sum(f"{m}_ads"), F.lit(0))).alias(m) for m in MEASURES]
    return finest.cube(*ATTRIBUTES).agg(totalled.alias("totalled"), F.sum("number_of_ad").alias("number_of_ad"), *means).select(
        "totalled", *ATTRIBUTES, "number_of_ad", *MEASURES)


def _sql() -> str:
    means = ", ".join(f"sum({m} * n) FILTER (WHERE NOT isnan({m})) / nullif(sum(n) FILTER (WHERE NOT isnan({m})), 0)" for m in MEASURES)
    parts = []
    for subset in range(16):
        kept = [a for i, a in enumerate(ATTRIBUTES) if subset >> i & 1]
        named = ",".join(a for a in ATTRIBUTES if a not in kept)
        columns = ", ".join(a if a in kept else "NULL" for a in ATTRIBUTES)
        parts.append(f"SELECT '{named}', {columns}, CAST(sum(n) AS BIGINT), {means} FROM w "
                     + (f"GROUP BY {', '.join(kept)}" if kept else "HAVING count(*) > 0"))
    return """
WITH t AS (SELECT property_type_key, property_subtype_key, min(property_type) AS property_type FROM property_type_dim GROUP BY ALL),
w AS (SELECT f.*, coalesce(number_of_ad, 0) AS n, year, area, property_type, type_name FROM market_fact f
      LEFT JOIN date_dim USING (date_key) LEFT JOIN region_dim USING (region_key)
      LEFT JOIN t USING (property_type_key, property_subtype_key) LEFT JOIN type_dim USING (type_key))
""" + " UNION ALL ".join(parts)


# Reference SQL (DuckDB dialect).
DASHBOARD_CUBE_SQL = _sql()
