"""Integrity checks a database would enforce with keys and column types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.operators.dimensions import DIMENSION_KEYS
from estatelake.operators.facts import FACT_KEYS

# Warehouse column limits: text columns hold 255 characters, place and category
# names 50 (dimension columns), ids must fit a signed 32-bit integer.
VARCHAR_LIMIT = 255
NVARCHAR_LIMIT = 50
UNLIMITED_TEXT = ("subject", "body")
DIMENSION_TEXT = ("region_name", "area_name", "ward_name", "category_name")
INT32_COLUMNS = ("ad_id", "list_id", "account_id")
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1
# What it's called when a fact key has no row in a dimension.
MISSING = {"missing_date": "date_dim", "missing_deal": "type_dim", "missing_place": "region_dim",
           "missing_property": "property_type_dim"}


def key_problems(table: DataFrame, table_name: str, key_cols: Sequence[str], key_kind: str = "code") -> DataFrame:
    """Key values held by more than one row, and rows whose key is NULL."""
    any_null = None
    for c in key_cols:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    value = F.concat_ws(" | ", *[F.col(c).cast("string") for c in key_cols])
    keyed = table.select(F.when(~any_null, value).alias("key_value"))
    counts = keyed.groupBy("key_value").agg(F.count(F.lit(1)).alias("rows"))
    out = counts.where(F.col("key_value").isNull() | (F.col("rows") > 1)).select(
        F.lit(table_name).alias("table_name"), F.lit(key_kind).alias("key_kind"), "key_value",
        F.when(F.col("key_value").isNull(), "null").otherwise("duplicate").alias("problem"), "rows")
    return out


def lookup_key_problems(lookups: Mapping[str, DataFrame], region_dim: DataFrame) -> DataFrame:
    """Null or repeated keys in the four code lookups and in the place dimension."""
    parts = [key_problems(df, f"{code}_info", [code]) for code, df in lookups.items()]
    parts.append(key_problems(region_dim, "region_dim", ["region_key"]))
    parts.append(key_problems(region_dim, "region_dim", ["region", "area", "ward"], "triple"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_places(clean: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Listing places missing from the dimension, and dimension places no listing uses."""
    places = clean.groupBy(F.col("region_name").alias("region"), F.col("area_name").alias("area"),
                           F.col("ward_name").alias("ward")).agg(F.count(F.lit(1)).alias("listings"))
    dim = region_dim.select("region_key", "region", "area", "ward")
    on = ["region", "area", "ward"]
    listing_side = places.join(dim.select(*on), on, "left_anti").select(
        *on, F.lit("listing").alias("side"), "listings", F.lit(None).cast("int").alias("region_key"))
    dim_side = dim.join(places.select(*on), on, "left_anti").select(
        *on, F.lit("dimension").alias("side"), F.lit(0).cast("long").alias("listings"),
        F.col("region_key").cast("int"))
    return listing_side.unionByName(dim_side)


def column_limit_violations(clean: DataFrame) -> DataFrame:
    """Per column and limit broken by at least one row: violations and longest value."""
    text_cols = [f.name for f in clean.schema.fields if f.dataType.typeName() == "string" and f.name not in UNLIMITED_TEXT]
    checks = []
    for c in text_cols:
        checks.append((c, "varchar_255", F.length(c) > VARCHAR_LIMIT, F.length(c)))
        if c in DIMENSION_TEXT:
            checks.append((c, "nvarchar_50", F.length(c) > NVARCHAR_LIMIT, F.length(c)))
    for c in INT32_COLUMNS:
        if c in clean.columns:
            checks.append((c, "int32", (F.col(c) < INT32_MIN) | (F.col(c) > INT32_MAX), None))
    aggs = []
    for i, (c, limit, bad, length) in enumerate(checks):
        aggs.append(F.count_if(bad).alias(f"v{i}"))
        aggs.append((F.max(length) if length is not None else F.lit(None).cast("int")).alias(f"m{i}"))
    totals = clean.agg(*aggs)
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(limit).alias("limit_name"), F.col(f"v{i}").alias("violations"),
                 F.col(f"m{i}").cast("int").alias("max_length"))
        for i, (c, limit, _, _) in enumerate(checks)])).alias("s")).select("s.*")
    return stacked.where(F.col("violations") > 0)


def with_problems(keys: DataFrame, dims: Mapping[str, DataFrame], repeated: Column | None = None) -> DataFrame:
    """Rows with fact keys, and ``problems``: all that is wrong with each one's key, an empty array if nothing is.

    ``dims`` holds the four dimensions by name.  All of them are looked up in one pass.
    """
    for dim, columns in DIMENSION_KEYS.items():
        known = dims[dim].select(*[F.col(c).alias(f"_{c}") for c in columns]).distinct().withColumn(f"_{dim}", F.lit(True))
        keys = keys.join(known, reduce(and_, [F.col(c) == F.col(f"_{c}") for c in columns]), "left").drop(
            *[f"_{c}" for c in columns])
    null = reduce(or_, [F.col(k).isNull() for k in FACT_KEYS])
    found = [F.when(null, "null_key")]
    if repeated is not None:
        found.append(F.when(~null & repeated, "repeated_key"))
    for problem, dim in MISSING.items():
        whole = reduce(and_, [F.col(c).isNotNull() for c in DIMENSION_KEYS[dim]])
        found.append(F.when(whole & F.col(f"_{dim}").isNull(), problem))
    return keys.withColumn("problems", F.array_compact(F.array(*found))).drop(*[f"_{dim}" for dim in DIMENSION_KEYS])


def fact_integrity(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """A row for each problem of each distinct fact key: ``problem``, the key and how many fact ``rows`` have it.

    A key may be incomplete, repeat, or lack its row in a dimension.  The report is empty exactly when all keys are
    complete, unique and known to every dimension.
    """
    counts = fact.groupBy(*FACT_KEYS).agg(F.count(F.lit(1)).alias("rows"))
    return with_problems(counts, dims, F.col("rows") > 1).select(F.explode("problems").alias("problem"), *FACT_KEYS, "rows")


# ---- reference SQL (DuckDB dialect) ---------------------------------------

_KEYED_FACT = """
WITH f AS (SELECT property_type_key AS p, property_subtype_key AS s, type_key AS t, region_key AS r, date_key AS d,
                  count(*) AS n FROM market_fact GROUP BY ALL)"""

FACT_INTEGRITY_SQL = _KEYED_FACT + """
SELECT 'null_key' AS problem, p, s, t, r, d, n FROM f WHERE p IS NULL OR s IS NULL OR t IS NULL OR r IS NULL OR d IS NULL
UNION ALL SELECT 'repeated_key', * FROM f WHERE n > 1 AND p + s + t + r + d IS NOT NULL
UNION ALL SELECT 'missing_date', * FROM f WHERE d IS NOT NULL AND d NOT IN (SELECT date_key FROM date_dim)
UNION ALL SELECT 'missing_deal', * FROM f WHERE t IS NOT NULL AND t NOT IN (SELECT type_key FROM type_dim)
UNION ALL SELECT 'missing_place', * FROM f WHERE r IS NOT NULL AND r NOT IN (SELECT region_key FROM region_dim)
UNION ALL SELECT 'missing_property', * FROM f WHERE p IS NOT NULL AND s IS NOT NULL
  AND (p, s) NOT IN (SELECT (property_type_key, property_subtype_key) FROM property_type_dim)
"""

ORPHAN_PLACES_SQL = """
WITH p AS (SELECT region_name AS region, area_name AS area, ward_name AS ward, count(*) AS listings
           FROM clean_listings GROUP BY ALL)
SELECT region, area, ward, 'listing' AS side, listings, CAST(NULL AS INTEGER) AS region_key FROM p
WHERE NOT EXISTS (SELECT 1 FROM region_dim d WHERE d.region = p.region AND d.area = p.area AND d.ward = p.ward)
UNION ALL
SELECT region, area, ward, 'dimension', 0, region_key FROM region_dim d
WHERE NOT EXISTS (SELECT 1 FROM p WHERE d.region = p.region AND d.area = p.area AND d.ward = p.ward)
"""


def _lookup_keys_sql() -> str:
    parts = []
    for table, cols, kind in (("ward_info", ["ward"], "code"), ("area_info", ["area"], "code"),
                              ("region_info", ["region"], "code"), ("category_info", ["category"], "code"),
                              ("region_dim", ["region_key"], "code"), ("region_dim", ["region", "area", "ward"], "triple")):
        key = " || ' | ' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
        nulls = " OR ".join(f"{c} IS NULL" for c in cols)
        parts.append(f"SELECT '{table}', '{kind}', {key}, 'duplicate', count(*) FROM {table} WHERE NOT ({nulls}) "
                     f"GROUP BY {key} HAVING count(*) > 1")
        parts.append(f"SELECT '{table}', '{kind}', NULL, 'null', count(*) FROM {table} WHERE {nulls} HAVING count(*) > 0")
    return " UNION ALL ".join(parts)


CHECK_LOOKUP_KEYS_SQL = _lookup_keys_sql()


def _column_limits_sql() -> str:
    from estatelake.sources.tables import TABLE_SCHEMAS
    cols = [c.strip().split(" ") for c in TABLE_SCHEMAS["clean_listings"].split(",")]
    parts = []
    for name, typ in cols:
        if typ == "string" and name not in UNLIMITED_TEXT:
            parts.append(f"SELECT '{name}', 'varchar_255', count(*) FILTER (WHERE length({name}) > 255), "
                         f"CAST(max(length({name})) AS INTEGER) FROM clean_listings")
            if name in DIMENSION_TEXT:
                parts.append(f"SELECT '{name}', 'nvarchar_50', count(*) FILTER (WHERE length({name}) > 50), "
                             f"CAST(max(length({name})) AS INTEGER) FROM clean_listings")
    for name in INT32_COLUMNS:
        parts.append(f"SELECT '{name}', 'int32', count(*) FILTER (WHERE {name} < -2147483648 OR {name} > 2147483647), "
                     f"CAST(NULL AS INTEGER) FROM clean_listings")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") t(column_name, limit_name, violations, max_length) WHERE violations > 0"


CHECK_COLUMN_LIMITS_SQL = _column_limits_sql()
