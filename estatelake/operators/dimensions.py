"""Warehouse dimensions and the code lookups they rest on."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.functions.codes import subtype_rows
from estatelake.functions.temporal import date_key, day_of_text, weekday_name
from estatelake.sources.documents import conform_documents
from estatelake.specs import CODE_NAME_FIELDS, DEAL_TYPES


def date_dim(clean: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last clean listing day, gaps included."""
    bounds = clean.select(day_of_text(F.col("date")).alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        date_key(F.col("date")).alias("date_key"),
        "date",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        weekday_name(F.col("date")).alias("day_of_week"),
    )


def subtype_frame(spark: SparkSession) -> DataFrame:
    """The 18 (category code, kind, subtype code, label) rows."""
    return spark.createDataFrame(subtype_rows(), "category int, kind string, subtype int, label string")


def property_dim(category_info: DataFrame) -> DataFrame:
    """One row per property type and subtype; the type's name comes from the category lookup."""
    names = category_info.groupBy("category").agg(F.min("category_name").alias("property_type"))
    subtypes = subtype_frame(category_info.sparkSession)
    # One name per category code after the aggregate, joined to 18 subtype rows.
    return subtypes.join(F.broadcast(names), "category", "left").select(
        F.col("category").alias("property_type_key"),
        F.col("subtype").alias("property_subtype_key"),
        "property_type",
        F.col("label").alias("property_subtype"),
    )


def property_matches(category_info: DataFrame) -> DataFrame:
    """(category_name, subtype label) -> (property_type_key, property_subtype_key), every listed name."""
    subtypes = subtype_frame(category_info.sparkSession)
    names = category_info.select("category", "category_name").where(F.col("category_name").isNotNull()).distinct()
    return subtypes.join(names, "category").select(
        "category_name",
        F.col("label").alias("property_subtype"),
        F.col("category").alias("property_type_key"),
        F.col("subtype").alias("property_subtype_key"),
    )


def deal_dim(clean: DataFrame) -> DataFrame:
    """One row per deal type letter found in the store: 's' -> (1, 'Mua bán'), 'u' -> (2, 'Thuê')."""
    spark = clean.sparkSession
    codes = spark.createDataFrame([(k, v[0], v[1]) for k, v in DEAL_TYPES.items()], "type string, type_key int, type_name string")
    present = clean.select("type").where(F.col("type").isin(*DEAL_TYPES)).distinct()
    return present.join(F.broadcast(codes), "type").select("type_key", "type_name")


def extend_region_dim(clean: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Existing place rows unchanged, plus one new row per unseen (region, area, ward) triple.

    New keys continue from the greatest existing key in (region, area, ward)
    order.  Only the new triples are numbered; there is at most one per ward.
    """
    triples = clean.select(
        F.col("region_name").alias("region"), F.col("area_name").alias("area"), F.col("ward_name").alias("ward")).distinct()
    known = region_dim.select("region", "area", "ward")
    new = triples.join(known, (triples.region.eqNullSafe(known.region)) & (triples.area.eqNullSafe(known.area))
                       & (triples.ward.eqNullSafe(known.ward)), "left_anti")
    top = region_dim.agg(F.max("region_key")).first()[0] or 0
    numbered = new.withColumn(
        "region_key", (F.lit(top) + F.row_number().over(Window.orderBy("region", "area", "ward"))).cast("int"))
    return region_dim.select("region_key", "region", "area", "ward").unionByName(
        numbered.select("region_key", "region", "area", "ward"))


DIMENSION_KEYS = {"date_dim": ("date_key",), "property_type_dim": ("property_type_key", "property_subtype_key"),
                  "type_dim": ("type_key",), "region_dim": ("region_key",)}


def new_members(clean: DataFrame, category_info: DataFrame, stored: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """For each stored dimension, the rows that the listings need and that it lacks, in its own layout.

    A member is known by its key alone: stored rows count as they are, whatever their labels.
    """
    needed = {"date_dim": date_dim(clean), "property_type_dim": property_dim(category_info), "type_dim": deal_dim(clean),
              "region_dim": extend_region_dim(clean, stored["region_dim"])}
    return {name: needed[name].join(stored[name].select(*keys), [*keys], "left_anti").select(*stored[name].columns)
            for name, keys in DIMENSION_KEYS.items()}


def member_list(members: Mapping[str, DataFrame]) -> DataFrame:
    """Dimension rows of all four kinds as one list: ``dimension, member_key, member_subkey, label``."""
    labels = {"date": F.date_format("date", "yyyy-MM-dd"), "property": F.col("property_subtype"), "deal": F.col("type_name"),
              "place": F.concat_ws(" | ", "region", "area", "ward")}
    parts = []
    for (dimension, label), (name, keys) in zip(labels.items(), DIMENSION_KEYS.items()):
        subkey = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("int")
        parts.append(members[name].select(F.lit(dimension).alias("dimension"), F.col(keys[0]).alias("member_key"),
                                          subkey.alias("member_subkey"), label.alias("label")))
    return reduce(DataFrame.unionByName, parts)


def derived_lookups(raw: DataFrame) -> DataFrame:
    """Code -> most frequent name as the ads carry it, per code field (ties: smallest name).

    Columns: code_field, code, name (NULL when only NULL names occur), documents.
    """
    fields = [(code, "int") for code, _ in CODE_NAME_FIELDS] + [(name, "string") for _, name in CODE_NAME_FIELDS]
    docs = conform_documents(raw.select("doc_id", "doc"), fields, keep=(), with_bad_number=False)
    pairs = docs.select(F.explode(F.array(*[
        F.struct(F.lit(code).alias("code_field"), F.col(code).alias("code"), F.col(name).alias("name"))
        for code, name in CODE_NAME_FIELDS])).alias("p")).select("p.*").where(F.col("code").isNotNull())
    counts = pairs.groupBy("code_field", "code", "name").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("code_field", "code").agg(
        F.sum("n").alias("documents"),
        F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("name").alias("v")))).alias("b"),
    )
    return best.select("code_field", "code", F.col("b.v").alias("name"), F.col("documents").cast("long").alias("documents"))


# ---- reference SQL (DuckDB dialect) ---------------------------------------

BUILD_REGION_DIM_SQL = """
WITH t AS (SELECT DISTINCT region_name AS region, area_name AS area, ward_name AS ward FROM clean_listings),
n AS (SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM region_dim d WHERE d.region IS NOT DISTINCT FROM t.region
                                        AND d.area IS NOT DISTINCT FROM t.area AND d.ward IS NOT DISTINCT FROM t.ward))
SELECT region_key, region, area, ward FROM region_dim
UNION ALL
SELECT CAST((SELECT coalesce(max(region_key), 0) FROM region_dim) + row_number() OVER (ORDER BY region, area, ward) AS INTEGER),
       region, area, ward FROM n
"""

BUILD_DATE_DIM_SQL = """
WITH b AS (SELECT min(TRY_CAST(substr(date, 1, 10) AS DATE)) AS lo, max(TRY_CAST(substr(date, 1, 10) AS DATE)) AS hi
           FROM clean_listings),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b WHERE lo IS NOT NULL)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, CAST(day(date) AS INTEGER),
       CAST(month(date) AS INTEGER), CAST(year(date) AS INTEGER), dayname(date) FROM d
"""

BUILD_DEAL_DIM_SQL = """
SELECT DISTINCT CASE type WHEN 's' THEN 1 ELSE 2 END AS type_key, CASE type WHEN 's' THEN 'Mua bán' ELSE 'Thuê' END AS type_name
FROM clean_listings WHERE type IN ('s', 'u')
"""


def _property_dim_sql() -> str:
    from estatelake.functions.codes import subtype_values_sql
    return f"""
WITH sub(category, kind, subtype, label) AS (VALUES {subtype_values_sql()}),
n AS (SELECT category, min(category_name) AS name FROM category_info GROUP BY category)
SELECT s.category, s.subtype, n.name, s.label FROM sub s LEFT JOIN n USING (category)
"""


BUILD_PROPERTY_DIM_SQL = _property_dim_sql()

CODE_NAME_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS code_field, TRY_CAST(json_extract_string(doc, '$.{c}') AS INTEGER) AS code, "
    f"json_extract_string(doc, '$.{n}') AS name FROM raw_ads"
    for c, n in CODE_NAME_FIELDS)

BUILD_LOOKUPS_SQL = f"""
WITH p AS ({CODE_NAME_PAIRS_SQL}),
c AS (SELECT code_field, code, name, count(*) AS n FROM p WHERE code IS NOT NULL GROUP BY ALL)
SELECT code_field, code, arg_min(name, (-n, name)) FILTER (WHERE name IS NOT NULL) AS name, sum(n) AS documents
FROM c GROUP BY ALL
"""

UPDATE_DIMENSIONS_SQL = f"""
WITH days(k, d, a, b, c, w) AS ({BUILD_DATE_DIM_SQL}), props(k, s, t, label) AS ({BUILD_PROPERTY_DIM_SQL}),
deals(k, label) AS ({BUILD_DEAL_DIM_SQL}), places(k, r, a, w) AS ({BUILD_REGION_DIM_SQL})
SELECT 'date' AS dimension, k AS member_key, NULL AS member_subkey, strftime(d, '%Y-%m-%d') AS label FROM days
WHERE k NOT IN (SELECT date_key FROM date_dim)
UNION ALL SELECT 'property', k, s, label FROM props
WHERE (k, s) NOT IN (SELECT (property_type_key, property_subtype_key) FROM property_type_dim)
UNION ALL SELECT 'deal', k, NULL, label FROM deals WHERE k NOT IN (SELECT type_key FROM type_dim)
UNION ALL SELECT 'place', k, NULL, concat_ws(' | ', r, a, w) FROM places WHERE k NOT IN (SELECT region_key FROM region_dim)
"""
