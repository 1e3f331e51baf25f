"""Data-quality profiles of the raw document store.

Every check is a single pass over ``raw_ads`` (parse, then aggregate) except
where a per-key earliest row is needed, which joins back on the unique doc_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions import numbers
from estatelake.functions.codes import category_of_kind
from estatelake.functions.temporal import instant_millis, utc_day
from estatelake.functions.text import canonical_name
from estatelake.operators.common import latest_per_key, most_frequent
from estatelake.operators.dimensions import CODE_NAME_PAIRS_SQL
from estatelake.sources.documents import conform_documents, document_keys, field_text, with_field_text
from estatelake.specs import CODE_NAME_FIELDS, DEAL_LETTER, KINDS, NUMBER_FIELDS, SUBTYPE_COLUMN, all_fields, kind_fields

FEED = ["deal", "kind"]
HOUR_MS = 3_600_000


def _declared_names(kind_col: Column) -> Column:
    """Array of the declared field names of the row's kind."""
    expr = None
    for k in KINDS:
        names = F.array(*[F.lit(n) for n, _ in kind_fields(k)])
        expr = (expr if expr is not None else F).when(kind_col == k, names)
    return expr


def column_modes(raw: DataFrame) -> DataFrame:
    """Per feed and imputed code column: most frequent integer value (ties: smallest), its count, documents."""
    cols = sorted({"furnishing_sell", *SUBTYPE_COLUMN.values()})
    docs = conform_documents(raw.select("deal", "kind", "doc"), [(c, "int") for c in cols], keep=FEED,
                             with_bad_number=False)
    considered = {k: [c for c in (SUBTYPE_COLUMN[k], "furnishing_sell") if k != "land" or c != "furnishing_sell"]
                  for k in KINDS}
    pairs = None
    for k, kcols in considered.items():
        arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in kcols])
        pairs = (pairs if pairs is not None else F).when(F.col("kind") == k, arr)
    exploded = docs.select(*FEED, F.explode(pairs).alias("p")).select(*FEED, "p.column_name", "p.value")
    modes = most_frequent(exploded, FEED + ["column_name"], "value", "mode")
    slots = exploded.groupBy(*FEED, "column_name").agg(F.count(F.lit(1)).alias("documents"))
    out = slots.join(modes, FEED + ["column_name"], "left")
    return out.select(*FEED, "column_name", F.col("mode").cast("int").alias("mode"),
                      F.coalesce("value_count", F.lit(0)).cast("long").alias("mode_count"), "documents")


def dedup_latest_ads(raw: DataFrame) -> DataFrame:
    """One row per (feed, ad_id): the newest version by list_time then list_id, and the version count."""
    docs = conform_documents(raw.select("doc_id", "deal", "kind", "doc"),
                             [("ad_id", "long"), ("list_id", "long"), ("list_time", "long")], with_bad_number=False)
    docs = docs.where(F.col("ad_id").isNotNull() & F.col("list_time").isNotNull())
    versions = docs.groupBy(*FEED, "ad_id").agg(
        (F.count_distinct("list_id") + F.max(F.col("list_id").isNull().cast("int"))).alias("versions"))
    latest = latest_per_key(docs, FEED + ["ad_id"], ["list_time", "list_id", "doc_id"])
    return latest.join(versions, FEED + ["ad_id"]).select(*FEED, "ad_id", "list_id", "list_time", "doc_id",
                                                          F.col("versions").cast("long"))


def exact_duplicate_documents(raw: DataFrame) -> DataFrame:
    """Groups of two or more byte-identical documents in one feed.

    Documents are grouped by a SHA-256 digest and length of the text, so the
    shuffle carries digests rather than document bodies.
    """
    keyed = raw.select(*FEED, "doc_id", "stored_at", F.sha2(F.col("doc"), 256).alias("_h"), F.length("doc").alias("_l"))
    groups = keyed.groupBy(*FEED, "_h", "_l").agg(
        F.min("doc_id").alias("first_doc_id"), F.count(F.lit(1)).alias("copies"),
        F.min("stored_at").alias("first_stored"), F.max("stored_at").alias("last_stored"))
    return groups.where(F.col("copies") >= 2).select(*FEED, "first_doc_id", "copies", "first_stored", "last_stored")


def relisted_ads(raw: DataFrame) -> DataFrame:
    """Ads with two or more listing ids in a feed: first and latest listing times and prices."""
    docs = conform_documents(raw.select("deal", "kind", "doc"),
                             [("ad_id", "long"), ("list_id", "long"), ("list_time", "long"), ("price", "double")],
                             keep=FEED, with_bad_number=False)
    docs = docs.where(F.col("ad_id").isNotNull() & F.col("list_id").isNotNull())
    order_first = F.struct(F.col("list_time").isNull().alias("_nt"), "list_time", "list_id", "price")
    order_last = F.struct("list_time", "list_id", "price")
    out = docs.groupBy(*FEED, "ad_id").agg(
        F.count_distinct("list_id").alias("versions"),
        F.min("list_time").alias("first_list_time"),
        F.max("list_time").alias("last_list_time"),
        F.min(order_first).alias("_first"),
        F.max(order_last).alias("_last"),
    ).where(F.col("versions") >= 2)
    return out.select(*FEED, "ad_id", "versions", "first_list_time", "last_list_time",
                      F.col("_first.price").alias("first_price"), F.col("_last.price").alias("last_price"))


def misfiled_documents(raw: DataFrame) -> DataFrame:
    """Documents whose own category or type letter disagrees with the feed they are stored in."""
    docs = conform_documents(raw.select("doc_id", "deal", "kind", "doc"), [("category", "int"), ("type", "string")],
                             with_bad_number=False)
    letter = F.create_map(*[x for d, c in DEAL_LETTER.items() for x in (F.lit(d), F.lit(c))])[F.col("deal")]
    bad_cat = F.col("category").isNotNull() & ~F.col("category").eqNullSafe(category_of_kind(F.col("kind")))
    bad_type = F.col("type").isNotNull() & ~F.col("type").eqNullSafe(letter)
    problem = F.when(bad_cat & bad_type, "both").when(bad_cat, "category").when(bad_type, "type")
    return docs.select("doc_id", *FEED, "category", "type", problem.alias("problem")).where(F.col("problem").isNotNull())


def schema_drift_report(raw: DataFrame) -> DataFrame:
    """Top-level document fields the kind's schema does not declare: documents holding them, example doc."""
    keys = raw.select("kind", "doc_id", F.explode(document_keys(F.col("doc"))).alias("field"),
                      _declared_names(F.col("kind")).alias("_declared"))
    extra = keys.where(~F.coalesce(F.array_contains("_declared", F.col("field")), F.lit(False)))
    return extra.groupBy("kind", "field").agg(
        F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("example_doc_id"))


def field_fill_rates(raw: DataFrame) -> DataFrame:
    """Per feed and declared field: documents, documents holding a non-NULL value, and the rate."""
    names = [n for n, _ in all_fields()]
    parsed = with_field_text(raw.select("deal", "kind", "doc"), names)
    counts = parsed.groupBy(*FEED).agg(F.count(F.lit(1)).alias("documents"),
                                       *[F.count(field_text(n)).alias(n) for n in names])
    stacked = counts.select(*FEED, "documents", F.explode(F.array(*[
        F.struct(F.lit(n).alias("field"), F.col(n).alias("filled")) for n in names])).alias("f"))
    out = stacked.select(*FEED, "f.field", "documents", F.col("f.filled").cast("long").alias("filled"))
    out = out.where(F.array_contains(_declared_names(F.col("kind")), F.col("field")))
    return out.withColumn("fill_rate", F.col("filled") / F.col("documents"))


def unparseable_numbers(raw: DataFrame) -> DataFrame:
    """Every number field holding text that is not a decimal or scientific number."""
    parsed = with_field_text(raw.select("doc_id", "deal", "kind", "doc"), NUMBER_FIELDS)
    bad = F.array(*[F.when(numbers.is_bad_number(field_text(n), n, F.col("doc")), F.struct(
        F.lit(n).alias("field"), field_text(n).alias("value"))) for n in NUMBER_FIELDS])
    return parsed.select("doc_id", *FEED, F.inline(F.array_compact(bad)))


def late_documents(raw: DataFrame, max_delay_hours: float = 48) -> DataFrame:
    """Documents stored more than ``max_delay_hours`` after their numeric list_time."""
    docs = conform_documents(raw.select("doc_id", "deal", "kind", "stored_at", "doc"), [("list_time", "long")],
                             keep=("doc_id", "deal", "kind", "stored_at"), with_bad_number=False)
    delay = (instant_millis(F.col("stored_at")) - F.col("list_time")) / F.lit(float(HOUR_MS))
    return docs.select("doc_id", *FEED, "list_time", "stored_at", delay.alias("delay_hours")).where(
        F.col("list_time").isNotNull() & (F.col("delay_hours") > max_delay_hours))


def daily_crawl_volume(raw: DataFrame, max_delay_hours: float = 48) -> DataFrame:
    """Per feed and UTC day stored: documents, first-stored listing versions, late documents."""
    docs = conform_documents(raw.select("doc_id", "deal", "kind", "stored_at", "doc"),
                             [("list_id", "long"), ("list_time", "long")],
                             keep=("doc_id", "deal", "kind", "stored_at"), with_bad_number=False)
    firsts = docs.where(F.col("list_id").isNotNull()).groupBy(*FEED, "list_id").agg(
        F.min(F.struct("stored_at", "doc_id")).getField("doc_id").alias("doc_id")).select(
        "doc_id", F.lit(True).alias("_first"))
    flagged = docs.join(firsts, "doc_id", "left")
    late = (instant_millis(F.col("stored_at")) - F.col("list_time")) > F.lit(max_delay_hours * HOUR_MS)
    return flagged.groupBy(*FEED, utc_day(F.col("stored_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("list_id").isNull() | F.coalesce(F.col("_first"), F.lit(False))).alias("new_versions"),
        F.count_if(F.col("list_time").isNotNull() & late).alias("late_documents"),
    )


def place_name_variants(raw: DataFrame) -> DataFrame:
    """Codes whose names appear in two or more exact spellings, with canonical-form counts."""
    fields = [(c, "int") for c, _ in CODE_NAME_FIELDS] + [(n, "string") for _, n in CODE_NAME_FIELDS]
    docs = conform_documents(raw.select("doc"), fields, keep=(), with_bad_number=False)
    pairs = docs.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("code_field"), F.col(c).alias("code"), F.col(n).alias("name"))
        for c, n in CODE_NAME_FIELDS])).alias("p")).select("p.*")
    pairs = pairs.where(F.col("code").isNotNull() & F.col("name").isNotNull())
    names = pairs.groupBy("code_field", "code", "name").agg(F.count(F.lit(1)).alias("n"))
    # Canonical forms are computed once per distinct spelling, not per document.
    names = names.withColumn("canon", canonical_name(F.col("name")))
    out = names.groupBy("code_field", "code").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.count_distinct("canon").alias("canonical_forms"),
        F.sum("n").alias("documents"),
        F.min(F.struct((-F.col("n")).alias("k"), F.col("name").alias("v"))).getField("v").alias("top_name"),
    )
    return out.where(F.col("spellings") >= 2).select("code_field", "code", "spellings", "canonical_forms",
                                                     F.col("documents").cast("long"), "top_name")


def ward_heavy_hitters(raw: DataFrame, k: int = 20) -> DataFrame:
    """Wards holding a large share of each feed's documents, with their counts.

    Ward codes are a bounded domain, so exact counts (partially aggregated
    map-side) are cheap; a ward is reported when its count exceeds 0.75 n / k,
    which lists every ward above n / k and none below n / (2k).
    """
    docs = conform_documents(raw.select("deal", "kind", "doc"), [("ward", "int")], keep=FEED, with_bad_number=False)
    docs = docs.where(F.col("ward").isNotNull())
    counts = docs.groupBy(*FEED, "ward").agg(F.count(F.lit(1)).alias("estimated_documents"))
    totals = counts.groupBy(*FEED).agg(F.sum("estimated_documents").alias("_n"))
    out = counts.join(F.broadcast(totals), FEED)
    return out.where(F.col("estimated_documents") > 0.75 * F.col("_n") / k).select(*FEED, "ward", "estimated_documents")


# ---- reference SQL (DuckDB dialect) ---------------------------------------

def _num(field: str) -> str:
    return f"CAST(trunc(TRY_CAST(json_extract_string(doc, '$.{field}') AS DOUBLE)) AS BIGINT)"


def _declared_values() -> str:
    return ", ".join(f"('{k}', '{n}')" for k in KINDS for n, _ in kind_fields(k))


EXACT_DUPLICATE_DOCUMENTS_SQL = """
SELECT deal, kind, min(doc_id) AS first_doc_id, count(*) AS copies, min(stored_at), max(stored_at)
FROM raw_ads GROUP BY deal, kind, doc HAVING count(*) >= 2
"""

MISFILED_DOCUMENTS_SQL = """
WITH d AS (SELECT doc_id, deal, kind, TRY_CAST(json_extract_string(doc, '$.category') AS INTEGER) AS category,
                  json_extract_string(doc, '$.type') AS type FROM raw_ads),
e AS (SELECT *,
        coalesce(category IS NOT NULL AND category <> CASE kind WHEN 'apartment' THEN 1010 WHEN 'house' THEN 1020
                 WHEN 'office' THEN 1030 WHEN 'land' THEN 1040 END, false) AS bc,
        coalesce(type IS NOT NULL AND type <> CASE deal WHEN 'sell' THEN 's' WHEN 'rent' THEN 'u' END, false) AS bt
      FROM d)
SELECT doc_id, deal, kind, category, type, CASE WHEN bc AND bt THEN 'both' WHEN bc THEN 'category' ELSE 'type' END
FROM e WHERE bc OR bt
"""

LATE_DOCUMENTS_SQL = f"""
WITH d AS (SELECT doc_id, deal, kind, stored_at, {_num('list_time')} AS list_time FROM raw_ads)
SELECT doc_id, deal, kind, list_time, stored_at, (epoch_ms(stored_at) - list_time) / 3600000.0 AS delay_hours
FROM d WHERE list_time IS NOT NULL AND (epoch_ms(stored_at) - list_time) / 3600000.0 > 48
"""

UNPARSEABLE_NUMBERS_SQL = " UNION ALL ".join(
    f"""SELECT doc_id, deal, kind, '{f}' AS field, json_extract_string(doc, '$.{f}') AS value FROM raw_ads
        WHERE json_type(doc, '$.{f}') = 'VARCHAR'
          AND NOT regexp_matches(json_extract_string(doc, '$.{f}'), '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$')"""
    for f in NUMBER_FIELDS)

FIELD_FILL_RATES_SQL = f"""
WITH f(kind, field) AS (VALUES {_declared_values()}),
d AS (SELECT r.deal, r.kind, f.field, json_type(r.doc, '$.' || f.field) AS t FROM raw_ads r JOIN f USING (kind))
SELECT deal, kind, field, count(*) AS documents, count(*) FILTER (WHERE t IS NOT NULL AND t <> 'NULL') AS filled,
       count(*) FILTER (WHERE t IS NOT NULL AND t <> 'NULL') / count(*) AS fill_rate
FROM d GROUP BY ALL
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH f(kind, field) AS (VALUES {_declared_values()}),
k AS (SELECT kind, doc_id, unnest(json_keys(doc)) AS field FROM raw_ads)
SELECT kind, field, count(DISTINCT doc_id) AS documents, min(doc_id) AS example_doc_id
FROM k WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.kind = k.kind AND f.field = k.field) GROUP BY ALL
"""

DEDUP_LATEST_ADS_SQL = f"""
WITH d AS (SELECT doc_id, deal, kind, {_num('ad_id')} AS ad_id, {_num('list_id')} AS list_id,
                  {_num('list_time')} AS list_time FROM raw_ads),
f AS (SELECT * FROM d WHERE ad_id IS NOT NULL AND list_time IS NOT NULL),
v AS (SELECT deal, kind, ad_id, count(DISTINCT list_id) + max(CASE WHEN list_id IS NULL THEN 1 ELSE 0 END) AS versions
      FROM f GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY deal, kind, ad_id
                                   ORDER BY list_time DESC, list_id DESC NULLS LAST, doc_id DESC) AS rn FROM f)
SELECT deal, kind, ad_id, list_id, list_time, doc_id, versions FROM r JOIN v USING (deal, kind, ad_id) WHERE rn = 1
"""

COLUMN_MODES_SQL = """
WITH c(kind, column_name) AS (VALUES ('apartment', 'apartment_type'), ('apartment', 'furnishing_sell'),
       ('house', 'house_type'), ('house', 'furnishing_sell'), ('office', 'commercial_type'),
       ('office', 'furnishing_sell'), ('land', 'land_type')),
d AS (SELECT r.deal, r.kind, c.column_name, TRY_CAST(json_extract_string(r.doc, '$.' || c.column_name) AS INTEGER) AS v
      FROM raw_ads r JOIN c USING (kind)),
cnt AS (SELECT deal, kind, column_name, v, count(*) AS n FROM d WHERE v IS NOT NULL GROUP BY ALL),
best AS (SELECT deal, kind, column_name, arg_min(v, (-n, v)) AS mode, max(n) AS mode_count FROM cnt GROUP BY ALL),
docs AS (SELECT deal, kind, column_name, count(*) AS documents FROM d GROUP BY ALL)
SELECT deal, kind, column_name, mode, coalesce(mode_count, 0), documents FROM docs LEFT JOIN best USING (deal, kind, column_name)
"""

RELISTED_ADS_SQL = f"""
WITH d AS (SELECT deal, kind, {_num('ad_id')} AS ad_id, {_num('list_id')} AS list_id, {_num('list_time')} AS list_time,
                  TRY_CAST(json_extract_string(doc, '$.price') AS DOUBLE) AS price FROM raw_ads),
f AS (SELECT * FROM d WHERE ad_id IS NOT NULL AND list_id IS NOT NULL)
SELECT deal, kind, ad_id, count(DISTINCT list_id) AS versions, min(list_time), max(list_time),
       arg_min_null(price, (list_time IS NULL, list_time, list_id, price)), arg_max_null(price, (list_time, list_id, price))
FROM f GROUP BY ALL HAVING count(DISTINCT list_id) >= 2
"""

DAILY_CRAWL_VOLUME_SQL = f"""
WITH d AS (SELECT doc_id, deal, kind, stored_at, {_num('list_id')} AS list_id, {_num('list_time')} AS list_time FROM raw_ads),
r AS (SELECT *, row_number() OVER (PARTITION BY deal, kind, list_id ORDER BY stored_at, doc_id) AS rn FROM d)
SELECT deal, kind, CAST(timezone('UTC', stored_at) AS DATE) AS day, count(*) AS documents,
       count(*) FILTER (WHERE list_id IS NULL OR rn = 1) AS new_versions,
       count(*) FILTER (WHERE list_time IS NOT NULL AND epoch_ms(stored_at) - list_time > 48 * 3600000) AS late_documents
FROM r GROUP BY ALL
"""

PLACE_NAME_VARIANTS_SQL = f"""
WITH p AS ({CODE_NAME_PAIRS_SQL}),
c AS (SELECT code_field, code, name, count(*) AS n FROM p WHERE code IS NOT NULL AND name IS NOT NULL GROUP BY ALL)
SELECT code_field, code, count(*) AS spellings,
       count(DISTINCT lower(trim(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g')))) AS canonical_forms,
       sum(n) AS documents, arg_min(name, (-n, name)) AS top_name
FROM c GROUP BY ALL HAVING count(*) >= 2
"""
