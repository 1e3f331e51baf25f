"""High-water marks of the raw and clean stores, and the load gates built on them.

Watermarks are small per-feed DataFrames (at most eight rows), never scalars on
the Spark driver, so they join straight into the jobs that use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.temporal import day_of_text, parse_stored_date, wall_clock_text
from estatelake.operators.common import feed_broadcast, feeds_frame
from estatelake.sources.documents import listing_times
from estatelake.specs import FEEDS, FLOOR_DAY, FLOOR_TEXT


def raw_watermarks(raw: DataFrame, offset_hours: float = 7) -> DataFrame:
    """Per feed with documents: greatest numeric list_time or orig_list_time.

    Columns: deal, kind, watermark_ms (NULL when no document has a number),
    watermark_local (UTC+offset text, truncated to the second).
    """
    times = listing_times(raw.select("deal", "kind", "doc"))
    per_feed = times.groupBy("deal", "kind").agg(
        F.max(F.greatest("list_time", "orig_list_time")).alias("watermark_ms"))
    return per_feed.select("deal", "kind", "watermark_ms",
                           wall_clock_text(F.col("watermark_ms"), offset_hours).alias("watermark_local"))


def global_raw_watermark(raw: DataFrame) -> DataFrame:
    """One row: the greatest numeric time over all feeds, and how many feeds have documents."""
    times = listing_times(raw.select("deal", "kind", "doc"))
    return times.agg(
        F.max(F.greatest("list_time", "orig_list_time")).alias("watermark_ms"),
        F.count_distinct("deal", "kind").cast("int").alias("feeds"),
    )


def ingest_watermarks(raw: DataFrame) -> DataFrame:
    """Per feed of the eight: raw watermark in ms, 0 when the feed has no numeric time."""
    spark = raw.sparkSession
    wm = raw_watermarks(raw).select("deal", "kind", "watermark_ms")
    return feeds_frame(spark).join(wm, ["deal", "kind"], "left").select(
        "deal", "kind", F.coalesce("watermark_ms", F.lit(0)).cast("long").alias("watermark_ms"))


def clean_watermarks(clean: DataFrame) -> DataFrame:
    """Per feed of the eight: newest readable clean date, floored at 1900-01-01.

    Columns: deal, kind, watermark ('yyyy-MM-dd HH:mm:ss'), newest_day (date), rows.
    """
    spark = clean.sparkSession
    per_feed = clean.select("deal", "kind", parse_stored_date(F.col("date")).alias("t")).groupBy("deal", "kind").agg(
        F.max("t").alias("t"), F.count(F.lit(1)).alias("rows"))
    joined = feeds_frame(spark).join(per_feed, ["deal", "kind"], "left")
    text = F.coalesce(F.date_format("t", "yyyy-MM-dd HH:mm:ss"), F.lit(FLOOR_TEXT))
    return joined.select(
        "deal", "kind",
        text.alias("watermark"),
        F.substring(text, 1, 10).cast("date").alias("newest_day"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


def feed_newest_days(clean: DataFrame) -> DataFrame:
    """Per feed of the eight: greatest day in the first ten characters of date, else 1900-01-01."""
    spark = clean.sparkSession
    per_feed = clean.select("deal", "kind", day_of_text(F.col("date")).alias("d")).groupBy("deal", "kind").agg(
        F.max("d").alias("d"))
    return feeds_frame(spark).join(per_feed, ["deal", "kind"], "left").select(
        "deal", "kind", F.coalesce("d", F.lit(FLOOR_DAY).cast("date")).alias("newest_day"))


def slowest_feed(clean: DataFrame) -> DataFrame:
    """One row: the day all eight feeds are complete through, the feeds at that day, and the spread."""
    days = feed_newest_days(clean)
    return days.agg(
        F.min("newest_day").alias("complete_through"),
        F.max("newest_day").alias("_newest"),
        F.collect_list(F.struct("newest_day", F.concat_ws("/", "deal", "kind").alias("feed"))).alias("_feeds"),
    ).select(
        "complete_through",
        F.array_sort(F.transform(F.filter("_feeds", lambda f: f["newest_day"] == F.col("complete_through")),
                                 lambda f: f["feed"])).alias("lagging_feeds"),
        F.datediff("_newest", "complete_through").cast("int").alias("spread_days"),
    )


def freshness(raw: DataFrame, clean: DataFrame, offset_hours: float = 7) -> DataFrame:
    """Per feed of the eight: is a clean load due (raw time strictly after the clean watermark)?"""
    spark = raw.sparkSession
    rw = raw_watermarks(raw, offset_hours).select("deal", "kind", F.col("watermark_local").alias("raw_watermark"))
    cw = clean_watermarks(clean).select("deal", "kind", F.col("watermark").alias("clean_watermark"))
    out = feeds_frame(spark).join(rw, ["deal", "kind"], "left").join(cw, ["deal", "kind"], "left")
    return out.select(
        "deal", "kind", "raw_watermark", "clean_watermark",
        F.coalesce(F.col("raw_watermark") > F.col("clean_watermark"), F.lit(False)).alias("has_new_data"),
    )


def feed_ingest_counts(page_ads: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Per feed of the eight: crawled ads, and those strictly newer than the feed's watermark."""
    spark = page_ads.sparkSession
    counts = page_ads.join(feed_broadcast(watermarks), ["deal", "kind"], "left").groupBy("deal", "kind").agg(
        F.count(F.lit(1)).alias("crawled"),
        F.count_if(F.col("list_time") > F.col("watermark_ms")).alias("new_ads"),
    )
    return feeds_frame(spark).join(counts, ["deal", "kind"], "left").select(
        "deal", "kind",
        F.coalesce("crawled", F.lit(0)).cast("long").alias("crawled"),
        F.coalesce("new_ads", F.lit(0)).cast("long").alias("new_ads"),
    )


# ---- reference SQL (DuckDB dialect) ---------------------------------------

FACT_WATERMARK_SQL = """
SELECT coalesce(max(date), DATE '1900-01-01') FROM date_dim WHERE date_key IN (SELECT date_key FROM market_fact)
"""

def _feed_values() -> str:
    return ", ".join(f"('{d}', '{k}')" for d, k in FEEDS)


_RAW_TIMES = """
WITH d AS (SELECT deal, kind,
             greatest(CAST(trunc(TRY_CAST(json_extract_string(doc, '$.list_time') AS DOUBLE)) AS BIGINT),
                      CAST(trunc(TRY_CAST(json_extract_string(doc, '$.orig_list_time') AS DOUBLE)) AS BIGINT)) AS g
           FROM raw_ads)"""

RAW_FEED_WATERMARKS_SQL = _RAW_TIMES + """
SELECT deal, kind, max(g) AS watermark_ms,
       strftime(make_timestamp(max(g) * 1000 + 7 * 3600000000), '%Y-%m-%d %H:%M:%S') AS watermark_local
FROM d GROUP BY ALL
"""

GLOBAL_RAW_WATERMARK_SQL = _RAW_TIMES + """
SELECT max(g) AS watermark_ms, CAST(count(DISTINCT (deal, kind)) AS INTEGER) AS feeds FROM d
"""

CLEAN_FEED_WATERMARKS_SQL = f"""
WITH f(deal, kind) AS (VALUES {_feed_values()}),
c AS (SELECT deal, kind, max(coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'), try_strptime(date, '%Y-%m-%d'))) AS t,
             count(*) AS n FROM clean_listings GROUP BY ALL),
w AS (SELECT f.deal, f.kind, coalesce(strftime(t, '%Y-%m-%d %H:%M:%S'), '1900-01-01 00:00:00') AS watermark, n
      FROM f LEFT JOIN c USING (deal, kind))
SELECT deal, kind, watermark, CAST(substr(watermark, 1, 10) AS DATE) AS newest_day, coalesce(n, 0) AS rows FROM w
"""

SLOWEST_FEED_WATERMARK_SQL = f"""
WITH f(deal, kind) AS (VALUES {_feed_values()}),
c AS (SELECT deal, kind, max(TRY_CAST(substr(date, 1, 10) AS DATE)) AS d FROM clean_listings GROUP BY ALL),
w AS (SELECT f.deal, f.kind, coalesce(d, DATE '1900-01-01') AS d FROM f LEFT JOIN c USING (deal, kind))
SELECT min(d) AS complete_through, list_sort(list(deal || '/' || kind) FILTER (WHERE d = (SELECT min(d) FROM w))),
       CAST(max(d) - min(d) AS INTEGER) AS spread_days
FROM w
"""


def fact_watermark(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """One row: the latest calendar date that has a fact row (through the date dimension), else 1900-01-01."""
    dated = fact.select("date_key").distinct().join(date_dim.select("date_key", "date"), "date_key")
    return dated.agg(F.coalesce(F.max("date"), F.lit(FLOOR_DAY).cast("date")).alias("loaded_through"))


def sort_newest_first(df: DataFrame, time_col: str = "list_time") -> DataFrame:
    """Listings ordered newest first (for output; jobs pick newest rows with aggregates instead)."""
    return df.orderBy(F.desc(time_col))
