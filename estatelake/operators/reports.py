"""Market reports over the clean store.

Each report is one DataFrame plan over ``clean_listings``; groupings use
partial (map-side) aggregation, medians use the two-pass exact median, and
per-group top-k uses a row-number limit that Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.codes import deal_of_type, subtype_code
from estatelake.functions.temporal import day_of_text, instant_millis, wall_clock
from estatelake.operators.ordered import exact_median, previous_in_order, row_hash

FEED = ["deal", "kind"]


def _month(df_date="date"):
    return F.substring(F.col(df_date), 1, 7)


def market_summary(clean: DataFrame) -> DataFrame:
    """Monthly listings and exact means by district, deal and kind, plus city totals (area_name NULL)."""
    rows = clean.select(_month().alias("month"), deal_of_type(F.col("type")).alias("deal"), "kind", "area_name",
                        "price", "size", "price_million_per_m2").where(F.col("deal").isNotNull())
    keys = ["month", "deal", "kind"]
    out = rows.groupingSets([keys + ["area_name"], keys], *keys, "area_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("avg_price"),
        F.avg("size").alias("avg_size"),
        F.avg("price_million_per_m2").alias("avg_price_per_m2"),
    )
    return out.select("month", "deal", "kind", "area_name", "listings", "avg_price", "avg_size", "avg_price_per_m2")


MARKET_SUMMARY_SQL = """
WITH r AS (SELECT substr(date, 1, 7) AS month, CASE type WHEN 's' THEN 'sell' WHEN 'u' THEN 'rent' END AS deal,
                  kind, area_name, price, size, price_million_per_m2
           FROM clean_listings WHERE type IN ('s', 'u'))
SELECT month, deal, kind, area_name, count(*) AS listings, avg(price), avg(size), avg(price_million_per_m2)
FROM r GROUP BY GROUPING SETS ((month, deal, kind, area_name), (month, deal, kind))
"""


def area_ward_rollup(clean: DataFrame) -> DataFrame:
    """Per feed: counts by district and ward (level 2), district (1) and total (0)."""
    out = clean.groupingSets(
        [FEED + ["area_name", "ward_name"], FEED + ["area_name"], FEED], *FEED, "area_name", "ward_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("ad_id").alias("distinct_ads"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0)
    return out.select(*FEED, "area_name", "ward_name", level.cast("int").alias("level"), "listings", "distinct_ads")


AREA_WARD_ROLLUP_SQL = """
SELECT deal, kind, area_name, ward_name,
       CAST(CASE grouping(area_name, ward_name) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       count(*) AS listings, count(DISTINCT ad_id) AS distinct_ads
FROM clean_listings
GROUP BY GROUPING SETS ((deal, kind, area_name, ward_name), (deal, kind, area_name), (deal, kind))
"""


def subtype_price_pivot(clean: DataFrame) -> DataFrame:
    """Per district and feed: mean price per m2 of subtype codes 1-6 side by side."""
    rows = clean.where(F.col("price_million_per_m2") > 0).select(
        *FEED, "area_name", subtype_code(F.col("kind")).alias("code"), "price_million_per_m2")
    return rows.groupBy(*FEED, "area_name").agg(
        F.count(F.lit(1)).alias("listings"),
        *[F.avg(F.when(F.col("code") == i, F.col("price_million_per_m2"))).alias(f"subtype_{i}") for i in range(1, 7)],
    )


SUBTYPE_PRICE_PIVOT_SQL = """
WITH r AS (SELECT deal, kind, area_name, price_million_per_m2 AS v,
                  CASE kind WHEN 'apartment' THEN apartment_type WHEN 'house' THEN house_type
                            WHEN 'office' THEN commercial_type WHEN 'land' THEN land_type END AS code
           FROM clean_listings WHERE price_million_per_m2 > 0)
SELECT deal, kind, area_name, count(*) AS listings,
       avg(v) FILTER (WHERE code = 1), avg(v) FILTER (WHERE code = 2), avg(v) FILTER (WHERE code = 3),
       avg(v) FILTER (WHERE code = 4), avg(v) FILTER (WHERE code = 5), avg(v) FILTER (WHERE code = 6)
FROM r GROUP BY ALL
"""


def ward_price_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p90 of price per m2 by ward and feed (rank error at most 1/accuracy)."""
    rows = clean.where(F.col("price_million_per_m2") > 0)
    out = rows.groupBy(*FEED, "area_name", "ward_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("price_million_per_m2", [0.5, 0.9], accuracy).alias("_q"))
    return out.select(*FEED, "area_name", "ward_name", "listings",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def area_median_price(clean: DataFrame) -> DataFrame:
    """Exact median price per m2 by district and feed."""
    rows = clean.where(F.col("price_million_per_m2") > 0)
    return exact_median(rows, [*FEED, "area_name"], "price_million_per_m2", "median_price_per_m2", "listings")


AREA_MEDIAN_PRICE_SQL = """
SELECT deal, kind, area_name, count(*) AS listings, median(price_million_per_m2) AS median_price_per_m2
FROM clean_listings WHERE price_million_per_m2 > 0 GROUP BY ALL
"""


def distinct_accounts_by_area(clean: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per district and month: listings, and distinct accounts estimated with an HLL sketch."""
    rows = clean.select(_month().alias("month"), "area_name", "account_id")
    return rows.groupBy("month", "area_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("account_id"), lg_k)).alias("accounts"),
    )


def top_accounts_per_feed(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with most rows per feed (ties: smaller account_id), with their share."""
    counts = clean.groupBy(*FEED, "account_id").agg(F.count(F.lit(1)).alias("listings"))
    totals = clean.groupBy(*FEED).agg(F.count(F.lit(1)).alias("_total"))
    w = Window.partitionBy(*FEED).orderBy(F.desc("listings"), F.asc("account_id"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(F.broadcast(totals), FEED).select(
        *FEED, F.col("rank").cast("int").alias("rank"), "account_id", "listings",
        (F.col("listings") / F.col("_total")).alias("share"))


TOP_ACCOUNTS_PER_FEED_SQL = """
WITH c AS (SELECT deal, kind, account_id, count(*) AS listings FROM clean_listings GROUP BY ALL),
t AS (SELECT deal, kind, count(*) AS total FROM clean_listings GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY deal, kind ORDER BY listings DESC, account_id) AS rank FROM c)
SELECT r.deal, r.kind, CAST(rank AS INTEGER), account_id, listings, listings / total AS share
FROM r JOIN t USING (deal, kind) WHERE rank <= 10
"""


def agency_share_by_month(clean: DataFrame) -> DataFrame:
    """Per month and feed: listings and the share posted by company accounts."""
    out = clean.groupBy(_month().alias("month"), *FEED).agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col("company_ad")).alias("company_listings"))
    return out.withColumn("company_share", F.col("company_listings") / F.col("listings"))


AGENCY_SHARE_BY_MONTH_SQL = """
SELECT substr(date, 1, 7) AS month, deal, kind, count(*) AS listings, count(*) FILTER (WHERE company_ad) AS company_listings,
       count(*) FILTER (WHERE company_ad) / count(*) AS company_share
FROM clean_listings GROUP BY ALL
"""


def relisting_price_changes(clean: DataFrame) -> DataFrame:
    """For each version of an ad after its first: the previous version and the price change."""
    versions = clean.select(*FEED, "ad_id", "list_id", F.col("list_time").cast("long").alias("list_time"), "price")
    versions = versions.groupBy(*FEED, "ad_id", "list_id").agg(
        F.min(F.struct("list_time", "price")).alias("_v")).select(
        *FEED, "ad_id", "list_id", F.col("_v.list_time").alias("list_time"), F.col("_v.price").alias("price"))
    linked = previous_in_order(versions, [*FEED, "ad_id"], "list_time", ["list_id"], ["price"])
    return linked.where(F.col("prev_list_id").isNotNull()).select(
        *FEED, "ad_id", "list_id", "prev_list_id", F.col("prev_price"), "price",
        ((F.col("list_time") - F.col("prev_list_time")) / F.lit(86_400_000.0)).alias("days_between"),
        F.when(F.col("prev_price") != 0, F.col("price") / F.col("prev_price") - 1).alias("change_ratio"),
    )


RELISTING_PRICE_CHANGES_SQL = """
WITH v AS (SELECT deal, kind, ad_id, list_id, min(CAST(list_time AS BIGINT)) AS list_time,
                  arg_min(price, CAST(list_time AS BIGINT)) AS price
           FROM clean_listings GROUP BY ALL),
l AS (SELECT *, lag(list_id) OVER w AS prev_list_id, lag(price) OVER w AS prev_price, lag(list_time) OVER w AS prev_time
      FROM v WINDOW w AS (PARTITION BY deal, kind, ad_id ORDER BY list_time, list_id))
SELECT deal, kind, ad_id, list_id, prev_list_id, prev_price, price, (list_time - prev_time) / 86400000.0,
       CASE WHEN prev_price <> 0 THEN price / prev_price - 1 END
FROM l WHERE prev_list_id IS NOT NULL
"""


def monthly_price_index(clean: DataFrame) -> DataFrame:
    """Monthly mean price per m2 by district and feed, with the change from the previous calendar month."""
    keys = [*FEED, "area_name"]
    monthly = clean.where(F.col("price_million_per_m2") > 0).groupBy(*keys, _month().alias("month")).agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price_million_per_m2").alias("mean_price_per_m2"))
    prev = monthly.select(
        *keys,
        F.date_format(F.add_months(F.concat("month", F.lit("-01")).try_cast("date"), 1), "yyyy-MM").alias("month"),
        F.col("mean_price_per_m2").alias("_prev"))
    return monthly.join(prev, [*keys, "month"], "left").select(
        *keys, "month", "listings", "mean_price_per_m2", (F.col("mean_price_per_m2") / F.col("_prev") - 1).alias("mom_change"))


MONTHLY_PRICE_INDEX_SQL = """
WITH m AS (SELECT deal, kind, area_name, substr(date, 1, 7) AS month, count(*) AS listings,
                  avg(price_million_per_m2) AS mean_price_per_m2
           FROM clean_listings WHERE price_million_per_m2 > 0 GROUP BY ALL)
SELECT a.deal, a.kind, a.area_name, a.month, a.listings, a.mean_price_per_m2,
       a.mean_price_per_m2 / b.mean_price_per_m2 - 1 AS mom_change
FROM m a LEFT JOIN m b ON a.deal = b.deal AND a.kind = b.kind AND a.area_name = b.area_name
  AND b.month = strftime(TRY_CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""


def rolling_7day_ad_counts(clean: DataFrame) -> DataFrame:
    """Daily listings and the trailing seven-day total per district and feed."""
    keys = [*FEED, "area_name"]
    daily = clean.select(*keys, day_of_text(F.col("date")).alias("day")).where(F.col("day").isNotNull()).groupBy(
        *keys, "day").agg(F.count(F.lit(1)).alias("listings"))
    # One row per group and day with listings, so the frame spans at most seven rows.
    w = Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("listings_7d", F.sum("listings").over(w))


ROLLING_7DAY_AD_COUNTS_SQL = """
WITH d AS (SELECT deal, kind, area_name, TRY_CAST(substr(date, 1, 10) AS DATE) AS day, count(*) AS listings
           FROM clean_listings WHERE TRY_CAST(substr(date, 1, 10) AS DATE) IS NOT NULL GROUP BY ALL)
SELECT a.deal, a.kind, a.area_name, a.day, a.listings, sum(b.listings) AS listings_7d
FROM d a JOIN d b ON a.deal = b.deal AND a.kind = b.kind AND a.area_name = b.area_name
  AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY ALL
"""


def price_outliers(clean: DataFrame, min_rows: int = 5, threshold: float = 3.0) -> DataFrame:
    """Listings whose price per m2 is more than ``threshold`` MADs from their ward's median."""
    keys = [*FEED, "area_name", "ward_name"]
    rows = clean.where(F.col("price_million_per_m2") > 0).select(*keys, "list_id", "ad_id", "price_million_per_m2")
    med = exact_median(rows, keys, "price_million_per_m2", "median", "n").where(F.col("n") >= min_rows)
    dev = rows.join(med, keys).withColumn("_dev", F.abs(F.col("price_million_per_m2") - F.col("median")))
    mad = exact_median(dev, keys, "_dev", "mad", None)
    flagged = dev.join(mad, keys).where((F.col("mad") > 0) & (F.col("_dev") > threshold * F.col("mad")))
    out = flagged.select(*keys, "list_id", "ad_id", "price_million_per_m2", "median", "mad",
                         ((F.col("price_million_per_m2") - F.col("median")) / F.col("mad")).alias("score"))
    return out.dropDuplicates([*FEED, "list_id"])


PRICE_OUTLIERS_SQL = """
WITH r AS (SELECT deal, kind, area_name, ward_name, list_id, ad_id, price_million_per_m2 AS v
           FROM clean_listings WHERE price_million_per_m2 > 0),
m AS (SELECT deal, kind, area_name, ward_name, median(v) AS med FROM r GROUP BY ALL HAVING count(*) >= 5),
d AS (SELECT r.*, m.med, abs(r.v - m.med) AS dev FROM r JOIN m USING (deal, kind, area_name, ward_name)),
a AS (SELECT deal, kind, area_name, ward_name, median(dev) AS mad FROM d GROUP BY ALL)
SELECT DISTINCT d.deal, d.kind, d.area_name, d.ward_name, list_id, ad_id, v, med, mad, (v - med) / mad
FROM d JOIN a USING (deal, kind, area_name, ward_name) WHERE mad > 0 AND dev > 3 * mad
"""


def rent_yield_by_area(clean: DataFrame) -> DataFrame:
    """Gross yield per district and kind: 12 x median monthly rent per m2 / median sale price per m2."""
    rows = clean.where((F.col("price") > 0) & (F.col("size") > 0)).select(
        "kind", "area_name", "deal", (F.col("price") / F.col("size")).alias("v"))
    med = exact_median(rows, ["kind", "area_name", "deal"], "v", "m", "n")
    rent = med.where(F.col("deal") == "rent").select("kind", "area_name", F.col("n").alias("rent_listings"),
                                                     F.col("m").alias("rent_median"))
    sell = med.where(F.col("deal") == "sell").select("kind", "area_name", F.col("n").alias("sell_listings"),
                                                     F.col("m").alias("sell_median"))
    return rent.join(sell, ["kind", "area_name"]).select(
        "kind", "area_name", "rent_listings", "sell_listings", "rent_median", "sell_median",
        (12 * F.col("rent_median") / F.col("sell_median")).alias("gross_yield"))


RENT_YIELD_BY_AREA_SQL = """
WITH r AS (SELECT kind, area_name, deal, price / size AS v FROM clean_listings WHERE price > 0 AND size > 0),
m AS (SELECT kind, area_name, count(*) FILTER (WHERE deal = 'rent') AS rent_listings,
             count(*) FILTER (WHERE deal = 'sell') AS sell_listings,
             median(v) FILTER (WHERE deal = 'rent') AS rent_median, median(v) FILTER (WHERE deal = 'sell') AS sell_median
      FROM r GROUP BY ALL)
SELECT kind, area_name, rent_listings, sell_listings, rent_median, sell_median, 12 * rent_median / sell_median
FROM m WHERE rent_listings > 0 AND sell_listings > 0
"""


def geo_grid_density(clean: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Listings and mean price per m2 per 1/cells_per_degree degree grid cell and feed."""
    rows = clean.where(~((F.col("latitude") == 0) & (F.col("longitude") == 0))).select(
        *FEED,
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_lon"),
        "price_million_per_m2")
    return rows.groupBy(*FEED, "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.when(F.col("price_million_per_m2") > 0, F.col("price_million_per_m2"))).alias("mean_price_per_m2"))


GEO_GRID_DENSITY_SQL = """
SELECT deal, kind, CAST(floor(latitude * 100) AS INTEGER) AS cell_lat, CAST(floor(longitude * 100) AS INTEGER) AS cell_lon,
       count(*) AS listings, avg(price_million_per_m2) FILTER (WHERE price_million_per_m2 > 0)
FROM clean_listings WHERE NOT (latitude = 0 AND longitude = 0) GROUP BY ALL
"""


def weekday_listing_profile(clean: DataFrame, offset_hours: float = 7) -> DataFrame:
    """Listings by local weekday name and hour for each feed."""
    local = wall_clock(F.col("list_time").cast("long"), offset_hours)
    return clean.select(*FEED, F.date_format(local, "EEEE").alias("day_of_week"), F.hour(local).alias("hour")).groupBy(
        *FEED, "day_of_week", "hour").agg(F.count(F.lit(1)).alias("listings"))


WEEKDAY_LISTING_PROFILE_SQL = """
WITH r AS (SELECT deal, kind, make_timestamp(CAST(list_time AS BIGINT) * 1000 + 7 * 3600000000) AS t FROM clean_listings)
SELECT deal, kind, dayname(t) AS day_of_week, CAST(hour(t) AS INTEGER) AS hour, count(*) AS listings FROM r GROUP BY ALL
"""


def price_per_m2_histogram(clean: DataFrame, buckets_per_decade: int = 10) -> DataFrame:
    """Listings per logarithmic price-per-m2 bucket and feed; non-positive prices form bucket NULL."""
    v = F.col("price_million_per_m2")
    bucket = F.when(v > 0, F.floor(buckets_per_decade * F.log10(v)).cast("int"))
    out = clean.select(*FEED, bucket.alias("bucket")).groupBy(*FEED, "bucket").agg(F.count(F.lit(1)).alias("listings"))
    return out.select(*FEED, "bucket", F.pow(F.lit(10.0), F.col("bucket") / buckets_per_decade).alias("lower_bound"),
                      "listings")


PRICE_PER_M2_HISTOGRAM_SQL = """
WITH r AS (SELECT deal, kind, CASE WHEN price_million_per_m2 > 0 THEN CAST(floor(10 * log10(price_million_per_m2)) AS INTEGER) END AS bucket
           FROM clean_listings)
SELECT deal, kind, bucket, pow(10.0, bucket / 10.0) AS lower_bound, count(*) AS listings FROM r GROUP BY ALL
"""


def newest_listings_per_ward(clean: DataFrame, k: int = 5) -> DataFrame:
    """The k newest listings per (district, ward); identical repeated rows count once."""
    rows = clean.select("area_name", "ward_name", *FEED, "list_id", "ad_id",
                        F.col("list_time").cast("long").alias("list_time"), "price", "subject",
                        row_hash(clean).alias("_h")).dropDuplicates(["area_name", "ward_name", "list_id", "_h"])
    w = Window.partitionBy("area_name", "ward_name").orderBy(F.desc("list_time"), F.desc("list_id"), "_h")
    top = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select("area_name", "ward_name", F.col("rank").cast("int").alias("rank"), *FEED, "list_id", "ad_id",
                      "list_time", "price", "subject")


def account_activity_summary(clean: DataFrame) -> DataFrame:
    """Per account: volume, reach across feeds and districts, active period, company share, median price per m2."""
    rows = clean.select("account_id", *FEED, "ad_id", "area_name", F.col("list_time").cast("long").alias("list_time"),
                        "company_ad", "price_million_per_m2", row_hash(clean).alias("_h")).dropDuplicates(
        ["account_id", "_h"])
    stats = rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("ad_id").alias("distinct_ads"),
        F.count_distinct("deal", "kind").cast("int").alias("feeds"),
        F.count_distinct("area_name").cast("int").alias("districts"),
        F.min("list_time").alias("first_list_time"),
        F.max("list_time").alias("last_list_time"),
        (F.count_if(F.col("company_ad")) / F.count(F.lit(1))).alias("company_share"),
    )
    med = exact_median(rows.where(F.col("price_million_per_m2") > 0), ["account_id"], "price_million_per_m2",
                       "median_price_per_m2", None)
    return stats.join(med, "account_id", "left")


ACCOUNT_ACTIVITY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM clean_listings)
SELECT account_id, count(*) AS listings, count(DISTINCT ad_id) AS distinct_ads,
       CAST(count(DISTINCT (deal, kind)) AS INTEGER) AS feeds, CAST(count(DISTINCT area_name) AS INTEGER) AS districts,
       CAST(min(list_time) AS BIGINT), CAST(max(list_time) AS BIGINT),
       count(*) FILTER (WHERE company_ad) / count(*) AS company_share,
       median(price_million_per_m2) FILTER (WHERE price_million_per_m2 > 0)
FROM d GROUP BY account_id
"""


def audit_sample(clean: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Reproducible sample: each distinct list_id is kept with probability ``fraction``.

    The draw is a hash of (seed, list_id), so reruns and any partitioning agree.
    """
    u = (F.xxhash64(F.lit(seed), F.col("list_id")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53)))
    return clean.select(*FEED, "list_id", "ad_id").where(u < fraction).distinct()
