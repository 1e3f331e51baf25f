"""Daily totals kept by a stream equal those of one pass over all documents, whatever arrives first."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from estatelake import jobs
from estatelake.sources.tables import read_table
from estatelake.streaming import daily_market
from tests.conftest import assert_same_rows, duckdb_rows

LOOKUPS = ("ward", "area", "region", "category")
DAY = 86_400_000

# The newest version of every accepted ad, from documents that cleaning doesn't reject.
ONE_PASS_SQL = """
WITH doc AS (
  SELECT r.deal, r.kind, r.doc_id, json_extract_string(replace(r.doc, 'NaN', 'null'), ['$.ad_id', '$.list_id', '$.list_time',
         '$.area', '$.price', '$.size', '$.price_million_per_m2']) AS f
  FROM raw_ads r WHERE r.doc_id NOT IN (SELECT unnest({rejected}::BIGINT[]))
), version AS (
  SELECT deal, kind, doc_id, f[1]::DOUBLE::BIGINT AS ad_id, coalesce(f[2]::DOUBLE::BIGINT, 0) AS list_id,
         coalesce(f[3]::DOUBLE::BIGINT, 0) AS list_time, f[4]::INT AS area, coalesce(f[5]::DOUBLE, 0) AS price,
         coalesce(f[6]::DOUBLE, 0) AS size, coalesce(f[7]::DOUBLE, 0) AS per_m2 FROM doc
), newest AS (
  SELECT * FROM version
  QUALIFY row_number() OVER (PARTITION BY deal, kind, ad_id ORDER BY list_time DESC, list_id DESC, doc_id DESC) = 1)
SELECT deal, kind, area, (make_timestamp((list_time + 7 * 3600000) * 1000))::DATE AS day, count(*), avg(price), avg(size), avg(per_m2)
FROM newest GROUP BY ALL
"""


def _run(spark, landing, lookups, work):
    for q in daily_market.start_daily_market(spark, landing, lookups, f"{work}/out", f"{work}/cp", files_per_batch=1):
        q.awaitTermination()
    return daily_market.read_daily_market(spark, f"{work}/out").collect()


def test_totals_equal_one_pass_after_a_restart(spark, medium):
    work = tempfile.mkdtemp(prefix="daily-market-")
    raw, landing = read_table(spark, medium, "raw_ads"), f"{work}/landing"
    lookups = {c: read_table(spark, medium, f"{c}_info") for c in LOOKUPS}
    # Newer documents arrive first, and some arrive again after the restart.
    raw.where("doc_id % 3 > 0").repartitionByRange(2, F.desc("stored_at")).write.parquet(landing)
    _run(spark, landing, lookups, work)
    raw.where("doc_id % 3 < 2").repartition(2).write.mode("append").parquet(landing)
    got = _run(spark, landing, lookups, work)
    rejects = {tuple(r) for r in jobs.clean_rejects(spark, medium).collect()}
    assert {tuple(r) for r in daily_market.read_rejected(spark, f"{work}/out").collect()} == rejects
    assert_same_rows(got, duckdb_rows(medium, ONE_PASS_SQL.format(rejected=sorted(r[0] for r in rejects))))


def test_an_ad_moves_to_its_new_day_and_a_replayed_batch_counts_once(spark):
    # Made-up ads: the first is listed again on a later day in another district, then an old copy of it arrives.
    lookups = {c: spark.createDataFrame([(1, "a"), (2, "b")], f"{c} int, {c}_name string") for c in LOOKUPS}
    work = tempfile.mkdtemp(prefix="daily-market-")

    def land(doc_id, **fields):
        doc = json.dumps({"ad_id": 1, "list_id": doc_id, "ward": 1, "area": 1, "region": 1, "category": 1, **fields})
        spark.createDataFrame([(doc_id, "sell", "land", doc)], "doc_id long, deal string, kind string, doc string").withColumn(
            "stored_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        return [(r.area, r.day.isoformat(), r.number_of_ad, r.avg_price, r.avg_size)
                for r in sorted(_run(spark, f"{work}/landing", lookups, work))]

    assert land(1, list_time=DAY, price=1e17, size="30") == [(1, "1970-01-02", 1, 1e17, 30.0)]
    assert land(2, list_time=DAY, ad_id=2, price=0.1) == [(1, "1970-01-02", 2, (1e17 + 0.1) / 2, 15.0)]
    moved = [(1, "1970-01-02", 1, 0.1, 0.0), (2, "1970-01-04", 1, 5.0, 0.0)]
    assert land(3, list_time=3 * DAY, area=2, price="5", size=None) == moved
    assert land(4, list_time=2 * DAY, price=9) == moved
    assert land(5, list_time=9 * DAY, price="cheap") == moved
    assert [tuple(r) for r in daily_market.read_rejected(spark, f"{work}/out").collect()] == [(5, "sell", "land", "bad_number")]

    # The stream stopped after publishing its last batch but before noting so: the batch runs again.
    commits = f"{work}/cp/totals/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    assert land(6, list_time=DAY, ad_id=3, price=0.3)[0] == (1, "1970-01-02", 2, 0.2, 0.0)
