"""End-to-end golden case on invented rows: raw documents -> clean rows -> daily fact."""

import json

import pytest
from pyspark.sql import functions as F

from estatelake.operators.facts import daily_fact
from estatelake.specs import CLEAN_STORE_COLUMNS

# Made-up ads of one sell/house feed; only ward 1 is in the ward lookup.
GOLDEN = [
    # list_id, ad_id, list_time, ward, type, house_type, price, size, price_million_per_m2
    (11, 1, 1719828000000, 1, "s", 3, 4000000000, 50, 80),
    (12, 1, 1719914400000, 1, "s", 3, 3900000000, 50, 78),
    (13, 2, 1719918000000, 1, "s", None, 6000000000, 60, 100),
    (14, 3, 1719921600000, 1, "s", 3, None, None, None),
    (15, 4, 1719831600000, 1, "s", 1, 9000000000, 90, 100),
    (16, 5, 1719831600000, None, "s", 3, 1000000000, 20, 50),
    (17, 6, 1719831600000, 999, "s", 2, 1000000000, 20, 50),
    (18, 7, 1719831600000, 1, "k", 1, 1000000000, 20, 50),
]


@pytest.fixture()
def golden(spark):
    docs = []
    for i, (lid, aid, t, ward, typ, sub, price, size, ppm) in enumerate(GOLDEN):
        doc = {"ad_id": aid, "list_id": lid, "list_time": t, "ward": ward, "area": 10, "region": 13,
               "category": 1020, "type": typ, "house_type": sub, "price": price, "size": size,
               "price_million_per_m2": ppm, "ward_name": "made-up ward"}
        docs.append((1000 + i, "sell", "house", json.dumps(doc)))
    raw = spark.createDataFrame(docs, "doc_id long, deal string, kind string, doc string").withColumn(
        "stored_at", F.current_timestamp())
    lookups = {
        "ward": spark.createDataFrame([(1, "Phường 1")], "ward int, ward_name string"),
        "area": spark.createDataFrame([(10, "Quận 1")], "area int, area_name string"),
        "region": spark.createDataFrame([(13, "Thành phố")], "region int, region_name string"),
        "category": spark.createDataFrame([(1020, "Nhà ở")], "category int, category_name string"),
    }
    empty_store = spark.createDataFrame([], ", ".join(
        f"{n} {dict(long='bigint', int='int', double='double', bool='boolean', string='string')[t]}"
        for n, t in CLEAN_STORE_COLUMNS))
    region_dim = spark.createDataFrame([(1, "Thành phố", "Quận 1", "Phường 1")],
                                       "region_key int, region string, area string, ward string")
    return raw, lookups, empty_store, region_dim


def test_local_day_boundary(spark):
    from estatelake.functions.temporal import wall_clock_day
    row = spark.range(1).select(wall_clock_day(F.lit(1719878390000), 0).alias("utc"),
                                wall_clock_day(F.lit(1719878390000), 7).alias("local")).first()
    assert (str(row["utc"]), str(row["local"])) == ("2024-07-01", "2024-07-02")
