"""Learned models checked on held-out rows."""

import statistics

from pyspark.sql import functions as F

from estatelake import jobs
from estatelake.operators import models
from estatelake.specs import SUBTYPE_LABELS


def test_price_model_beats_kind_median(spark, medium):
    clean = spark.read.parquet(f"{medium}/clean_listings.parquet")
    model, pred = models.price_per_m2_model(clean)
    rows = pred.collect()
    assert rows and all(r["predicted"] > 0 for r in rows)
    err = statistics.median(abs(r["predicted"] - r["actual"]) / r["actual"] for r in rows)
    data = models.price_training_rows(clean)
    med = data.where(F.col("date") < "2024-10-01").groupBy("kind").agg(F.median("actual").alias("m"))
    base = data.where(~(F.col("date") < "2024-10-01")).join(med, "kind").select(
        (F.abs(F.col("m") - F.col("actual")) / F.col("actual")).alias("e")).collect()
    baseline = statistics.median(r["e"] for r in base)
    assert err <= 0.30 and err <= 0.8 * baseline
    ids = {r["list_id"] for r in rows}
    assert len(ids) == len(rows)


def test_price_model_round_trips(spark, small, tmp_path):
    clean = spark.read.parquet(f"{small}/clean_listings.parquet")
    model, pred = models.price_per_m2_model(clean)
    model.save(str(tmp_path / "model"))
    again = models.PlaceMedianPriceModel.load(spark, str(tmp_path / "model"))
    test = models.price_training_rows(clean).where(~(F.col("date") < "2024-10-01"))
    assert sorted(map(tuple, again.predict(test).collect())) == sorted(map(tuple, pred.collect()))


def test_subtype_model_predicts_valid_codes(spark, medium):
    out = jobs.subtype_imputation_model(spark, medium)
    rows = out.collect()
    assert {r["split"] for r in rows} >= {"train", "holdout", "missing"}
    assert all(1 <= r["predicted_subtype"] <= 6 for r in rows)
    assert all(r["predicted_subtype"] in SUBTYPE_LABELS[r["kind"]] for r in rows)
    assert len(rows) == spark.read.parquet(f"{medium}/raw_ads.parquet").count()
    hold = [r for r in rows if r["split"] == "holdout"]
    acc = sum(r["predicted_subtype"] == r["subtype"] for r in hold) / len(hold)
    # The alternative it replaces: each feed's most frequent code among the training rows.
    counts = {}
    for r in rows:
        if r["split"] == "train":
            feed = counts.setdefault((r["deal"], r["kind"]), {})
            feed[r["subtype"]] = feed.get(r["subtype"], 0) + 1
    mode = {f: min(c, key=lambda v: (-c[v], v)) for f, c in counts.items()}
    baseline = sum(mode.get((r["deal"], r["kind"])) == r["subtype"] for r in hold) / len(hold)
    assert acc > baseline


def test_location_clusters_cover_every_located_listing(spark, medium):
    clusters = jobs.location_clusters(spark, medium).collect()
    clean = spark.read.parquet(f"{medium}/clean_listings.parquet")
    located = clean.where(~((F.col("latitude") == 0) & (F.col("longitude") == 0))).count()
    assert sum(r["listings"] for r in clusters) == located
    assert len(clusters) <= 40
