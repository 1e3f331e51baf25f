"""Ads that offer the same property, told by place, size and description."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.text import words
from estatelake.operators.accounts import with_shingle_hashes
from estatelake.operators.components import connected_groups
from estatelake.session import shared_dir

AD = ["deal", "kind", "ad_id"]
# Only descriptions that agree in these are compared.
SPOT = ["deal", "kind", "ward", "size"]


def identified_properties(clean: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per ad: ``deal, kind, ad_id, property_id, ads, accounts``.

    Two ads are linked when rows of theirs have the same feed, ward and size and descriptions that share
    ``similarity`` of their five-word shingles; a property is a connected group of ads, named by its smallest
    ``ad_id``.  Rows without a finite size above 0 or with fewer than five words link nothing.
    """
    shared_dir(clean.sparkSession)
    sized = clean.where((F.col("size") > 0) & (F.col("size") < float("inf"))).select(*AD, "ward", "size", "body")
    # A text is told by its spot and words, which is all that later steps need to know of either.
    placed = sized.where(F.col("ward").isNotNull() & (F.size(words(F.col("body"))) >= 5)).select(
        *AD, "body", F.xxhash64(*SPOT).alias("spot")).withColumn("text", F.xxhash64("spot", words(F.col("body"))))
    told = placed.select(*AD, "text").distinct()
    # Bodies are smaller than their shingles, so these are made where each text has arrived.
    texts = placed.groupBy("text").agg(F.min("ad_id").alias("first"), *[F.first(c).alias(c) for c in ("deal", "kind", "spot", "body")])
    texts = with_shingle_hashes(texts, "body").drop("body").withColumn("n", F.size("sh")).checkpoint()
    firsts = texts.select("text", "first")
    same = told.join(firsts, "text").select("deal", "kind", F.col("ad_id").alias("a"), F.col("first").alias("b"))
    alike = (similar_texts(texts, similarity).join(texts.select(F.col("text").alias("x"), "deal", "kind", F.col("first").alias("a")), "x")
             .join(firsts.withColumnsRenamed({"text": "y", "first": "b"}), "y").select("deal", "kind", "a", "b"))
    groups = connected_groups(same.union(alike).select(F.struct("deal", "kind", "a").alias("a"), F.struct(
        "deal", "kind", F.col("b").alias("a")).alias("b")))
    named = groups.select("node.deal", "node.kind", F.col("node.a").alias("ad_id"), F.col("group.a").alias("property_id"))
    posted = clean.select(*AD, "account_id").distinct().join(named, AD, "left").withColumn(
        "property_id", F.coalesce("property_id", "ad_id")).checkpoint()
    sizes = posted.groupBy("deal", "kind", "property_id").agg(
        F.count_distinct("ad_id").alias("ads"), F.count_distinct("account_id").alias("accounts"))
    return posted.select(*AD, "property_id").distinct().join(sizes, ["deal", "kind", "property_id"]).select(
        *AD, "property_id", "ads", "accounts")


def similar_texts(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``x, y`` of one spot that connect all its texts of the given Jaccard index or more.

    In order of their hashes, two sets so similar share one of their first few shingles.  The texts that share one are
    compared with the least of them, which settles a crowd of near copies; only those that differ from it are compared
    with all others.
    """
    first_few = F.slice("sh", F.lit(1), (F.col("n") - F.ceil(F.col("n") * F.lit(similarity) - F.lit(1e-9)) + 1).cast("int"))
    placed = texts.select("spot", "text", "n", F.explode(first_few).alias("shingle")).select(
        F.xxhash64("spot", "shingle").alias("place"), "text", "n")
    # Few places hold more than one text; only these go on.
    led = placed.groupBy("place").agg(F.min("text").alias("y"), F.max("text").alias("other")).where("y <> other").drop("other")
    shared = placed.join(led, "place").checkpoint()
    met = shared.withColumnRenamed("text", "x").where("x <> y")
    settled = _verified(met.select("x", "y").distinct(), texts, similarity).checkpoint()
    open_ = met.join(settled, ["x", "y"], "left_anti").withColumnRenamed("y", "least")
    others = shared.select("place", F.col("text").alias("y"), F.col("n").alias("m"))
    close = F.least("n", "m") >= F.lit(similarity) * F.greatest("n", "m") - F.lit(1e-9)
    pairs = open_.join(others, "place").where((F.col("x") != F.col("y")) & (F.col("y") != F.col("least")) & close)
    return settled.union(_verified(pairs.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct(),
                                   texts, similarity))


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    sets = texts.select("text", "sh")
    both = pairs.join(sets.withColumnsRenamed({"text": "x", "sh": "s"}), "x").join(
        sets.withColumnsRenamed({"text": "y", "sh": "t"}), "y")
    shared = F.size(F.array_intersect("s", "t"))
    return both.where(shared / (F.size("s") + F.size("t") - shared) >= similarity).select("x", "y")
