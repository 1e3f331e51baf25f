"""Ward codes inferred from the names that ads carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.text import canonical_name
from estatelake.operators.cleaning import code_lookup
from estatelake.sources.documents import conform_documents

FIELDS = [("area", "int"), ("ward", "int"), ("ward_name", "string")]


def recovered_wards(raw: DataFrame, ward_info: DataFrame) -> DataFrame:
    """Each document whose ward is missing or not listed, with ``recovered_ward``.

    That is the one listed ward that other ads give for the same district and ward name; where they give none or
    several it's NULL.  Names are compared without regard to case, white space and Unicode form.
    """
    docs = conform_documents(raw, FIELDS, with_bad_number=False).join(
        code_lookup(ward_info, "ward", "ward_name").select("ward", F.lit(True).alias("listed")), "ward", "left")
    listed = F.when(F.col("listed"), F.col("ward"))
    # One row for each spelling in a district; only these go through Python.
    spelt = docs.where("area IS NOT NULL AND ward_name IS NOT NULL").groupBy("area", "ward_name").agg(
        F.min(listed).alias("least"), F.max(listed).alias("greatest")).withColumn("name", canonical_name(F.col("ward_name")))
    alike = Window.partitionBy("area", "name")
    least, greatest = F.min("least").over(alike), F.max("greatest").over(alike)
    known = spelt.select("area", "ward_name", F.when(least == greatest, least).alias("recovered_ward"))
    return docs.where("listed IS NULL").join(known, ["area", "ward_name"], "left").select(
        "doc_id", "deal", "kind", "area", "ward", "ward_name", "recovered_ward")
