"""A bounded, repeatable sample of labelled rows to fit a model on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, per_label: int, columns: list[str]) -> tuple[list, dict]:
    """``per_label`` rows of each label (all where there are fewer), and how many rows each label has.

    Rows equal in ``columns`` count as one, so a label made of copies is represented too.  Of the others those with the
    least hashes are taken, whatever order they are stored in; each task passes on ``per_label`` hashes of a label at most.
    """
    keyed = rows.where(F.col(label).isNotNull()).withColumn("_hash", F.xxhash64(*columns, F.lit(7)))
    hashes = keyed.groupBy(label, "_hash").agg(F.count(F.lit(1)).alias("_n"))
    sizes = {r[label]: r["n"] for r in hashes.groupBy(label).agg(F.sum("_n").alias("n")).collect()}
    least = F.row_number().over(Window.partitionBy(label).orderBy("_hash"))
    # At most ``per_label`` rows for each label.
    chosen = F.broadcast(hashes.withColumn("_place", least).where(F.col("_place") <= per_label).select(label, "_hash"))
    picked = keyed.join(chosen, [label, "_hash"]).dropDuplicates([label, "_hash"])
    return picked.select(*rows.columns).collect(), sizes
