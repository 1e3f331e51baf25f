"""Connected groups in a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.session import shared_dir


def connected_groups(edges: DataFrame) -> DataFrame:
    """``node, group`` for every node of the edges ``a, b``; a group is named by its least node.

    Each round a node takes the least name among its neighbours, and then the name that this name's node has, which
    halves the way left.  So rounds grow with the logarithm of the longest path.
    """
    shared_dir(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct().checkpoint()
    names = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("group")).checkpoint()
    while True:
        near = both.join(names.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        taken = names.join(near, "node").select("node", F.col("group").alias("old"), F.least("group", "near").alias("taken"))
        further = names.select(F.col("node").alias("taken"), F.col("group").alias("further"))
        moved = taken.join(further, "taken", "left").select(
            "node", "old", F.least("taken", F.coalesce("further", "taken")).alias("group")).checkpoint()
        names = moved.select("node", "group")
        if moved.where(F.col("old") != F.col("group")).isEmpty():
            return names
