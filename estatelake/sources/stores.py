"""Writing stores: repeatable partition writes, progress markers and JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` so that exactly the partitions it holds are replaced.

    Dynamic partition overwrite makes a retried write of the same partitions
    give the same store; partitions the batch does not touch stay as they are.
    An empty DataFrame writes nothing.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


# Every load writes its own partitions of the clean store and of the quarantine.
BATCH_PARTITIONS = ["batch_id", "deal", "kind"]


def read_batches(spark: SparkSession, path: str, clean: DataFrame) -> DataFrame | None:
    """The batches that loads added to the clean store, in the layout of ``clean`` with their ``batch_id``."""
    return read_store(spark, path, StructType([*clean.schema.fields]).add("batch_id", StringType()))


def _exists(spark: SparkSession, path: str) -> bool:
    """Does a path exist, on whatever file system the cluster uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_store(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """A partitioned parquet store, or None when nothing was written yet.

    With a ``schema`` partition values keep their declared types: a batch named 20240101 stays text.
    """
    if not _exists(spark, path):
        return None
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    try:
        return spark.read.parquet(path)
    except Exception as err:  # an existing folder with no data files yet
        if "UNABLE_TO_INFER_SCHEMA" in str(err) or "PATH_NOT_FOUND" in str(err):
            return None
        raise


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    """Record progress as a one-row JSON table; Spark's commit makes it appear whole or not at all."""
    spark.createDataFrame([tuple(payload.values())], list(payload.keys())).coalesce(1).write.mode("overwrite").json(path)


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """The recorded progress, or None before the first successful run."""
    if not _exists(spark, f"{path}/_SUCCESS"):
        return None
    rows = spark.read.json(path).collect()
    return rows[0].asDict() if rows else None


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a whole database table, split on a numeric column when bounds are given."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a database table."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
