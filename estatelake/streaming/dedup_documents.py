"""Streaming removal of re-stored raw documents.

Per (deal, kind, list_id) only the earliest arrival is kept; documents without
a list_id pass through.  Within a micro-batch the earliest copy is a
partially-aggregated minimum; against earlier batches it is an anti-join on the
kept store, which therefore doubles as the keyed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelake.operators.common import first_per_key
from estatelake.sources import stores
from estatelake.sources.documents import conform_documents
from estatelake.streaming.ordered_batches import RAW_SCHEMA, batch_state

KEY = ["deal", "kind", "list_id"]
OUTPUT = ["doc_id", "deal", "kind", "list_id", "stored_at"]


def first_arrivals(docs: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Earliest document per listing version in this batch that no earlier batch kept."""
    typed = conform_documents(docs.select("doc_id", "deal", "kind", "stored_at", "doc"), [("list_id", "long")],
                              keep=("doc_id", "deal", "kind", "stored_at"), with_bad_number=False)
    passthrough = typed.where(F.col("list_id").isNull())
    first = first_per_key(typed.where(F.col("list_id").isNotNull()), KEY, ["stored_at", "doc_id"])
    if seen is not None:
        first = first.join(seen.select(*KEY).where(F.col("list_id").isNotNull()).distinct(), KEY, "left_anti")
    return first.select(*OUTPUT).unionByName(passthrough.select(*OUTPUT))


def start_dedup_documents(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream; kept documents go to ``<out_dir>/kept`` partitioned by batch."""
    kept_dir = f"{out_dir}/kept"

    def process(batch: DataFrame, batch_id: int) -> None:
        seen = batch_state(spark, kept_dir, batch_id)
        kept = first_arrivals(batch, seen).withColumn("batch_id", F.lit(batch_id))
        stores.replace_partitions(kept, kept_dir, ["batch_id"])

    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.parquet(landing_dir).writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_kept(spark: SparkSession, out_dir: str) -> DataFrame:
    kept = stores.read_store(spark, f"{out_dir}/kept")
    if kept is None:
        return spark.createDataFrame([], "doc_id bigint, deal string, kind string, list_id bigint, stored_at timestamp")
    return kept.select(*OUTPUT)
