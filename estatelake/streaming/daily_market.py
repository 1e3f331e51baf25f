"""Daily market totals kept current while raw documents arrive.

An ad counts once, by its newest version.  The stream keeps that version of every ad as keyed state; when a newer one
arrives it emits the new version with a plus sign and the replaced one with a minus sign, so a batch costs as much as
it brings, whatever was stored before.  The signed rows are summed and added to the stored totals, which have a row
for each feed, district and day.  Sums are decimals: no order of additions and removals changes them.

Totals are published together with the number of their batch.  A batch replayed after a failure finds its number and
is not added again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from estatelake.functions.temporal import wall_clock_day
from estatelake.operators.cleaning import fill_nulls
from estatelake.plans.clean_feeds import document_rejects, passing_documents
from estatelake.sources import snapshots
from estatelake.streaming.ordered_batches import RAW_SCHEMA

GROUP = ["deal", "kind", "area", "day"]
MEASURES = ["price", "size", "price_million_per_m2"]
# In this order versions are compared: the greatest is current. Measures only settle repeated rows.
VERSION = {"list_time": "long", "list_id": "long", "doc_id": "long", "area": "int"} | {m: "double" for m in MEASURES}
VERSION_SCHEMA = ", ".join(f"{n} {t}" for n, t in VERSION.items())
CHANGE_SCHEMA = f"deal string, kind string, sign int, {VERSION_SCHEMA}"
REJECT_SCHEMA = "doc_id bigint, deal string, kind string, reason string"
# Measures are summed to a billionth; greater ones, infinite ones among them, count as the greatest.
GREATEST, EXACT = 1e18, "decimal(28,9)"
TOTALS, LAST_BATCH = "totals", "batch"


def ad_versions(docs: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Accepted documents as versions of their ads; numbers that are missing or NaN are 0."""
    fields = [(n, t) for n, t in VERSION.items() if n != "doc_id"]
    return fill_nulls(passing_documents(docs, lookups, fields), VERSION.items()).select("deal", "kind", "ad_id", *VERSION)


def replace_version(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keeps an ad's newest version and emits what it changes; ``arrived`` comes in bounded parts."""
    before = tuple(state.get) if state.exists else None
    newest = before
    for part in arrived:
        # Most ads bring one row, where plain lists cost far less than frames.
        best = max(zip(*(part[c].tolist() for c in VERSION)))
        newest = best if newest is None else max(newest, best)
    if newest != before:
        state.update(newest)
        changes = [(*key[:2], 1, *newest)] + ([(*key[:2], -1, *before)] if before else [])
        yield pd.DataFrame(dict(zip(["deal", "kind", "sign", *VERSION], map(list, zip(*changes)))))


def _exact(measure: str) -> Column:
    return F.greatest(F.least(F.col(measure), F.lit(GREATEST)), F.lit(-GREATEST)).cast(EXACT)


def summed(changes: DataFrame) -> DataFrame:
    """Signed versions -> what each group gains or loses."""
    day = wall_clock_day(F.col("list_time")).alias("day")
    return changes.groupBy("deal", "kind", "area", day).agg(
        F.sum("sign").alias("number_of_ad"), *[F.sum(F.col("sign") * _exact(m)).cast("decimal(38,9)").alias(m) for m in MEASURES])


def add_changes(totals: DataFrame | None, gains: DataFrame) -> DataFrame:
    """The totals after a batch; groups that lost all their ads are gone."""
    both = gains if totals is None else totals.unionByName(gains)
    return both.groupBy(*GROUP).agg(
        F.sum("number_of_ad").alias("number_of_ad"), *[F.sum(m).cast("decimal(38,9)").alias(m) for m in MEASURES]).where(
        "number_of_ad > 0")


def start_daily_market(spark: SparkSession, landing_dir: str, lookups: Mapping[str, DataFrame], out_dir: str,
                       checkpoint_dir: str, files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Start the two streams: one keeps the totals in ``out_dir``, the other stores rejected documents with a reason."""
    def process(changes: DataFrame, batch_id: int) -> None:
        seen = snapshots.current(spark, out_dir)
        if batch_id <= int(seen.notes.get(LAST_BATCH, -1)):
            # Published before a restart. Its versions must still reach the state.
            changes.write.format("noop").mode("overwrite").save()
            return
        totals = add_changes(snapshots.read(spark, out_dir, seen, TOTALS), summed(changes))
        snapshots.publish(spark, out_dir, seen, snapshots.stage(out_dir, {TOTALS: totals}), {LAST_BATCH: str(batch_id)})

    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    docs = reader.parquet(landing_dir)
    changes = ad_versions(docs, lookups).groupBy("deal", "kind", "ad_id").applyInPandasWithState(
        replace_version, CHANGE_SCHEMA, VERSION_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    return [
        changes.writeStream.outputMode("update").foreachBatch(process)
        .option("checkpointLocation", f"{checkpoint_dir}/totals").trigger(availableNow=True).start(),
        document_rejects(docs, lookups).writeStream.format("parquet").option("path", f"{out_dir}/rejected")
        .option("checkpointLocation", f"{checkpoint_dir}/rejected").trigger(availableNow=True).start(),
    ]


def read_daily_market(spark: SparkSession, out_dir: str) -> DataFrame:
    """Ad count and mean price, size and price per m2 by feed, district and day, as of the last batch."""
    totals = snapshots.read(spark, out_dir, snapshots.current(spark, out_dir), TOTALS)
    if totals is None:
        totals = add_changes(None, summed(spark.createDataFrame([], CHANGE_SCHEMA)))
    mean = {"avg_price": "price", "avg_size": "size", "avg_price_per_m2": "price_million_per_m2"}
    return totals.select(*GROUP, "number_of_ad", *[
        (F.col(m).cast("double") / F.col("number_of_ad")).alias(name) for name, m in mean.items()])


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    """Documents left out, with the first rule that each fails."""
    return spark.read.schema(REJECT_SCHEMA).parquet(f"{out_dir}/rejected")
