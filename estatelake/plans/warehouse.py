"""Incremental warehouse loads.

The warehouse folder holds the fact, the four dimensions and a list of loaded days.  Each load writes its days of the
fact to a folder of its own and has them checked; then one switch (``sources.snapshots``) publishes the list that
says which load is current for each day.  So a load that stops halfway or is refused changes nothing for readers, a
retry gives the same fact, and a day whose listings are gone leaves it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.temporal import day_of_text
from estatelake.operators import checks, dimensions, fact_repair
from estatelake.operators.facts import FACT_COLUMNS, aggregate_fact, daily_fact, fact_inputs
from estatelake.operators.watermarks import feed_newest_days
from estatelake.plans.clean_feeds import clean_all_kinds, document_rejects
from estatelake.sources import snapshots, stores
from estatelake.sources.tables import TABLE_SCHEMAS
from estatelake.specs import FLOOR_DAY

FACT_DIR = "market_fact"
REFUSED_DIR = "refused"
LOADED_DAYS = "loaded_days"
QUARANTINE = "fact_quarantine"
_FACT_SCHEMA = TABLE_SCHEMAS["market_fact"].removeprefix("row_id bigint, ").replace("date_key int, ", "") + ", load string, date_key int"
# A day's listings and their checksum tell whether it must be loaded again; without a checksum it came from elsewhere.
_DAYS_SCHEMA = "date_key int, listings bigint, checksum decimal(38,0), load string"


class FactRefused(ValueError):
    """A load whose fact keys repeat, are incomplete or lack a dimension row; nothing was published."""


def complete_through(clean: DataFrame) -> dt.date:
    """The smallest newest day over the eight feeds (a single value)."""
    return feed_newest_days(clean).agg(F.min("newest_day")).first()[0]


def refresh_fact(clean: DataFrame, category_info: DataFrame, region_dim: DataFrame,
                 loaded_through: str | dt.date = FLOOR_DAY) -> DataFrame:
    """Fact rows for the days after ``loaded_through``; empty unless every feed is past it."""
    since = dt.date.fromisoformat(str(loaded_through))
    fact = daily_fact(clean.where(day_of_text(F.col("date")) > F.lit(since)), category_info, region_dim)
    if complete_through(clean) <= since:
        return fact.limit(0)
    return fact


# ---- dimensions -----------------------------------------------------------

def stored_dimensions(spark: SparkSession, warehouse_dir: str, version: snapshots.Version,
                      given: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The four dimensions as of ``version``; ones not published yet are the ``given`` ones, or empty."""
    out = {}
    for name in dimensions.DIMENSION_KEYS:
        found = snapshots.read(spark, warehouse_dir, version, name)
        if found is None:
            found = (given or {}).get(name)
        out[name] = spark.createDataFrame([], TABLE_SCHEMAS[name]) if found is None else found
    return out


def run_update_dimensions(spark: SparkSession, clean: DataFrame, category_info: DataFrame, warehouse_dir: str,
                          given: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Adds the members that the listings need to the four stored dimensions, all at once, and returns them.

    Stored rows and keys stay as they are.  On the first run the dimensions start from those ``given``, or from none,
    which builds them.  A second run adds nothing.
    """
    seen = snapshots.current(spark, warehouse_dir)
    stored = stored_dimensions(spark, warehouse_dir, seen, given)
    members = dimensions.new_members(clean, category_info, stored)
    grown = {name: stored[name].unionByName(members[name]) for name in stored}
    snapshots.publish(spark, warehouse_dir, seen, snapshots.stage(warehouse_dir, grown))
    return dimensions.member_list(members)


# ---- the fact -------------------------------------------------------------

def _all_loads(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return spark.read.schema(_FACT_SCHEMA).parquet(f"{warehouse_dir}/{FACT_DIR}")


def _loaded_days(spark: SparkSession, warehouse_dir: str, version: snapshots.Version) -> DataFrame:
    found = snapshots.read(spark, warehouse_dir, version, LOADED_DAYS)
    return spark.createDataFrame([], _DAYS_SCHEMA) if found is None else found


def read_fact(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The market fact: of each loaded day the rows of the load that is current for it."""
    version = snapshots.current(spark, warehouse_dir)
    if LOADED_DAYS not in version.folders:
        return spark.createDataFrame([], _FACT_SCHEMA).select(*FACT_COLUMNS)
    days = _loaded_days(spark, warehouse_dir, version).select("load", "date_key")  # a row per day
    loads = [r["load"] for r in days.select("load").distinct().collect()]  # a filter on folders: older loads aren't opened
    current = _all_loads(spark, warehouse_dir).where(F.col("load").isin(loads))
    return current.join(F.broadcast(days), ["load", "date_key"], "left_semi").select(*FACT_COLUMNS)


def _write_checked(spark: SparkSession, fact: DataFrame, dims: Mapping[str, DataFrame], warehouse_dir: str) -> tuple[str, int]:
    """Writes fact rows as a new load that nobody reads yet; returns its name and size, or refuses it.

    Loads replace whole days and dimensions only grow, so checking the new days checks the fact as it will stand.
    """
    load = uuid.uuid4().hex
    fact.repartition("date_key").write.partitionBy("date_key").parquet(f"{warehouse_dir}/{FACT_DIR}/load={load}")
    staged = _all_loads(spark, warehouse_dir).where(F.col("load") == load)
    problems = checks.fact_integrity(staged, dims)
    counts = {r["problem"]: r["count"] for r in problems.groupBy("problem").count().collect()}  # one row per kind of problem
    if counts:
        report = f"{warehouse_dir}/{REFUSED_DIR}/{load}"
        problems.write.parquet(report)
        raise FactRefused(f"fact integrity: {counts}; keys in {report}")
    return load, staged.count()


def _day_states(inputs: DataFrame) -> DataFrame:
    """``date_key, listings, checksum`` of the rows that the fact is made from."""
    row = F.xxhash64(*inputs.columns).cast("decimal(38,0)")
    return inputs.groupBy("date_key").agg(F.count(F.lit(1)).alias("listings"), F.sum(row).cast("decimal(38,0)").alias("checksum"))


def load_changed_days(spark: SparkSession, clean: DataFrame, category_info: DataFrame, region_dim: DataFrame,
                      warehouse_dir: str, wait_for_all: bool) -> dict:
    """Loads each day whose fact would change, and takes out days that lost all their listings.

    Listings added, replaced or removed change a day, and so does a place that the dimension now has.  With
    ``wait_for_all``, new days after ``loaded_through`` wait until every feed is past it.
    """
    seen = snapshots.current(spark, warehouse_dir)
    built = {"date_dim": dimensions.date_dim(clean), "type_dim": dimensions.deal_dim(clean), "region_dim": region_dim,
             "property_type_dim": dimensions.property_dim(category_info)}
    dims = stored_dimensions(spark, warehouse_dir, seen, built)
    since, through = seen.notes.get("loaded_through", FLOOR_DAY), str(complete_through(clean))
    report = {"previous_loaded_through": since, "complete_through": through, "loaded_through": max(since, through), "rows": 0}

    inputs = fact_inputs(clean, category_info, dims["region_dim"])
    found = _day_states(inputs).persist()  # a row per day, as are all tables of days below
    try:
        loaded, state = _loaded_days(spark, warehouse_dir, seen), ["date_key", "listings", "checksum"]
        changed = found.join(loaded.select(*state), state, "left_anti")
        if wait_for_all and through <= since:
            known = loaded.select("date_key", F.lit(True).alias("known"))
            changed = changed.join(known, "date_key", "left").where(
                F.col("known") | (F.col("date_key") <= int(since.replace("-", "")))).drop("known")
        elsewhere = loaded.where("checksum IS NULL").join(found, "date_key", "left_anti")
        days = loaded.join(found.select(*state), state, "left_semi").unionByName(elsewhere)
        if not changed.isEmpty():
            rows = inputs.join(F.broadcast(changed.select("date_key")), "date_key", "left_semi")
            load, report["rows"] = _write_checked(spark, aggregate_fact(rows), dims, warehouse_dir)
            days = days.unionByName(changed.withColumn("load", F.lit(load)))
        folders = snapshots.stage(warehouse_dir, {LOADED_DAYS: days.coalesce(1)})
    finally:
        found.unpersist()
    snapshots.publish(spark, warehouse_dir, seen, folders, {"loaded_through": report["loaded_through"]})
    return report


def run_refresh(spark: SparkSession, clean: DataFrame, category_info: DataFrame, region_dim: DataFrame,
                warehouse_dir: str) -> dict:
    """Brings the fact up to date with the clean store and records how far all feeds are complete.

    Dimensions are those that ``run_update_dimensions`` published; before that, ``region_dim`` and ones built from the
    store.  Returns the previous and new ``loaded_through`` and the number of fact rows written.
    """
    return load_changed_days(spark, clean, category_info, region_dim, warehouse_dir, wait_for_all=True)


def run_repair_fact(spark: SparkSession, fact: DataFrame, dims: Mapping[str, DataFrame], warehouse_dir: str) -> dict:
    """Puts a repaired copy of ``fact`` in place of the days that it covers.

    Rows with unusable keys are published beside it as ``fact_quarantine``, with their problems.
    """
    seen = snapshots.current(spark, warehouse_dir)
    dims = stored_dimensions(spark, warehouse_dir, seen, dims)
    repaired = fact_repair.repaired_fact(fact, dims)
    load, rows = _write_checked(spark, repaired, dims, warehouse_dir)
    written = _all_loads(spark, warehouse_dir).where(F.col("load") == load)
    days = written.groupBy("date_key").agg(F.sum("number_of_ad").alias("listings")).select(
        "date_key", "listings", F.lit(None).cast("decimal(38,0)").alias("checksum"), F.lit(load).alias("load"))
    others = _loaded_days(spark, warehouse_dir, seen).join(fact.select("date_key").distinct(), "date_key", "left_anti")
    folders = snapshots.stage(warehouse_dir, {LOADED_DAYS: others.unionByName(days).coalesce(1),
                                              QUARANTINE: fact_repair.unusable_rows(fact, dims)})
    version = snapshots.publish(spark, warehouse_dir, seen, folders)
    return {"rows": rows, "quarantined": snapshots.read(spark, warehouse_dir, version, QUARANTINE).count()}


# ---- the nightly run ------------------------------------------------------

def enlarge_store(clean: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The clean store with new rows appended in its own layout (times stored as doubles)."""
    have = set(new_rows.columns)
    cast = new_rows.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in clean.schema.fields])
    return clean.unionByName(cast)


def nightly_fact(raw: DataFrame, lookups: Mapping[str, DataFrame], clean: DataFrame, category_info: DataFrame,
                 region_dim: DataFrame) -> DataFrame:
    """The daily fact over the clean store after this night's clean rows are added."""
    return daily_fact(enlarge_store(clean, clean_all_kinds(raw, lookups, clean)), category_info, region_dim)


def run_nightly_load(spark: SparkSession, raw: DataFrame, lookups: Mapping[str, DataFrame], clean: DataFrame,
                     category_info: DataFrame, region_dim: DataFrame, out_dir: str, run_id: str) -> dict:
    """Clean new raw ads into the store, quarantine rejects, then bring the fact up to date with it.

    The store is ``clean`` plus every batch under ``<out_dir>/clean_batches``.  A
    run writes its batch, rejects and the fact, then records itself as done.  A
    restart with the same ``run_id`` recomputes the batch against the store
    without that batch and replaces it, so it gives the same store and fact.
    """
    batches_dir = f"{out_dir}/clean_batches"
    done = stores.read_marker(spark, f"{out_dir}/_runs/{run_id}")
    if done:
        return done
    earlier = stores.read_batches(spark, batches_dir, clean)
    store = clean
    if earlier is not None:
        store = enlarge_store(clean, earlier.where(F.col("batch_id") != run_id).drop("batch_id"))
    new_rows = clean_all_kinds(raw, lookups, store)
    stores.replace_partitions(enlarge_store(clean.limit(0), new_rows).withColumn("batch_id", F.lit(run_id)), batches_dir,
                              stores.BATCH_PARTITIONS)
    rejects = document_rejects(raw, lookups).withColumn("batch_id", F.lit(run_id))
    stores.replace_partitions(rejects, f"{out_dir}/quarantine", stores.BATCH_PARTITIONS)
    written = stores.read_batches(spark, batches_dir, clean)
    full = enlarge_store(clean, written.drop("batch_id")) if written is not None else clean
    load_changed_days(spark, full, category_info, region_dim, out_dir, wait_for_all=False)
    rows = written.where(F.col("batch_id") == run_id).count() if written is not None else 0
    report = {"run_id": run_id, "clean_rows": rows}
    stores.write_marker(spark, f"{out_dir}/_runs/{run_id}", report)
    return report
