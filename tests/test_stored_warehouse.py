"""Stored dimensions and facts: updates, the integrity report and the repair."""

import tempfile

import pytest

from estatelake import jobs
from estatelake.operators import checks, dimensions, fact_repair, watermarks
from estatelake.plans import warehouse
from estatelake.sources import snapshots
from estatelake.sources.tables import TABLE_SCHEMAS, read_table
from tests.conftest import assert_same_rows, duckdb_rows

REPORTS = {
    "update_dimensions": dimensions.UPDATE_DIMENSIONS_SQL,
    "fact_integrity_report": checks.FACT_INTEGRITY_SQL,
    "fact_watermark": watermarks.FACT_WATERMARK_SQL,
    "repair_market_fact": fact_repair.REPAIRED_FACT_SQL,
}


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_reports_match_sql(spark, request, name, tables):
    base = request.getfixturevalue(tables)
    got = getattr(jobs, name)(spark, base).collect()
    assert got
    assert_same_rows(got, duckdb_rows(base, REPORTS[name]))


def _dims(spark, base):
    return {name: read_table(spark, base, name) for name in dimensions.DIMENSION_KEYS}


def test_new_members_reach_the_stored_dimensions_once(spark, medium):
    out = tempfile.mkdtemp(prefix="warehouse-")
    clean, cat = read_table(spark, medium, "clean_listings"), read_table(spark, medium, "category_info")
    given = _dims(spark, medium)
    added = warehouse.run_update_dimensions(spark, clean, cat, out, given).collect()
    assert_same_rows(added, jobs.update_dimensions(spark, medium).collect())
    stored = warehouse.stored_dimensions(spark, out, snapshots.current(spark, out))
    assert sum(stored[n].count() - given[n].count() for n in given) == len(added) > 0
    for name in given:
        assert given[name].exceptAll(stored[name]).isEmpty()
    assert warehouse.run_update_dimensions(spark, clean, cat, out).isEmpty()


def test_dimensions_are_built_where_none_are_stored(spark, small):
    out = tempfile.mkdtemp(prefix="warehouse-")
    clean, cat = read_table(spark, small, "clean_listings"), read_table(spark, small, "category_info")
    warehouse.run_update_dimensions(spark, clean, cat, out)
    stored = warehouse.stored_dimensions(spark, out, snapshots.current(spark, out))
    assert_same_rows(stored["date_dim"].collect(), dimensions.date_dim(clean).collect())
    assert_same_rows(stored["property_type_dim"].collect(), dimensions.property_dim(cat).collect())
    assert stored["region_dim"].count() == clean.select("region_name", "area_name", "ward_name").distinct().count()


def test_every_problem_of_a_key_is_reported(spark):
    # Invented keys: one sound, the others wrong in one way or several.
    dims = {"date_dim": "(20240101)", "type_dim": "(1)", "region_dim": "(7)", "property_type_dim": "(1010, 2)"}
    dims = {n: spark.sql(f"SELECT * FROM VALUES {v} AS t({', '.join(dimensions.DIMENSION_KEYS[n])})") for n, v in dims.items()}
    keys = [(1010, 2, 1, 7, 20240101), (1010, 2, 1, 8, 20240101), (1010, 2, 1, 8, 20240101), (1010, 3, 2, 9, 20300101),
            (None, 2, 1, 7, 20240102), (None, 2, 1, 7, 20240102)]
    fact = spark.createDataFrame([(i, *k, 1, 1.0, 1.0, 1.0) for i, k in enumerate(keys)], TABLE_SCHEMAS["market_fact"])
    found = {}
    for r in checks.fact_integrity(fact, dims).collect():
        found.setdefault(tuple(r)[1:], set()).add(r.problem)
    assert found == {
        (1010, 2, 1, 8, 20240101, 2): {"repeated_key", "missing_place"},
        (1010, 3, 2, 9, 20300101, 1): {"missing_date", "missing_deal", "missing_place", "missing_property"},
        (None, 2, 1, 7, 20240102, 2): {"null_key", "missing_date"}}


def test_repair_replaces_the_fact_and_keeps_what_it_left_out(spark, medium):
    out = tempfile.mkdtemp(prefix="warehouse-")
    fact, dims = read_table(spark, medium, "market_fact"), _dims(spark, medium)
    first = warehouse.run_repair_fact(spark, fact, dims, out)
    repaired = warehouse.read_fact(spark, out)
    assert_same_rows(repaired.collect(), jobs.repair_market_fact(spark, medium).collect())
    assert checks.fact_integrity(repaired, dims).isEmpty()
    left_out = snapshots.read(spark, out, snapshots.current(spark, out), warehouse.QUARANTINE)
    assert left_out.count() == first["quarantined"] > 0 and left_out.where("size(problems) = 0").isEmpty()
    before = repaired.collect()
    again = warehouse.run_repair_fact(spark, repaired, dims, out)
    assert again == {"rows": first["rows"], "quarantined": 0}
    assert_same_rows(warehouse.read_fact(spark, out).collect(), before)
    # Days repaired from elsewhere stay when the clean store is loaded beside them.
    clean, cat = read_table(spark, medium, "clean_listings"), read_table(spark, medium, "category_info")
    report = warehouse.run_refresh(spark, clean, cat, dims["region_dim"], out)
    assert warehouse.read_fact(spark, out).count() == len(before) + report["rows"] > len(before)
