"""Exact medians of groups with many equal values."""

from statistics import median

from pyspark.sql import functions as F

from estatelake.operators.ordered import exact_median


def test_medians_of_mostly_equal_values(spark):
    groups = {"one": [3.5], "even": [1.0, 2.0], "ties": [7.0] * 5000 + [1.0, 9.0], "halves": [0.0] * 500 + [1.0] * 500,
              "spread": [float(i * i % 997) for i in range(2000)]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs] + [("ties", None), ("none", None)], "g string, v double")
    got = exact_median(rows, ["g"], "v")
    assert {r.g: (r.n, r["median"]) for r in got.collect()} == {g: (len(v), median(v)) for g, v in groups.items()}
    # What is sorted for ranking has a row for each different value.
    assert "_c" in got._jdf.queryExecution().optimizedPlan().toString()
    assert exact_median(rows.where(F.lit(False)), ["g"], "v").isEmpty()


def test_medians_need_no_memory_for_a_groups_values(spark):
    groups = {"signs": [-5.0, -0.001, 0.0, 2e-300, 7.0, 1e300], "close": [40 + i / 1e6 for i in range(999)],
              "below": [-float(i) for i in range(100)], "endless": [1.0, float("inf"), float("inf")]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    got = exact_median(rows, ["g"], "v")
    assert {r.g: r["median"] for r in got.collect()} == {g: median(v) for g, v in groups.items()}
    # Sketches and collected values stay in memory; counts and sorted rows can be spilled.
    assert "ObjectHashAggregate" not in got._jdf.queryExecution().executedPlan().toString()
