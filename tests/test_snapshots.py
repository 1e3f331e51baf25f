"""Tables published together: all or nothing, one load at a time."""

import os
import tempfile

import pytest

from estatelake.sources import snapshots


def _values(spark, base, table):
    found = snapshots.read(spark, base, snapshots.current(spark, base), table)
    return None if found is None else sorted(r[0] for r in found.collect())


def test_tables_change_together(spark):
    base = tempfile.mkdtemp(prefix="published-")
    assert snapshots.current(spark, base) == snapshots.Version() and _values(spark, base, "a") is None
    first = snapshots.publish(spark, base, snapshots.current(spark, base), snapshots.stage(
        base, {"a": spark.range(2), "b": spark.range(3)}), {"day": "1"})
    old = snapshots.read(spark, base, first, "a")
    staged = snapshots.stage(base, {"a": old.union(spark.range(5, 6))})
    assert _values(spark, base, "a") == [0, 1]  # staged only
    snapshots.publish(spark, base, first, staged)
    assert _values(spark, base, "a") == [0, 1, 5] and _values(spark, base, "b") == [0, 1, 2]
    assert snapshots.current(spark, base).notes == {"day": "1"} and old.count() == 2


def test_a_load_cannot_undo_another(spark):
    base = tempfile.mkdtemp(prefix="published-")
    seen = snapshots.current(spark, base)
    snapshots.publish(spark, base, seen, snapshots.stage(base, {"a": spark.range(2)}))
    with pytest.raises(snapshots.PublishedByAnother):
        snapshots.publish(spark, base, seen, snapshots.stage(base, {"a": spark.range(9)}))
    assert _values(spark, base, "a") == [0, 1]


def test_a_list_not_finished_is_passed_over(spark):
    base = tempfile.mkdtemp(prefix="published-")
    snapshots.publish(spark, base, snapshots.current(spark, base), snapshots.stage(base, {"a": spark.range(2)}))
    with open(os.path.join(base, snapshots.VERSIONS_DIR, ".f00d"), "w") as out:
        out.write('{"folders": {"a"')
    assert _values(spark, base, "a") == [0, 1]
    assert snapshots.publish(spark, base, snapshots.current(spark, base), {}).number == 2
