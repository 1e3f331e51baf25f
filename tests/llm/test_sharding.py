import zlib
from dataclasses import replace

from estatelake.llm import sharding

SCHEMA = "doc_id long, text string, slot string"


def place(spark, shards, rows=4000):
    out = sharding.with_shard(spark.range(rows), "id", shards, "shard").collect()
    return {r.id: r.shard for r in out}


def test_a_new_shard_takes_rows_only_into_itself(spark):
    for count in (16, 17):
        old, new = place(spark, sharding.layout(count)), place(spark, sharding.layout(count + 1))
        moved = [new[i] for i in old if old[i] != new[i]]
        assert set(moved) == {count} and len(moved) < 2 * len(old) / count


def test_a_changed_weight_moves_rows_only_by_its_own_subtree(spark):
    old = sharding.layout(16)
    new = [replace(s, weight=3.0) if s.number == 5 else s for s in old]
    a, b = place(spark, old), place(spark, new)
    for i in a:
        if a[i] != b[i]:  # into the rack of shard 5, or its region, from outside; inside a subtree only to shard 5
            assert old[b[i]].region == old[5].region
            if old[a[i]].region == old[5].region:
                assert old[b[i]].rack == old[5].rack
            if old[a[i]].rack == old[5].rack:
                assert b[i] == 5


def test_shares_follow_weights(spark):
    shards = [sharding.Shard(0, "a", "x", 1.0), sharding.Shard(1, "a", "x", 3.0), sharding.Shard(2, "b", "y", 4.0),
              sharding.Shard(3, "c", "y", 0.0)]
    got = list(place(spark, shards, 8000).values())
    assert [round(got.count(i) / len(got), 1) for i in range(4)] == [0.1, 0.4, 0.5, 0.0]


def test_slots_sizes_and_odd_rows(spark):
    rows = [(i, f"téxt {i}", None) for i in range(500)] + [(7, None, "a"), (7, None, "a"), (None, "", "b"), (8, "x" * 300_000, "")]
    got = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), sharding.layout(16)).collect()
    assert len(got) == len(rows)
    for shard in range(16):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    for r in got:
        raw = (r.text or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    assert len({r.shard for r in got if r.doc_id == 7}) == 1
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA), sharding.layout(16)).count() == 0
