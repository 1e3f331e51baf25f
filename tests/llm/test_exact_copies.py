import hashlib
import re

import pytest

from estatelake.llm import exact_copies

SCHEMA = "doc_id long, text string, kept string, bits int"


def by_hand(rows):
    groups = {}
    for i, text, *_ in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(hashlib.sha256(bare.encode()).hexdigest(), []).append((-len(text or ""), i is None, i or 0, i))
    return {key: (min(found)[3], len(found)) for key, found in groups.items()}


@pytest.mark.parametrize("max_cells", [exact_copies.MAX_CELLS, 64])
def test_groups_equal_a_plain_grouping_even_when_the_filter_is_full(spark, max_cells):
    rows = [(i, f"text {i % 40}" + " " * (i % 7), "x", 1) for i in range(400)]
    rows += [(1000 + i, "the same everywhere", None, None) for i in range(300)]
    rows += [(2000, None, None, 1), (2001, "", None, 1), (2002, " \t\n\x0b\x0c\r", None, 1), (2003, " ", None, 1),
             (2004, "ä ö", None, 1), (None, "äö", None, 1), (2005, "only " * 50_000, None, 1)]
    got = exact_copies.mark_exact_copies(spark.createDataFrame(rows, SCHEMA), max_cells).collect()
    want = by_hand(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.keep_id, r.group_size) == want[r.text_sha256]
        assert r.kept == (r.doc_id == r.keep_id)


def test_empty_table(spark):
    assert exact_copies.mark_exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_maybe_repeated_rows_are_shuffled(spark):
    docs = spark.createDataFrame([(i, f"text {i}", None, 1) for i in range(2000)], SCHEMA)
    keyed = docs.selectExpr("xxhash64(text) AS k")
    cells = 1 << 15
    tested = exact_copies.maybe_repeated(keyed, "k", exact_copies.repeated_cells(keyed, "k", cells), cells, "maybe")
    assert tested.where("maybe").count() < 100
