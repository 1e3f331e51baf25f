"""Clean jobs against a plain-Python cleaner, plus the golden rules on invented rows."""

import json
import math

import pytest

from estatelake import jobs
from estatelake.specs import kind_fields
from tests import plain_cleaner


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, str) and isinstance(b, str) and a.startswith(("[", "{")):
        return json.loads(a) == json.loads(b)
    return a == b


@pytest.mark.parametrize("kind", ["apartment", "house", "office", "land"])
@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_clean_kind_matches_plain_cleaner(spark, request, kind, scale):
    base = request.getfixturevalue(scale)
    got = {(r["deal"], r["ad_id"]): r.asDict() for r in getattr(jobs, f"clean_{kind}_feeds")(spark, base).collect()}
    want = plain_cleaner.clean_kind(base, kind)
    assert set(got) == set(want)
    for key, row in want.items():
        for name, _ in kind_fields(kind):
            assert _same(got[key][name], row[name]), (key, name, got[key][name], row[name])


def test_rejects_match_plain_cleaner(spark, medium):
    got = {r["doc_id"]: r["reason"] for r in jobs.clean_rejects(spark, medium).collect()}
    look = plain_cleaner.lookups(medium)
    want = {}
    for doc_id, kind, doc in plain_cleaner._rows(medium, "SELECT doc_id, kind, doc FROM raw_ads"):
        reason = plain_cleaner.rejects(json.loads(doc), kind, look)
        if reason:
            want[doc_id] = reason
    assert got == want


def test_reconciliation_adds_up(spark, odd):
    rows = jobs.clean_reconciliation(spark, odd).collect()
    total = plain_cleaner._rows(odd, "SELECT count(*) FROM raw_ads")[0][0]
    assert sum(r["documents"] for r in rows) == total
    for r in rows:
        assert r["documents"] == r["rejected"] + r["superseded"] + r["kept"]
        assert min(r["rejected"], r["superseded"], r["kept"]) >= 0
