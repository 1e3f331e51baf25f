"""Missed ads, recovered wards and the dashboard cube."""

import datetime as dt
import json
import re
import tempfile
import unicodedata
from collections import defaultdict

import pytest

from estatelake import jobs
from estatelake.operators import cube
from estatelake.sources.tables import read_table
from tests import plain_cleaner
from tests.conftest import assert_same_rows, duckdb_rows


def _inputs(spark, base):
    lookups = {c: read_table(spark, base, f"{c}_info") for c in ("ward", "area", "region", "category")}
    return read_table(spark, base, "raw_ads"), lookups, read_table(spark, base, "clean_listings")


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_missed_ads_match_a_plain_search(spark, request, tables):
    base = request.getfixturevalue(tables)
    look, best = plain_cleaner.lookups(base), {}
    for deal, kind, text in duckdb_rows(base, "SELECT deal, kind, doc FROM raw_ads"):
        doc = json.loads(text)
        if not plain_cleaner.rejects(doc, kind, look):
            ad, version, time = (plain_cleaner.typed(doc.get(f), f, "long") or 0 for f in ("ad_id", "list_id", "list_time"))
            best[deal, kind, ad] = max(best.get((deal, kind, ad), (time, version)), (time, version))
    stored = set(duckdb_rows(base, "SELECT deal, kind, ad_id, list_id FROM clean_listings"))
    marks = {feed: plain_cleaner.clean_watermark(base, *feed) for feed in {b[:2] for b in best}}
    want = []
    for (deal, kind, ad), (time, version) in best.items():
        date = str(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=time // 1000, hours=7))
        if date <= marks[deal, kind] and (deal, kind, ad, version) not in stored:
            want.append((deal, kind, ad, version, time, date))
    assert want
    assert_same_rows(jobs.backfill_missed_ads(spark, base).collect(), want)


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_recovered_wards_match_a_plain_search(spark, request, tables):
    base = request.getfixturevalue(tables)
    listed = {w for w, in duckdb_rows(base, "SELECT ward FROM ward_info") if w is not None}
    docs, tied = {}, defaultdict(set)
    for doc_id, text in duckdb_rows(base, "SELECT doc_id, doc FROM raw_ads"):
        doc = json.loads(text)
        area, ward = (plain_cleaner.typed(doc.get(f), f, "int") for f in ("area", "ward"))
        name = doc.get("ward_name")
        pair = None
        if area is not None and name is not None:
            pair = area, re.sub(r"\s+", " ", unicodedata.normalize("NFC", name)).strip().lower()
        docs[doc_id] = area, ward, name, pair
        if ward in listed and pair:
            tied[pair].add(ward)
    want = [(i, area, ward, name, min(tied[pair]) if pair and len(tied[pair]) == 1 else None)
            for i, (area, ward, name, pair) in docs.items() if ward not in listed]
    got = jobs.recover_missing_wards(spark, base).drop("deal", "kind").collect()
    assert any(r.recovered_ward for r in got)
    assert_same_rows(got, want)


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_cube_matches_sql_and_adds_up(spark, request, tables):
    base = request.getfixturevalue(tables)
    got = jobs.dashboard_cube(spark, base).collect()
    assert_same_rows(got, duckdb_rows(base, cube.DASHBOARD_CUBE_SQL))
    totals = defaultdict(int)
    for r in got:
        totals[r.totalled] += r.number_of_ad
    assert len(totals) == 16 and len(set(totals.values())) == 1
