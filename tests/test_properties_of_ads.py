"""Properties behind ads against a comparison of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from estatelake import jobs
from estatelake.operators import components, properties
from tests.conftest import assert_same_rows, duckdb_rows


def plain_properties(rows):
    """From ``deal, kind, ad_id, account_id, ward, size, body`` rows, by comparing all of one spot."""
    name, spots = {}, {}
    for deal, kind, ad, _, ward, size, body in rows:
        name[deal, kind, ad] = ad
        words = body.lower().split()
        if 0 < size < float("inf") and len(words) >= 5:
            spots.setdefault((deal, kind, ward, size), []).append((ad, {tuple(words[i:i + 5]) for i in range(len(words) - 4)}))
    links = [(spot[0], spot[1], a, b) for spot, texts in spots.items() for i, (a, s) in enumerate(texts) for b, t in texts[:i]
             if a != b and len(s & t) / len(s | t) >= 0.8]
    changed = True
    while changed:
        changed = False
        for deal, kind, a, b in links:
            low = min(name[deal, kind, a], name[deal, kind, b])
            changed |= name[deal, kind, a] != low or name[deal, kind, b] != low
            name[deal, kind, a] = name[deal, kind, b] = low
    ads, accounts = {}, {}
    for deal, kind, ad, account, *_ in rows:
        key = deal, kind, name[deal, kind, ad]
        ads.setdefault(key, set()).add(ad)
        accounts.setdefault(key, set()).add(account)
    return [(*ad, p, len(ads[*ad[:2], p]), len(accounts[*ad[:2], p])) for ad, p in name.items()]


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_properties_match_all_pairs(spark, request, tables):
    base = request.getfixturevalue(tables)
    rows = duckdb_rows(base, "SELECT deal, kind, ad_id, account_id, ward, size, body FROM clean_listings")
    got = jobs.identify_properties(spark, base).collect()
    assert any(r.ads > 1 for r in got)
    assert_same_rows(got, plain_properties(rows))


def test_a_crowd_of_near_copies_at_one_spot(spark):
    # Invented descriptions: edited copies of one text, some too far from the others, and lone ones.
    rng = random.Random(8)
    text, rows = [f"w{i}" for i in range(60)], []
    for ad in range(150):
        words = [f"v{rng.randrange(9)}" for _ in range(rng.randrange(9))] if ad % 10 == 0 else list(text)
        for _ in range(rng.randrange(5) if words else 0):
            words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
        rows.append(("sell", "house", ad, ad % 7, 3, 50.0, " ".join(words)))
    clean = spark.createDataFrame(rows, "deal string, kind string, ad_id long, account_id long, ward int, size double, body string")
    assert_same_rows(properties.identified_properties(clean).collect(), plain_properties(rows))


def test_a_long_chain_is_one_group(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a long, b long")
    got = {r.node: r.group for r in components.connected_groups(edges).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_each_text_is_compared_once(spark, monkeypatch):
    """Copies that differ in white space and capitals are one text of a spot, and bodies aren't carried along."""
    seen = []
    monkeypatch.setattr(properties, "similar_texts", lambda texts, similarity: seen.append(texts) or texts.select(
        F.col("text").alias("x"), F.col("text").alias("y")))
    rows = [("sell", "house", i, i, 1, 50.0, body) for i, body in enumerate(["a b c d e f", "A  b c\nd e f ", "a b c d e g", "a b"])]
    clean = spark.createDataFrame(rows, "deal string, kind string, ad_id long, account_id long, ward int, size double, body string")
    got = properties.identified_properties(clean)
    assert [r.property_id for r in got.orderBy("ad_id").collect()] == [0, 0, 2, 3]
    assert seen[0].count() == 2 and set(seen[0].columns) == {"text", "first", "deal", "kind", "spot", "sh", "n"}
