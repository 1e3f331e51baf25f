"""Account and text jobs against brute-force versions computed in plain Python."""

import itertools
import json
import re
import unicodedata
from collections import defaultdict

from estatelake import jobs
from tests.conftest import duckdb_rows


def _shingles(body, size=5):
    toks = body.lower().split()
    if len(toks) < size:
        return None
    return {" ".join(toks[i:i + size]) for i in range(len(toks) - size + 1)}


def test_near_duplicates_against_all_pairs(spark, medium):
    rows = duckdb_rows(medium, "SELECT DISTINCT ON (list_id) list_id, account_id, body FROM clean_listings")
    sets = [(lid, acc, _shingles(body)) for lid, acc, body in rows if _shingles(body)]
    truth = {}
    for (la, aa, sa), (lb, ab, sb) in itertools.combinations(sets, 2):
        if aa == ab:
            continue
        sim = len(sa & sb) / len(sa | sb)
        if sim >= 0.7:
            truth[tuple(sorted((la, lb)))] = sim
    got = {(r["list_id_a"], r["list_id_b"]): r["similarity"] for r in jobs.near_duplicate_listings(spark, medium).collect()}
    true_pairs = {k for k, v in truth.items() if v >= 0.8}
    assert len(true_pairs & set(got)) >= 0.9 * len(true_pairs)
    for pair, sim in got.items():
        assert pair[0] < pair[1]
        assert pair in truth and abs(truth[pair] - sim) <= 0.05



def test_near_duplicates_with_a_hot_text_family(spark):
    """Invented ads: a third are small edits of one text, others differ in length or are too short."""
    import random
    from estatelake.operators.accounts import near_duplicate_pairs
    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(400)]
    base = [rnd.choice(vocab) for _ in range(200)]
    rows = []
    for i in range(40):
        words = list(base)
        words[rnd.randrange(200)] = rnd.choice(vocab)
        rows.append((i, i % 13, " ".join(words)))
    rows.append((40, 99, " ".join(base[:100])))                 # half the base text: similarity below 0.8
    rows.append((41, 98, " ".join(base + base[:3])))            # a little longer than the base
    for i in range(42, 110):
        rows.append((i, 200 + i, " ".join(rnd.choice(vocab) for _ in range(rnd.randint(5, 80)))))
    rows += [(110, 1, "too short to shingle"), (111, 2, None), (112, 3, ""), (0, 0, rows[0][2])]
    df = spark.createDataFrame(rows, "list_id bigint, account_id bigint, body string")
    got = {(r["list_id_a"], r["list_id_b"]): r["similarity"] for r in near_duplicate_pairs(df).collect()}
    sets = {lid: (acc, _shingles(body)) for lid, acc, body in rows if body and _shingles(body)}
    truth = {}
    for (la, (aa, sa)), (lb, (ab, sb)) in itertools.combinations(sorted(sets.items()), 2):
        sim = len(sa & sb) / len(sa | sb)
        if aa != ab and sim >= 0.7:
            truth[(la, lb)] = sim
    true_pairs = {k for k, v in truth.items() if v >= 0.8}
    assert len(true_pairs) > 500
    assert len(true_pairs & set(got)) >= 0.9 * len(true_pairs)
    for pair, sim in got.items():
        assert pair in truth and abs(truth[pair] - sim) <= 0.05


def _normal(body):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", body.lower())).strip()


def test_shared_text_groups_against_union_find(spark, medium):
    rows = duckdb_rows(medium, "SELECT account_id, body FROM clean_listings")
    by_text = defaultdict(set)
    for acc, body in rows:
        text = _normal(body)
        if len(text) >= 50:
            by_text[text].add(acc)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for accs in by_text.values():
        accs = sorted(accs)
        for a in accs:
            find(a)
        for a in accs[1:]:
            ra, rb = find(accs[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in parent:
        groups[find(a)].append(a)
    want = {a: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for a in g}
    got = {r["account_id"]: (r["group_id"], r["group_size"]) for r in jobs.shared_text_account_groups(spark, medium).collect()}
    assert got == want



def test_shared_text_groups_follow_a_long_chain(spark):
    """Invented ads: account i shares one description with account i + 1, a path longer than 50 hops."""
    from estatelake.operators.accounts import shared_text_groups
    n = 56
    rows = []
    for i in range(n - 1):
        body = f"Spacious flat near the river, listing text number {i} shared by two accounts"
        rows += [(i, body), (i + 1, body)]
    rows += [(900, "short"), (901, None)]
    df = spark.createDataFrame(rows, "account_id bigint, body string")
    got = {r["account_id"]: (r["group_id"], r["group_size"]) for r in shared_text_groups(df).collect()}
    assert got == {a: (0, n) for a in range(n)}


def test_posting_sessions_against_sorted_scan(spark, medium):
    rows = duckdb_rows(medium, "SELECT doc FROM raw_ads")
    first = {}
    for (doc,) in rows:
        d = json.loads(doc)
        acc, lid, t = d.get("account_id"), d.get("list_id"), d.get("list_time")
        if not all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in (acc, lid, t)):
            continue
        key = (int(acc), int(lid))
        first[key] = min(first.get(key, int(t)), int(t))
    per_acc = defaultdict(list)
    for (acc, lid), t in first.items():
        per_acc[acc].append((t, lid))
    want = set()
    for acc, posts in per_acc.items():
        posts.sort()
        start, end, n = posts[0][0], posts[0][0], 1
        for t, _ in posts[1:]:
            if t - end > 30 * 60_000:
                want.add((acc, start, end, n))
                start, n = t, 0
            end, n = t, n + 1
        want.add((acc, start, end, n))
    got = {(r["account_id"], r["session_start"], r["session_end"], r["postings"])
           for r in jobs.account_posting_sessions(spark, medium).collect()}
    assert got == want
