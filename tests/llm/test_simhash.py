"""SimHash fingerprints and their components against plain versions that compare all pairs."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from estatelake.llm import simhash


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """The smallest reachable id of each ``id, fingerprint``, by comparing all pairs."""
    name = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 2 and name[a] < name[b]:
                    name[b], changed = name[a], True
    return name


def test_fingerprints_and_components_of_texts(spark):
    # Invented texts: near copies of one text, and odd rows.
    rng = random.Random(3)
    words = [rng.choice("AbcdÉfgh") + str(rng.randrange(400)) for _ in range(300)]
    texts = [None, "", " \t\n", "one", "One", "two words", "a b c", "A b c", "x y z " * 40000, " ".join(words)]
    for i in range(40):
        copy = list(words)
        copy[rng.randrange(300)] = f"new{i}"
        texts.append("\r\n".join(copy))
    rows = list(enumerate(texts, 10))
    docs = spark.createDataFrame([(i, t, "made up") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = simhash.linked_copies(docs.repartition(3)).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    assert {(r.doc_id, r.fingerprint % 2 ** 64) for r in got} == set(prints)
    assert {r.doc_id: r.component_id for r in got} == plain_components(prints)
    assert len({r.component_id for r in got}) < 20 and len(got) == len(rows)


def test_links_reach_all_pairs_two_bits_apart(spark):
    # Fingerprints in a crowd that differ in few bits, some beyond the sign bit, and lone ones.
    rng = random.Random(5)
    crowd = {rng.getrandbits(64) for _ in range(50)}
    centre = rng.getrandbits(64)
    for _ in range(300):
        crowd.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))))
    prints = [(i, p) for i, p in enumerate(sorted(crowd))]
    signed = [((p + 2 ** 63) % 2 ** 64 - 2 ** 63,) for _, p in prints]
    links = simhash.links(spark.createDataFrame(signed, "fingerprint long")).collect()
    assert all(((r.a ^ r.b) % 2 ** 64).bit_count() <= 2 for r in links)
    name = {s[0]: i for i, s in enumerate(signed)}
    changed = True
    while changed:
        changed = False
        for r in links:
            low = min(name[r.a], name[r.b])
            changed |= name[r.a] != low or name[r.b] != low
            name[r.a] = name[r.b] = low
    assert [name[s[0]] for s in signed] == list(plain_components(prints).values())


def test_rows_without_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b c d"), (None, None), (4, "a b c d"), (4, "a b c d")], schema)
    got = simhash.linked_copies(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == [(4, 4), (4, 4), (None, 4), (None, None)]
    assert simhash.linked_copies(docs.where(F.lit(False))).count() == 0
