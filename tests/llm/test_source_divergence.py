"""Divergences against a plain version, and transducers against sorted lists."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import floor

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estatelake.llm import source_divergence, tables
from estatelake.llm.vocabulary import Transducer

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows):
    """All ranked rows, by counting in dictionaries and dividing fractions."""
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = sorted((t for t, n in docs[lang].items() if n >= 3), key=str.encode)
        whole = sum((counts[lang, s] for s in sources), Counter())

        def share(found):
            total = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + floor(Fraction(10 ** 9 * (found[t] + 1), total)) for t in kept}

        q, p = share(whole), {s: share(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources - {s}]
            terms = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(found, 1)
                        if part == "pair" or rank <= 200}
    return out


def test_divergences_match_the_plain_version(spark, monkeypatch):
    # Invented words; small parts, so that a language has several.
    monkeypatch.setattr(source_divergence, "PART", 50)
    monkeypatch.setattr(source_divergence, "SECTION", 120)
    monkeypatch.setattr(source_divergence, "SECTION", 120)
    monkeypatch.setattr(source_divergence, "HELD", 200)
    rng = random.Random(2)
    words = ["".join(rng.choices("abÀéZzß中文\U0001f600", k=rng.randrange(1, 5))) for _ in range(900)]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", None]),
             rng.choice([" ", "-", "3", "\n"]).join(rng.choices(words, k=rng.randrange(60)))) for _ in range(300)]
    rows += [("xx", "a", "Alone"), ("xx", "b", None), ("en", "no words", "12 34!"), ("en", "a", "word " * 50_000)]
    docs = spark.createDataFrame([(*r, "made up") for r in rows], "lang string, source string, text string, part string")
    got = source_divergence.divergences(docs.repartition(6)).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain(rows)
    assert source_divergence.divergences(docs.where(F.lit(False))).count() == 0


def test_odd_rows_match_the_plain_version(spark, odd):
    rows = [tuple(r) for r in tables.read(spark, odd, "documents").select("lang", "source", "text").collect()]
    assert set(map(tuple, source_divergence.source_divergences(spark, odd).collect())) == plain(rows)


@given(st.sets(st.text("abcé", max_size=6)))
def test_transducers_give_places_in_order(terms):
    held = sorted(t.encode() for t in terms)
    made = Transducer.of(held)
    assert list(made.terms()) == held
    asked = [t for t in held if t] + [b"abcabcabc", b"zz"]
    assert made.places(b" ".join(asked)).tolist() == [held.index(t) if t in held else -1 for t in asked]


def test_endings_are_shared():
    made = Transducer.of(sorted(a + b for a in (b"a", b"b", b"c") for b in (b"ing", b"ings", b"s")))
    assert len(made.ends) == 6


def test_shares_of_large_counts_are_exact():
    count, total, terms = 10 ** 13, 3 * 10 ** 13 + 7, 10 ** 9
    import numpy as np
    assert source_divergence.shares(np.array([count]), total, terms)[0] == 1 + 10 ** 9 * (count + 1) // (total + terms)
