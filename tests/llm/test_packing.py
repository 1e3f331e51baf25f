import os
import random
import zlib
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from estatelake.llm import packing

SCHEMA = "doc_id long, text string, offset string"


def places(counts, size):
    """Every piece's (sequence, offset, length), written out from the plan."""
    runs, sequences = packing.plan_packing(counts, size)
    seen, out = {}, {}
    for r in runs:
        for slot in range(r.first, r.last):
            assert seen.setdefault((r.length, slot), r) is r
            step = slot - r.first
            out.setdefault(r.sequence + step // r.each, []).append((r.offset + step % r.each * r.length, r.length))
    assert len(seen) == sum(counts.values()) and len(out) == sequences
    for parts in out.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    return sequences


def fewest(items, size):
    best = len(items)

    def go(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for room in sorted(set(bins)):
            if room >= items[i]:
                rest = list(bins)
                rest.remove(room)
                go(i + 1, rest + [room - items[i]])
        go(i + 1, bins + [size - items[i]])

    go(0, [])
    return best


def lower_bound(counts, size):
    """Pieces above half a sequence need one each; what fits beside them limits how much the others can share."""
    bounds = []
    for small in range(size // 2 + 1):
        alone = sum(c for n, c in counts.items() if n > size - small)
        half = [(n, c) for n, c in counts.items() if size / 2 < n <= size - small]
        rest = sum(n * c for n, c in counts.items() if small <= n <= size / 2)
        beside = sum((size - n) * c for n, c in half)
        bounds.append(alone + sum(c for _, c in half) + max(0, -(-(rest - beside) // size)))
    return max(bounds)


def test_plans_are_gapless_and_nearly_fewest():
    rng = random.Random(5)
    over = 0
    for _ in range(150):
        items = sorted((rng.randint(1, 20) for _ in range(9)), reverse=True)
        got = places({n: items.count(n) for n in set(items)}, 20)
        over += got - fewest(items, 20)
    assert 0 <= over <= 3
    many = {n: rng.randint(0, 5000) for n in range(1, 2049)}
    assert len(packing.plan_packing(many)[0]) < 20_000


@pytest.mark.xfail(strict=True, reason="best fit needs up to 0.3 % more sequences than the bound on some of these histograms")
def test_random_histograms_come_within_a_thousandth_of_the_bound():
    for seed in range(12):
        rng = random.Random(seed)
        many = {n: rng.randint(0, 5000) for n in range(1, 2049)}
        assert packing.plan_packing(many)[1] <= lower_bound(many, 2048) * 1.001


def test_the_reduction_alone_is_never_worse_than_the_fewest():
    for items in combinations_with_replacement(range(5, 13), 5):
        plan = packing._Plan({n: items.count(n) for n in set(items)}, 12)
        plan.reduce()
        rest = [n for n, c in plan.left.items() for _ in range(c)]
        assert plan.sequences + fewest(sorted(rest, reverse=True), 12) == fewest(sorted(items, reverse=True), 12)


def test_round_trip_of_odd_texts(spark):
    texts = ["", None, "one", "<|endoftext|> is text", "before  <|endoftext|>\n<|endoftext|> after", " \n\t ", "é" * 9000, "a b " * 6000, "it's 42 ünïts!"] * 2
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "no id", "x")], SCHEMA)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack_documents(docs).collect()
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        parts = sorted((r.piece, r.start, r.length) for r in packed if r.doc_id == i)
        assert sum(p[2] for p in set(parts)) == len(ids) and all(p[2] == 2048 for p in parts[1:] if p[0])
        if len(ids) <= 2048:
            assert {r.ids_crc32 for r in packed if r.doc_id == i} == {zlib.crc32(np.array(ids, "<u4").tobytes())}
    sequences = packing.token_sequences(docs).collect()
    assert sum(len(r.ids) for r in sequences) == sum(r.length for r in packed)
    assert max(len(r.ids) for r in sequences) <= 2048


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_whole_tables(spark, data_root, scale):
    got = packing.packed_documents(spark, os.path.join(data_root, scale)).toPandas()
    ordered = got.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"]
    assert (ends == ordered["offset"]).all() and got.groupby("sequence_id")["length"].sum().max() <= 2048
    assert got["sequence_id"].nunique() <= got["length"].sum() / 2048 * 1.02 + 1
