import random

import pytest

from estatelake.llm import jaccard_join as join

SCHEMA = "doc_id long, text string, links string"


def test_classes_equal_all_pairs(spark):
    rng = random.Random(4)
    draw = lambda n: [f"w{rng.randint(0, 3000)}" for _ in range(n)]
    texts = []
    for _ in range(12):  # families of a text with single words changed, one of them large
        base = draw(120)
        for _ in range(60 if not texts else rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[0]] * 30 + ["", None, "two words", "two words", "word " * 40_000]
    got = {r.doc_id: r for r in join.near_duplicates(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()}
    sets = [set(join.shingle_set(t).tolist()) for t in texts]
    label = list(range(len(texts)))
    similar = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    for i in range(len(texts)):
        for j in range(i):
            if similar(sets[i], sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert len(got) == len(texts)
    assert [got[i].class_id for i in range(len(texts))] == label


@pytest.mark.parametrize("block", [join.BLOCK, 60_000])
def test_copies_linked_through_their_original(spark, monkeypatch, block):
    monkeypatch.setattr(join, "BLOCK", block)
    rng = random.Random(6)
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join(base)]
    for i in range(400):  # eight words changed, in most copies others than in the rest
        copy = list(base)
        for at in rng.sample(range(2, 400, 5), 8):
            copy[at] = f"changed{i}"
        texts.append(" ".join(copy))
    sets = [set(join.shingle_set(t).tolist()) for t in texts]
    similar = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    want = [sum(similar(a, b) for b in sets) - 1 for a in sets]
    assert want[0] == 400 and sorted(want)[200] < 20
    got = {r.doc_id: r for r in join.near_duplicates(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert {r.class_id for r in got.values()} == {0}
    assert [got[i].links for i in range(len(texts))] == want


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f", ""), (1, "u v w x y z", ""), (None, "a b c d e f", ""), (None, "only here", "")]
    got = sorted(join.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    assert [r.class_id for r in got].count(1) == 3 and len(got) == 4
    assert join.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pruning_keeps_likely_pairs():
    assert join.fewest_matches(16) < 0.8 * 16 and join.fewest_matches(80) > 40
