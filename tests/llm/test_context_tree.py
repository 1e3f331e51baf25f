import math
import os
import re
from collections import Counter

import numpy as np

from estatelake.llm import context_tree

SCHEMA = "doc_id long, text string, score string"


def test_every_context_gives_probabilities(spark):
    docs = spark.createDataFrame([(1, "abracadabra " * 50, ""), (2, "banana", ""), (3, None, "")], SCHEMA)
    tree = context_tree.fit_tree(docs)
    assert np.allclose((10.0 ** tree.logs).sum(1), 1, atol=1e-4)
    likely, unlikely = context_tree.log_probabilities(tree, ["abracadabra abra", "arbacadraba rbaa"])
    assert likely > unlikely + 5


def test_weights_equal_sequential_estimates():
    """One binary decision in one context: the tree's block probability is the product of its predictions."""
    zeros, ones, log = 0, 0, 0.0
    for bit in [1, 0, 0, 1, 1, 1, 0, 1]:
        log += math.log(((ones if bit else zeros) + 0.5) / (zeros + ones + 1))
        zeros, ones = zeros + (not bit), ones + bit
    assert np.isclose(context_tree._log_estimate(np.array([zeros]), np.array([ones]))[0], log)


def test_base_scores_and_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = context_tree.document_scores(spark, folder).toPandas()
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").toPandas()
    assert len(got) == len(rows)
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [" "]
    held = set(got[got["held_out"]]["doc_id"])
    seen = Counter(w for i, t in zip(rows["doc_id"], rows["text"]) if i not in held for w in split(t))
    n, v = sum(seen.values()), len(seen)
    want = sorted((i, len(split(t)), sum(seen[w] > 0 for w in split(t)), round(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in split(t)), 4))
                  for i, t in zip(rows["doc_id"], rows["text"]))
    assert sorted(zip(got["doc_id"], got["n_tokens"], got["n_known"], got["base_score"].round(4))) == want
    assert (got["train_tokens"] == n).all() and (got["score"] < 0).all()


def test_held_out_texts_are_likelier_than_by_word_frequency(spark, data_root):
    got = context_tree.document_scores(spark, os.path.join(data_root, "sf0.1")).where("held_out").toPandas()
    assert got["score"].sum() > got["base_score"].sum()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab", "")], SCHEMA)
    got = context_tree.score_documents(docs, docs.limit(0)).collect()
    assert np.isclose(got[0].score, -3 * math.log10(256), atol=1e-4)
    assert context_tree.score_documents(docs.limit(0), docs).count() == 0


def test_rare_contexts_are_kept(spark):
    # Made-up text: among 400,000 bytes, one word stands only twice.
    filler = " ".join("abcde"[i * i % 5] + "fghij"[i % 5] for i in range(66_000))
    tree = context_tree.fit_tree(spark.createDataFrame([(1, f"{filler} xylophone {filler} xylophone", "")], SCHEMA))
    known, scrambled = context_tree.log_probabilities(tree, [" xylophone", " xnopylohe"])
    assert known > scrambled + 5


def test_joined_byte_strings_count_like_common_ones(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "abracadabra " * 9, ""), (2, "banana", ""), (3, None, ""), (4, "new words", "")], SCHEMA)
    scores = lambda: [r.score for r in context_tree.score_documents(docs, docs.where("doc_id < 4")).sort("doc_id").collect()]
    want = scores()
    assert np.allclose(want, context_tree.log_probabilities(context_tree.fit_tree(docs.where("doc_id < 4")), [r.text for r in docs.collect()]), atol=1e-3)
    monkeypatch.setattr(context_tree, "COMMON_GRAMS", 5)
    assert np.allclose(scores(), want, atol=1e-3)
