import os
import random
from collections import Counter

import numpy as np

from estatelake.llm import toxicity

SCHEMA = "doc_id long, text string, toxic int, score string"


def test_nearest_equals_all_cosines():
    rng = random.Random(3)
    idf = {f"t{i}": 0.5 + rng.random() for i in range(40)}
    draw = lambda: Counter(rng.choices([*idf, "unknown"], k=rng.randint(0, 9)))
    index = toxicity.BlockMaxIndex([toxicity.Example(i, i % 2, 1.0, draw()) for i in range(500)], idf)

    def dense(counts):
        out = np.zeros(len(idf))
        terms, values = index.vector(counts)
        out[terms] = values
        return out

    rows = np.stack([dense(e.counts) for e in index.examples])
    for _ in range(200):
        query = draw()
        got, want = index.nearest(query), rows @ dense(query)
        best = sorted((c for c in want if c > 0), reverse=True)[:toxicity.NEIGHBOURS]
        assert np.allclose([c for c, _ in got], best)
        assert np.allclose([want[p] for _, p in got], best)


def test_odd_rows(spark):
    # Made-up comments for the test.
    rows = [(i, f"you awful creature {i}" if i % 2 else f"a kind creature {i}", i % 2, "x") for i in range(60)]
    rows += [(100, None, 1, None), (None, "", 0, None), (101, "awful " * 50_000, 1, None), (3, rows[3][1], 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.fit(docs, docs)
    got = toxicity.score_toxicity(docs, model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].predicted == 1 and by_id[2].predicted == 0 and by_id[1].neighbours
    empty = docs.limit(0)
    assert toxicity.fit(empty, empty) is None
    assert toxicity.score_toxicity(docs, None).where("predicted = 1").count() == 0


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    caught = got[got["toxic"] == 1]["predicted"].mean()
    false = got[got["toxic"] == 0]["predicted"].mean()
    assert caught > 0.9 and false < 0.02
    assert abs(got["score"].mean() - got["toxic"].mean()) < 0.03
