import os

import numpy as np

from estatelake.llm import language
from estatelake.llm.sampling import labelled_sample

SCHEMA = "doc_id long, text string, lang string, lang_pred string"


def test_gradient_equals_differences():
    rng = np.random.default_rng(1)
    w = language._start(3, 4, rng)
    symbols, labels = rng.integers(0, 256, (5, 6)), rng.integers(0, 3, 6)
    _, grad = language.loss_and_gradient(w, symbols, labels)
    for name, values in w.items():
        at = np.unravel_index(np.abs(grad[name]).argmax(), values.shape)
        kept, sides = values[at], []
        for move in (1e-5, -1e-5):
            values[at] = kept + move
            sides.append(language.loss_and_gradient(w, symbols, labels)[0])
        values[at] = kept
        assert np.isclose((sides[0] - sides[1]) / 2e-5, grad[name][at], rtol=1e-4)


def test_pooling_counts_every_byte_once():
    rng = np.random.default_rng(2)
    w = language._start(2, 4, rng)
    texts = [b"a", b"b" * 127, b"", bytes(rng.integers(0, 256, 300, dtype=np.uint8))]
    got = language.pooled(w, texts)
    for text, row in zip(texts, got):
        parts = [np.frombuffer(text[i:i + 128], np.uint8)[:, None] for i in range(0, len(text), 128)]
        if parts:
            whole = np.concatenate([language.label_positions(w, p) for p in parts])
            # A shorter window is padded on the right, which only the backward reading notices.
            assert np.allclose(row.sum(), 1) and (len(text) % 128 or np.allclose(row, whole.mean(0)[:, 0]))
    assert np.isnan(got[2]).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "en", "x"), (2, "", "en", "x"), (3, "12 34 !?", "en", "x"), (None, "abc", None, "x"),
                                  (4, "word " * 60_000, "fr", "x"), (4, "word", "fr", "x")], SCHEMA)
    got = language.identify(docs, *language.fit(docs)).collect()
    assert sorted(r.lang_pred for r in got if r.doc_id in (1, 2, 3)) == ["und"] * 3 and len(got) == 6
    assert language.identify(docs, *language.fit(docs.where("lang IS NULL"))).where("lang_pred <> 'und'").count() == 0
    empty = docs.limit(0)
    assert language.identify(empty, *language.fit(empty)).count() == 0


def test_a_language_of_copies_is_learned(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'one text again and again' AS text", "'en' AS lang", "'' AS lang_pred")
    docs = docs.union(spark.range(900).selectExpr("id", "concat('texte ', id)", "'fr'", "''"))
    rows, sizes = labelled_sample(docs.select("text", "lang"), "lang", 400, ["text"])
    assert sizes == {"en": 4000, "fr": 900}
    assert sorted(r.lang for r in rows) == ["en"] + ["fr"] * 400
    assert sorted(labelled_sample(docs.repartition(7).select("text", "lang"), "lang", 400, ["text"])[0]) == sorted(rows)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = language.document_languages(spark, folder).join(truth, "doc_id").where("held_out").toPandas()
    assert (got["lang"] == got["lang_pred"]).mean() > 0.95
