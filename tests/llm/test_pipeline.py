import os

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).checkpoint()
        assert after.columns == docs.columns, name
        counts.append(after.count())
        docs = after
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    assert counts[0] > counts[1] and counts[3] > counts[4]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_survivors_of_every_stage(spark, tmp_path):
    # Made-up documents: copies, a benchmark item, rows without an id, a row stored twice, and names used inside the stages.
    words = lambda start, n=60: " ".join(f"word{i}" for i in range(start, start + n))
    item = "Which of these seven rivers flows north through the old town before it meets the sea?"
    rows = [(1, words(0)), (2, words(100)), (2, words(100)), (3, words(0) + "\n" + words(200)), (4, words(300) + " " + item),
            (None, words(400) + " " + item), (None, words(500)), (None, words(600)), (5, words(600) + " more"), (6, None)]
    docs = spark.createDataFrame([(i, t, 7, "x", 1) for i, t in rows], "doc_id long, text string, _row int, row string, n_lines int")
    docs.limit(0).selectExpr("doc_id", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def survivors(number):
        nonlocal docs
        after = corpus_pipeline.STAGES[number][1](spark, docs, str(tmp_path)).checkpoint()
        assert after.columns == docs.columns
        docs = after
        return sorted(((r.doc_id or 0, (r.text or "").split(" ")[0]) for r in docs.collect()))

    assert len(survivors(0)) == 10
    lines = [(0, "word400"), (0, "word500"), (0, "word600"), (1, "word0"), (2, "word100"), (2, "word100"), (3, "word200"),
             (4, "word300"), (5, "word600"), (6, "")]
    assert survivors(1) == lines
    assert survivors(2) == [(0, "word400"), (0, "word500"), (1, "word0"), (2, "word100"), (3, "word200"), (4, "word300"),
                            (5, "word600"), (6, "")]
    assert survivors(3) == [(0, "word500"), (1, "word0"), (2, "word100"), (3, "word200"), (5, "word600"), (6, "")]
    assert {r._row for r in docs.collect()} == {7}
    assert corpus_pipeline.STAGES[4][1](spark, docs, str(tmp_path)).count() == 6
