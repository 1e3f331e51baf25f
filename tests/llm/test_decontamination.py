import os
import random

from estatelake.llm import decontamination as leaks

SCHEMA = "doc_id long, text string, item_id string"


def distance_by_table(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_distance_equals_the_full_table():
    rng = random.Random(6)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 90))) for _ in range(2))
        assert leaks.edit_distance_within(item.encode(), text.encode()) == distance_by_table(item, text)


def test_edited_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    items = [(i, " ".join(word() for _ in range(35))) for i in range(30)]
    docs, want = [], set()
    for i in range(90):
        text = list(items[i % 30][1])
        for _ in range(i // 30 * 3):  # made-up typing errors
            text[rng.randrange(len(text))] = rng.choice(["", "x", "yy"])
        docs.append((i, " ".join(word() for _ in range(200)) + "\n" + "".join(text) + " " + word(), "a"))
        want.add((i, i % 30))
    docs += [(100 + i, " ".join(word() for _ in range(300)), None) for i in range(30)]
    docs += [(200, None, ""), (201, "", ""), (202, "a b " * 50_000, ""), (None, items[0][1], "")]
    frame = spark.createDataFrame(items + [(98, None), (None, "one"), (99, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaks.find_items(spark.createDataFrame(docs, SCHEMA), frame, 20).collect()}
    assert got - want == {(None, 0)}
    assert len(want & got) >= 0.98 * len(want)
    assert leaks.find_items(spark.createDataFrame([], SCHEMA), frame).count() == 0


def test_exact_copies_in_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    plain = lambda t: " ".join((t or "").lower().split())
    docs = [(r.doc_id, plain(r.text)) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    items = [(r.item_id, plain(r.text)) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    want = {(d, i) for i, item in items for d, text in docs if item in text}
    got = {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(spark, folder).collect()}
    assert want and want <= got
