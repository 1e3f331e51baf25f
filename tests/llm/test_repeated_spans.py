import os
import random
import re

import pytest

from estatelake.llm import repeated_spans as spans

SCHEMA = "doc_id long, text string, marks string"


def by_hand(rows):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - spans.WORDS + 1):
            run = tuple(words[at:at + spans.WORDS])
            if run in seen:
                gone.update(range(at, at + spans.WORDS))
            seen.add(run)
        out[i] = (" ".join(w for at, w in enumerate(words) if at not in gone), len(words), len(gone))
    return out


def test_spans_equal_a_plain_search(spark):
    rng = random.Random(9)
    passages = [[f"w{rng.randint(0, 500)}" for _ in range(rng.randint(15, 70))] for _ in range(8)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = rng.choice(passages)
            low = rng.randint(0, 5)
            words += part[low:len(part) - rng.randint(0, 5)] + [f"own{i}"] * rng.randint(0, 30)
        rows.append((i, " \n".join(words)))
    rows += [(100, None), (101, ""), (102, "a b " * 30_000), (103, "a b " * 40), (104, "b a " * 40), (105, rows[5][1])]
    got = spans.without_repeated_spans(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == by_hand(rows) and len(got) == len(rows)
    assert spans.without_repeated_spans(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_stretches_of_texts_that_part_ways_are_taken_apart(spark, monkeypatch):
    taken, plain = [], spans.occurrences
    monkeypatch.setattr(spans, "occurrences", lambda found, *more: taken.append(found.count()) or plain(found, *more))
    words = [f"é{i}" for i in range(3000)]
    for second, most in ((words, 0), (words[1000:2000] + ["end"] * 5, 100)):
        rows = [(1, "\r\n".join(words) + "\t"), (2, " ".join(second)), (3, " ".join(words))]
        got = spans.without_repeated_spans(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()
        assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == by_hand(rows)
        assert taken[-1] <= most


def test_only_what_repeats_is_passed_on(spark, monkeypatch):
    edges, texts, occurrences, marked_texts = [], [], spans.occurrences, spans.marked_texts
    monkeypatch.setattr(spans, "occurrences", lambda found, *more: edges.append(found.count()) or occurrences(found, *more))

    def marked(*given):
        found = marked_texts(*given)
        texts.extend(r.doc_id for r in found.collect())
        return found

    monkeypatch.setattr(spans, "marked_texts", marked)
    # All texts share passages of 12 words, too short to go, and the last two one that is long enough.
    rows = [(i, " ".join(f"w{at}" if at % 24 < 12 else f"own{i}-{at}" for at in range(960))) for i in range(20)]
    rows[18:] = [(i, text + " " + " ".join(f"long{at}" for at in range(60))) for i, text in rows[18:]]
    got = spans.without_repeated_spans(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == by_hand(rows)
    assert edges[-1] <= 60 and texts == [19]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, scale):
    docs = spark.read.parquet(os.path.join(data_root, scale, "documents.parquet")).select("doc_id", "text")
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in spans.without_repeated_spans(docs).collect()}
    assert got == by_hand([tuple(r) for r in docs.collect()])
