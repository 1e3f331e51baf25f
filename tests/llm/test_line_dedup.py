import random

from estatelake.llm import line_dedup

SCHEMA = "doc_id long, text string, n_lines string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_lines_equal_all_pairs(spark):
    rng = random.Random(8)
    bases = ["".join(rng.choices("abcde é", k=rng.randint(20, 60))) for _ in range(12)]
    bases += ["".join(rng.choices("abcde é", k=n)) for n in range(10, 27)]

    def edited(line):
        chars = list(line)
        for _ in range(rng.randint(0, 4)):
            chars[rng.randrange(len(chars))] = rng.choice(["", "x", "yz"])
        return "".join(chars)

    docs = [(i, "\n".join(edited(rng.choice(bases)) for _ in range(8)), "") for i in range(40)]
    docs += [(50, None, ""), (51, "", ""), (52, "short\n\nshort\n \nshorn", ""), (53, "long " * 40_000, ""), (54, docs[3][1], "")]
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()}
    seen = []
    for i, text, _ in docs:
        left = []
        for line in (text or "").split("\n"):
            if not line.strip(" "):
                left.append(line)
                continue
            again = line in seen or len(line) < 1000 and any(
                abs(len(s) - len(line)) <= 2 and distance(s, line) <= min(2, min(len(line), len(s)) // 12) for s in seen)
            seen.append(line)
            if not again:
                left.append(line)
        assert got[i].text == (None if text is None else "\n".join(left)), i
    assert len(got) == len(docs)
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_short_lines_with_an_edit(spark):
    # The garbled lines are made up for the test.
    docs = [(1, "Are is anwh reenen.", ""), (2, "Are, is anwh reenen.\nAre, is anwh, reenen!", ""), (3, "Room 12\nRoom 13", "")]
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got == {1: docs[0][1], 2: "Are, is anwh, reenen!", 3: docs[2][1]}


def test_blank_lines_with_carriage_returns_stay(spark):
    docs = [(1, "First paragraph.\r\n\r\nSecond paragraph.\r\n\t\r\nThird.\r", ""), (2, "Another text.\r\n\r\nThird.\r", "")]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got == {1: (docs[0][1], 0), 2: ("Another text.\r\n\r", 1)}


def test_versions_of_a_line_with_other_words_do_not_pair(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40)]
    lines = []
    for i in range(60):
        changed = list(words)
        changed[i % 40] = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
        lines.append(" ".join(changed))
    lines.append(lines[7][:-1] + "é")
    docs = [(i, line, "") for i, line in enumerate(lines)]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(docs, SCHEMA)).where("n_removed > 0").collect()
    assert [r.doc_id for r in got] == [60]
