"""Repairs of conversations against a search over all repaired sequences."""

import hashlib
import heapq
import random
import re

from pyspark.sql import functions as F

from estatelake.llm import turn_repair

BLANK = re.compile(r"[\x20\x09-\x0D]*\Z")
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
FULL = {"s": "system", "u": "user", "a": "assistant"}


def plain_faults(rows):
    seen, found = set(), []
    for role, text in rows:
        shown = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if BLANK.match(text) else "duplicate" if (role, text) in seen
                     else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def plain_repair(rows):
    """The cheapest edits by trying sequences of them, cheapest and then first in ASCII order."""
    found = plain_faults(rows)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, out
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in NEXT[last].replace("s", ""):
            heapq.heappush(heap, (cost + 3, audit + "I", at, role, (*out, (FULL[role], ""))))
        if at == len(rows):
            continue
        role, text = rows[at]
        heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, out))
        if found[at] not in ("blank", "duplicate"):
            extra = 3 if found[at] else 0
            if role[:1] and role[0] in NEXT[last]:
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[0], (*out, (role, text))))
            for new in NEXT[last].replace("s", ""):
                heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, new, (*out, (FULL[new], text))))


def plain_row(conv, turns):
    ordered = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0))
    rows = [(" " if r is None else r, " " if t is None else t) for _, r, t in ordered]
    numbers = {n for n, _, _ in turns if n is not None}
    found = plain_faults(rows)
    cost, audit, out = plain_repair(rows)
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, found.count("blank"),
            found.count("duplicate"), found.count("truncated"), illegal, cost, audit, digest)


def test_repairs_match_a_search(spark):
    # Invented turns, many of them broken in one way or several.
    rng = random.Random(11)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "And then", "Why?\n", " ", "", "\t\r\n", "é.", "... so", None, "a. b"]
    talks = {}
    for conv in range(400):
        length = rng.randrange(1, 9) if conv else 3000
        numbers = rng.sample(range(2 * length), length)
        if conv % 7 == 0:
            numbers[0] = None
        talks[conv] = [(n, rng.choice(roles), rng.choice(texts) if rng.random() < 0.7 else f"Line {rng.random()}.") for n in numbers]
    rows = [(c, *t, "made up") for c, turns in talks.items() for t in turns]
    rng.shuffle(rows)
    given = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(5)
    got = turn_repair.repaired_conversations(given)
    assert sorted(map(tuple, got.collect())) == [plain_row(c, t) for c, t in talks.items()]


def test_no_turns_and_no_ids(spark):
    schema = "conv_id long, turn int, role string, text string"
    given = spark.createDataFrame([(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi."), (3, None, None, None)], schema)
    got = {r.conv_id: (r.cost, r.audit, r.gaps) for r in turn_repair.repaired_conversations(given).collect()}
    assert got == {None: (0, "KK", 0), 3: (4, "D", 0)}
    assert turn_repair.repaired_conversations(given.where(F.lit(False))).count() == 0


def test_a_long_conversation_is_split_over_tasks(spark):
    turns = spark.range(20_000, numPartitions=4).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise(
            "assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    row = turn_repair.repaired_conversations(turns).first()
    assert (row.cost, row.illegal, row.audit) == (0, 0, "K" * 20_000)
