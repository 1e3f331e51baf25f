"""Cheapest repairs of conversations whose turns are blank, repeated, cut off or out of order.

A conversation becomes a signature: a letter for each turn, by its role and its fault.  What a repair costs from a
turn to the end depends only on the letters from there on, so signatures share an automaton that is merged from the
end: its nodes are the distinct endings.  Signatures sorted by their reversed text reach the tasks so that those
with a common ending follow each other; a task holds the nodes of one signature, and works out a node once, however
many conversations pass through it.  For each state of the grammar a node keeps the cost to the end and the first edit
of the best repair, which also names the node and the state where the repair goes on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.llm.tables import BLANKS
from estatelake.session import shared_dir

# Costs of the edits, and what a turn that stays cut off costs besides.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
# States of the grammar (s?(ua)+)?: nothing yet, after s, after u, after a.
START, SYSTEM, USER, ASSISTANT = range(4)
# The role that a new or relabelled turn takes in each state, and the state after it.
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (USER, USER, ASSISTANT, USER)
# Signature letters: role s, u, a or other (x), in capitals if cut off; d for a turn that must go.
_KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
LEGAL_PAIRS = ("su", "ua", "au")


@lru_cache(maxsize=1 << 16)
def before(letter: str, after: tuple[int, ...]) -> tuple[str, tuple[int, ...]]:
    """First edits and costs in each state, from a turn on, given the costs ``after`` it (all less the least)."""
    best = []
    for state in range(4):
        options = [(DELETE + after[state], "D")]
        if letter != "d":
            role, extra = letter.lower(), CUT_OFF if letter.isupper() else 0
            if (role, state) in _KEPT:
                options.append((KEEP + extra + after[_KEPT[role, state]], "K"))
            options.append((REROLE + extra + after[NEXT_STATE[state]], "R"))
        best.append(min(options))
    return _with_inserts(best)


def _with_inserts(best: list[tuple[int, str]]) -> tuple[str, tuple[int, ...]]:
    """The better of each state's edit and of first inserting a turn; two turns more lead back to the same state."""
    for state in (USER, ASSISTANT, USER, START, SYSTEM):
        best[state] = min(best[state], (INSERT + best[NEXT_STATE[state]][0], "I"))
    return "".join(edit for _, edit in best), tuple(cost for cost, _ in best)


END = _with_inserts([(0, ""), (1 << 30, ""), (1 << 30, ""), (0, "")])[1]


def best_repairs(signatures: Iterator[str]) -> Iterator[tuple[str, int, str]]:
    """``signature, cost, audit`` for signatures that come sorted by their reversed text."""
    letters, edits, costs, bases = [], [], [END], [0]  # the nodes of the last signature, from its end on
    for signature in signatures:
        ending = signature[::-1]
        shared = 0
        while shared < min(len(letters), len(ending)) and letters[shared] == ending[shared]:
            shared += 1
        del letters[shared:], edits[shared:], costs[shared + 1:], bases[shared + 1:]
        for letter in ending[shared:]:
            first, cost = before(letter, costs[-1])
            least = min(cost)
            letters.append(letter)
            edits.append(first)
            costs.append(tuple(c - least for c in cost))
            bases.append(bases[-1] + least)
        yield signature, bases[-1] + costs[-1][START], _audit(ending, edits)


def _audit(ending: str, edits: list[str]) -> str:
    state, out = START, []
    for node in range(len(ending) - 1, -1, -1):
        while True:
            edit = edits[node][state]
            out.append(edit)
            if edit != "I":
                break
            state = NEXT_STATE[state]
        if edit == "K":
            state = _KEPT[ending[node].lower(), state]
        elif edit == "R":
            state = NEXT_STATE[state]
    while state in (SYSTEM, USER):
        out.append("I")
        state = NEXT_STATE[state]
    return "".join(out)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with NULL role and text read as one space, and ``digest`` of both; ties go by role and digest."""
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                          F.coalesce("text", F.lit(" ")).alias("text"))
    return filled.withColumn("digest", F.md5(F.concat_ws("\n", F.md5("role"), "text")))


def faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, digest, initial, fault`` of ordered turns; the first fault of a turn counts.

    Blank: no character but white space.  Duplicate: its role and text came earlier in the conversation.  Truncated:
    the last character before trailing white space isn't ``.``, ``!`` or ``?``.
    """
    shown = F.rtrim(F.col("text"), F.lit(BLANKS))
    marked = turns.select("conv_id", "turn", "role", "digest", (shown == "").alias("blank"),
                          F.right(shown, F.lit(1)).isin(".", "!", "?").alias("ended"))
    again = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"), "role")) > 1
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(~F.col("ended"), "truncated")
    return marked.select("conv_id", "turn", "role", "digest", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))


def _letter() -> Column:
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    return F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 1024) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part), types)], names)


def signatures(found: DataFrame) -> DataFrame:
    """``conv_id, signature, illegal`` from the turns with their faults.

    Turns are dealt by ranges of their order, so a long conversation is read by several tasks; each leaves a piece of
    its signature, a letter a turn.
    """
    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple]:
            for (conv, task), turns in groupby(_rows(batches), itemgetter(0, 1)):
                letters, initials = zip(*[t[2:] for t in turns])
                illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
                yield conv, task, "".join(letters), initials[0], initials[-1], illegal
        return _batches(read(), ["conv_id", "task", "letters", "first", "last", "illegal"],
                        [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.int64()])

    order = ["conv_id", F.asc_nulls_first("turn"), "role", "digest"]
    dealt = found.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.spark_partition_id().alias("task"), _letter().alias("letter"), "initial")
    joined = dealt.mapInArrow(pieces, "conv_id long, task int, letters string, first string, last string, illegal long").groupBy(
        "conv_id").agg(F.array_sort(F.collect_list(F.struct("task", "letters", "first", "last", "illegal"))).alias("p"))
    seams = F.expr(f"size(filter(sequence(1, size(p)), i -> i > 1 AND concat(p[i - 2].last, p[i - 1].first) NOT IN {LEGAL_PAIRS}))")
    within = F.aggregate("p.illegal", F.lit(0).cast("long"), lambda total, n: total + n)
    return joined.select("conv_id", F.array_join("p.letters", "").alias("signature"), (within + seams).alias("illegal"))


def repairs(signed: DataFrame) -> DataFrame:
    """``signature, cost, audit`` for every distinct ``signature``."""
    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(best_repairs(s for s, in _rows(batches)), ["signature", "cost", "audit"],
                        [pa.string(), pa.int64(), pa.string()])

    ending = F.reverse("signature")
    return signed.select("signature").distinct().repartitionByRange(ending).sortWithinPartitions(ending).mapInArrow(
        solve, "signature string, cost long, audit string")


def audits(turns: DataFrame) -> DataFrame:
    """A row for each conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.

    ``gaps`` counts turn numbers missing between the least and the greatest; the next three count turns by their first
    fault, ``illegal`` neighbouring turns whose roles may not follow each other.  ``audit`` holds the edits of the
    cheapest repair in order (Keep, Rerole, Delete, Insert), of equally cheap ones the first in ASCII order.

    Turns are taken in the order of ``turn``, NULL first; ties go by role, then by a digest of role and text.  NULL as
    role or text counts as one space, and turns without ``conv_id`` are one conversation.  Further columns are ignored,
    and no turns give no rows.
    """
    shared_dir(turns.sparkSession)
    found = faults(ordered_turns(turns)).checkpoint()
    signed = signatures(found).checkpoint()
    counts = found.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    return signed.join(counts, F.col("conv_id").eqNullSafe(F.col("_conv"))).join(repairs(signed), "signature").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def repaired_turns(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the turns of the repaired conversations, numbered from 0.

    A conversation's turns follow its audit through one task, in order and without being held there.
    """
    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), itemgetter(0)):
                _, audit, _ = next(rows)
                state, place = START, 0
                for letter in audit:
                    _, role, text = (None, None, "") if letter == "I" else next(rows)
                    if letter == "D":
                        continue
                    role = role if letter == "K" else NEXT_ROLE[state]
                    yield conv, place, role, text
                    state, place = _KEPT[role[0], state], place + 1
        return _batches(read(), ["conv_id", "place", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string()], 256)

    heads = audited.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"),
                           F.col("audit").alias("role"), F.lit("").alias("text"), F.lit("").alias("digest"))
    rows = heads.unionByName(ordered_turns(turns).withColumn("part", F.lit(1)))
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", F.asc_nulls_first("turn"), "role", "digest").select("conv_id", "role", "text").mapInArrow(
        edit, "conv_id long, place long, role string, text string")


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The columns of ``audits`` and ``repaired_sha256``, a digest of the repaired ``role:text`` lines."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), itemgetter(0)):
                total = hashlib.sha256()
                for _, place, role, text in rows:
                    total.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                yield conv, total.hexdigest()
        return _batches(read(), ["_conv", "digest"], [pa.int64(), pa.string()])

    audited = audits(turns).checkpoint()
    # Repaired turns come out whole and in order, conversation by conversation.
    digests = repaired_turns(turns, audited).mapInArrow(digest, "_conv long, digest string")
    return audited.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        *audited.columns, F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
