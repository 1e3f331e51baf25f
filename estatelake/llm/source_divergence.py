"""How far the words of each source lie from those of other sources and of the whole language.

The terms that a language keeps are sorted and cut into parts, and each part becomes a minimal acyclic transducer.
The texts are then read a second time: a task sums its words, sends them to the parts whose range they fall in, and
there they stream through the transducer, which drops terms not kept and turns the others into their place in the
order.  From then on places stand for terms, also where equal values are ranked.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.llm import tables
from estatelake.llm.vocabulary import ARC, Transducer
from estatelake.session import shared_dir

# Documents in which a term must occur, terms ranked for each source, and the whole that shares are parts of.
DOCUMENTS, RANKS, WHOLE = 3, 200, 1_000_000_000
# Terms of one transducer, and different terms that a task holds before it passes them on.
PART, HELD = 1 << 13, 1 << 18
# Terms that are compared together, about, and tasks whose words are counted together.
SECTION, TASKS = 1 << 14, 32
# Letters stay, A-Z in lower case, and so does all beyond ASCII; the rest sets terms apart.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LETTERS).split()


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def kept_terms(docs: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """``lang, term`` (UTF-8 bytes) for the terms in at least ``documents`` documents of their language."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}
        for lang, text in _texts(batches):
            held.setdefault(lang, Counter()).update(set(terms_of(text)))
            if sum(map(len, held.values())) > HELD:
                yield from passed_on(held)
                held = {}
        yield from passed_on(held)

    def passed_on(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in held.items():
            yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()),
                                   pa.array(list(found.values()), pa.int64())], ["lang", "term", "docs"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, term binary, docs long").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs")).where(F.col("docs") >= documents).select("lang", "term")


def transducers(kept: DataFrame) -> DataFrame:
    """A transducer for each range of a language's sorted terms: ``lang, part, section, low, start, size, terms, arcs, ends``.

    ``low`` is the least term of the part, ``start`` its place in the language, ``size`` the number of terms in the
    part and ``terms`` that in the language.  Where many tasks make small parts, neighbours share a ``section``.
    """
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, run = None, []
        for found, term in _texts(batches):
            if run and (found != lang or len(run) == PART):
                yield built(lang, run)
                run = []
            lang = found
            run.append(term)
        if run:
            yield built(lang, run)

    def built(lang: str, run: list[bytes]) -> pa.RecordBatch:
        made = Transducer.of(run)
        return pa.record_batch([pa.array([lang]), pa.array([run[0]], pa.binary()), pa.array([len(run)], pa.int64()),
                                pa.array([made.arcs.tobytes()], pa.binary()), pa.array([made.ends.tobytes()], pa.binary())],
                               ["lang", "low", "size", "arcs", "ends"])

    parts = kept.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(
        build, "lang string, low binary, size long, arcs binary, ends binary")
    # Windows over parts, not over terms.
    whole = Window.partitionBy("lang")
    start = F.sum("size").over(whole.orderBy("low")) - F.col("size")
    return parts.select(
        "lang", (F.row_number().over(whole.orderBy("low")) - 1).alias("part"), F.floor(start / SECTION).alias("section"),
        "low", start.alias("start"), "size", F.sum("size").over(whole).alias("terms"), "arcs", "ends")


def term_counts(docs: DataFrame, parts: DataFrame) -> DataFrame:
    """``lang, section, source, place, n``: how often each source has the kept terms, by their place in the language."""
    lows: dict[str, list[bytes]] = {}
    for row in parts.select("lang", "low").sort("lang", "low").toLocalIterator():  # one row for thousands of terms
        lows.setdefault(row.lang, []).append(bytes(row.low))

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], Counter] = {}
        for lang, source, text in _texts(batches):
            if lang in lows:
                held.setdefault((lang, source), Counter()).update(terms_of(text))
                if sum(map(len, held.values())) > HELD:
                    yield from dealt(held)
                    held = {}
        yield from dealt(held)

    def dealt(held: dict[tuple[str, str], Counter]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() // TASKS
        for (lang, source), found in held.items():
            terms = sorted(found)
            cuts = [bisect_left(terms, low) for low in lows[lang]] + [len(terms)]
            rows = [(lang, part, block, source, b" ".join(terms[a:b]), np.array([found[t] for t in terms[a:b]], "<i8").tobytes())
                    for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.string(), pa.int32(), pa.int32(), pa.string(), pa.binary(), pa.binary()))],
                    ["lang", "part", "block", "source", "words", "counts"])

    def recount(words: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if words.empty:
            return pd.DataFrame(columns=["lang", "section", "source", "place", "n"])
        made = Transducer(np.frombuffer(part["arcs"].iat[0], ARC), np.frombuffer(part["ends"].iat[0], bool))
        found = []
        for source, rows in words.groupby("source"):
            total = np.zeros(part["size"].iat[0], np.int64)
            for text, counts in zip(rows["words"], rows["counts"]):
                place = made.places(text)
                total[place[place >= 0]] += np.frombuffer(counts, "<i8")[place >= 0]  # terms of a row are distinct
            place = np.flatnonzero(total)
            found.append(pd.DataFrame({"source": source, "place": part["start"].iat[0] + place, "n": total[place]}))
        return pd.concat(found).assign(lang=words["lang"].iat[0], section=part["section"].iat[0])[
            ["lang", "section", "source", "place", "n"]]

    words = docs.select("lang", "source", "text").mapInArrow(
        collect, "lang string, part int, block int, source string, words binary, counts binary").checkpoint()
    key = ["lang", "part", "block"]
    needed = parts.join(words.select("lang", "part", F.col("block").alias("block")).distinct(), ["lang", "part"])
    return words.groupBy(*key).cogroup(needed.groupBy(*key)).applyInPandas(
        recount, "lang string, section long, source string, place long, n long").groupBy(
        "lang", "section", "source", "place").agg(F.sum("n").alias("n"))


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(WHOLE * (counts + 1) / (total + terms)), exactly; in two steps, so that nothing overflows."""
    step = 100_000
    high, rest = np.divmod((counts + 1) * step, total + terms)
    return 1 + high * (WHOLE // step) + rest * (WHOLE // step) // (total + terms)


def _compare(counts: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
    """What one section of the vocabulary adds to each pair of sources, and its foremost terms of each source."""
    parts = parts.sort_values("start")
    row = parts.iloc[0]
    names = [t.decode() for arcs, ends in zip(parts["arcs"], parts["ends"])
             for t in Transducer(np.frombuffer(arcs, ARC), np.frombuffer(ends, bool)).terms()]
    sources = [g["source"] for g in row["groups"]]
    totals = np.array([g["total"] for g in row["groups"]], np.int64)
    table = np.zeros((len(sources), len(names)), np.int64)
    table[counts["source"].map({s: i for i, s in enumerate(sources)}), counts["place"] - row["start"]] = counts["n"]
    p = shares(table, totals[:, None], row["terms"])
    q = shares(table.sum(0), int(totals.sum()), row["terms"])
    rows = []
    for i, other in enumerate(sources):
        added = ((p - p[i]) ** 2 // p[i]).sum(1)
        rows.extend(("pair", s, other, int(v), 0) for s, v in zip(sources, added) if s != other)
    values = (p - q) ** 2 // q
    for i, source in enumerate(sources):
        places = np.flatnonzero((table[i] > 0) & (p[i] > q))
        places = places[np.argsort(-values[i, places], kind="stable")[:RANKS]]
        rows.extend(("term", source, names[t], int(values[i, t]), int(row["start"] + t)) for t in places)
    return pd.DataFrame(rows, columns=["kind", "source", "item", "value", "place"]).assign(lang=row["lang"])[
        ["lang", "kind", "source", "item", "value", "place"]]


def divergences(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank``: chi-square distances between a source and what it's compared with.

    Part ``pair`` compares the source with each other source of its language over all kept terms; part ``term`` lists
    the terms that it has more often than the language as a whole, the first 200.  Ranks start at 1, greatest value
    first, then by item.  A language without kept terms has values of 0 and no terms.  NULL as text, language or
    source counts as empty, repeated rows count again, further columns are ignored, and no documents give no rows.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    parts = transducers(kept_terms(docs).checkpoint()).checkpoint()
    counts = term_counts(docs, parts).checkpoint()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"]).checkpoint()
    # As many sources as a language has; the result has a row for each two of them.
    listed = groups.groupBy("lang").agg(F.collect_list(F.struct("source", "total")).alias("groups"))
    compared = counts.groupBy("lang", "section").cogroup(parts.join(listed, "lang").groupBy("lang", "section")).applyInPandas(
        _compare, "lang string, kind string, source string, item string, value long, place long").checkpoint()

    others = groups.select("lang", F.col("source").alias("item"))
    sums = compared.where("kind = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item").join(
        sums, ["lang", "source", "item"], "left").fillna(0, ["value"])
    by_source = Window.partitionBy("lang", "source")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                         F.row_number().over(by_source.orderBy(F.desc("value"), "item")).alias("rank"))
    terms = compared.where("kind = 'term'").withColumn(
        "rank", F.row_number().over(by_source.orderBy(F.desc("value"), "place"))).where(F.col("rank") <= RANKS)
    return pairs.unionByName(terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """The divergences of all sources of the documents."""
    return divergences(tables.read(spark, folder, "documents"))
