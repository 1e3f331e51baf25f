"""Long passages that occur again, removed from all places but the first.

Every run of 20 words is an edge of a de Bruijn graph, from its first 19 words to its
last 19.  Neighbouring edges that share an anchor, the run of 8 words with the least hash
in them, travel together as one stretch.  Only stretches whose anchor may repeat are built;
a Bloom filter knows which anchors occur twice.  Repeated stretches that always follow
each other compact into paths, so that documents learn where paths begin and end.  Where
texts part ways their stretches differ but may share edges.  Such stretches have an anchor
in common, so only where an anchor has several of them is the first occurrence of each taken
apart, and those of its edges that may repeat go through the same compaction.  The coordinates
of a first occurrence tell the source from its copies.

Hashes are cheap to make again and dear to store, so the texts are read anew for each of
these steps, and only what the step asks for is passed on.  In the end only texts with copies
in them travel to where these are listed; the others stay where they are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm import bits, tables
from estatelake.llm.shingles import mixed, run_hashes, word_hashes, word_places
from estatelake.session import shared_dir

WORDS, ANCHOR = 20, 8
# The largest filter, in bits; a fuller one lets more edges through and changes no result.
MAX_CELLS = 1 << 29
# Anchors are counted by so many times more cells than the filter has, so that few share one by chance.
_FINER = 1 << 12
# Bytes of text that a task hashes at once, about.
_PART = 1 << 19


class Stretches(NamedTuple):
    """The stretches of some texts: an item of each array for each stretch, but for ``runs``."""

    text: np.ndarray  # which of the texts it is in
    at: np.ndarray  # the word of the text that it starts with
    size: np.ndarray  # its runs of 20 words
    anchor: np.ndarray
    name: np.ndarray  # a hash of its words
    runs: np.ndarray  # the hashes of all runs, stretch by stretch


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """A few rows at a time, their texts as bytes, a line feed after each, and where each text starts and the last ends."""
    none, line = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    for batch in batches:
        texts, low = pc.fill_null(batch.column("text").cast(pa.large_string()), none), 0
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy() + 1)])
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(ends, ends[low] + _PART, "right")) - 1)
            bounds = ends[low:high + 1] - ends[low]
            data = pc.binary_join_element_wise(texts.slice(low, high - low), none, line).buffers()[2]
            yield batch.slice(low, high - low), np.frombuffer(data, np.uint8)[:bounds[-1]], bounds
            low = high


def _anchors(short: np.ndarray) -> np.ndarray:
    """For every run of ``WORDS`` words, where the run of ``ANCHOR`` words with the least hash in it starts."""
    span = WORDS - ANCHOR + 1
    if len(short) < span:
        return np.zeros(0, np.int64)
    # Ties go to the first, for equal runs alike.
    best = np.arange(len(short))
    width = 1
    while width < span:
        step = min(width, span - width)
        left, right = best[:-step], best[step:]
        best = np.where(short[right] < short[left], right, left)
        width += step
    return best


def _stretches(data: np.ndarray, bounds: np.ndarray) -> Stretches:
    words, places = word_hashes(data)
    first = np.searchsorted(places, bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    whole = np.flatnonzero(text[:1 - WORDS] == text[WORDS - 1:])  # runs that don't reach into the next text
    short, runs = run_hashes(words, ANCHOR), run_hashes(words, WORDS)[whole]
    anchors = _anchors(short)[whole]
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    sizes = np.diff(starts, append=len(whole))
    # The first and the last run overlap, so together they hold every word of the stretch.
    names = mixed(runs[starts] ^ mixed(runs[starts + sizes - 1] + sizes.astype(np.uint64)))
    text = text[whole[starts]]
    return Stretches(text, whole[starts] - first[text], sizes, short[anchors[starts]], names.view(np.int64), runs.view(np.int64))


def _cells(hashes: np.ndarray, cells: int) -> np.ndarray:
    return (hashes.astype(np.uint64) & np.uint64(cells - 1)).astype(np.int64)


def _cell(number: Column, cells: int) -> Column:
    return number.bitwiseAND(F.lit(cells - 1)).alias("cell")


def _each(rows: DataFrame, find: Callable[[Stretches, pa.RecordBatch], dict], schema: str) -> DataFrame:
    """The columns that ``find`` makes of the stretches in some of the ``rows``."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in _parts(batches):
            yield pa.RecordBatch.from_pydict(find(_stretches(data, bounds), part))

    return rows.mapInArrow(emit, schema)


def repeated(fine: DataFrame, cells: int) -> np.ndarray:
    """A filter as bytes: a bit for each cell with a hash that occurs more than once; ``cell`` is the finer one of a hash."""
    hits = fine.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return bits.gathered(hits.select(_cell(F.col("cell"), cells)), cells)


def repeated_anchors(docs: DataFrame, cells: int) -> np.ndarray:
    """A filter of the anchors that occur more than once."""
    def find(s: Stretches, _: pa.RecordBatch) -> dict:
        return {"cell": _cells(s.anchor, cells * _FINER)}

    return repeated(_each(docs.select("text"), find, "cell long"), cells)


def stretches(rows: DataFrame, seen: np.ndarray) -> DataFrame:
    """``edge, before, anchor, doc_id, row, at`` for stretches that may repeat.

    ``edge`` names the stretch by its words, and ``before`` is the stretch next to it on the left, or 0.
    """
    shipped = rows.sparkSession.sparkContext.broadcast(seen)

    def find(s: Stretches, part: pa.RecordBatch) -> dict:
        maybe = bits.holds(shipped.value, _cells(s.anchor, 8 * len(shipped.value)))
        follows = np.diff(s.text, prepend=-1) == 0
        before = np.where(follows & np.roll(maybe, 1), np.roll(s.name, 1), 0)
        text = s.text[maybe]
        return {"edge": s.name[maybe], "before": before[maybe], "anchor": s.anchor[maybe].view(np.int64),
                "doc_id": part.column("doc_id").take(pa.array(text)), "row": part.column("row").take(pa.array(text)),
                "at": s.at[maybe].astype(np.int32)}

    return _each(rows, find, "edge long, before long, anchor long, doc_id long, row long, at int")


def named_stretches(rows: DataFrame, names: np.ndarray) -> DataFrame:
    """``edge, row, at, size`` for stretches whose name may be among ``names``, a filter."""
    shipped = rows.sparkSession.sparkContext.broadcast(names)

    def find(s: Stretches, part: pa.RecordBatch) -> dict:
        maybe = bits.holds(shipped.value, _cells(s.name, 8 * len(shipped.value)))
        return {"edge": s.name[maybe], "row": part.column("row").take(pa.array(s.text[maybe])),
                "at": s.at[maybe].astype(np.int32), "size": s.size[maybe].astype(np.int32)}

    return _each(rows, find, "edge long, row long, at int, size int")


def opened_stretches(rows: DataFrame, places: np.ndarray) -> DataFrame:
    """``doc_id, row, at, edges`` for stretches whose place may be among ``places``, a filter; ``edges`` are their runs."""
    shipped = rows.sparkSession.sparkContext.broadcast(places)

    def find(s: Stretches, part: pa.RecordBatch) -> dict:
        row = part.column("row").to_numpy()[s.text]
        maybe = bits.holds(shipped.value, _cells(row ^ s.at, 8 * len(shipped.value)))
        ends = np.concatenate([[0], np.cumsum(s.size[maybe])]).astype(np.int32)
        return {"doc_id": part.column("doc_id").take(pa.array(s.text[maybe])), "row": row[maybe],
                "at": s.at[maybe].astype(np.int32),
                "edges": pa.ListArray.from_arrays(pa.array(ends), pa.array(s.runs[np.repeat(maybe, s.size)]))}

    return _each(rows, find, "doc_id long, row long, at int, edges array<long>")


def single_edges(opened: DataFrame, seen: np.ndarray) -> DataFrame:
    """``edge, before, doc_id, row, at, size`` for edges of the ``opened`` stretches that may repeat, by the filter ``seen``."""
    shipped = opened.sparkSession.sparkContext.broadcast(seen)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = pc.list_flatten(batch.column("edges")).to_numpy()
            stretch = pc.list_parent_indices(batch.column("edges")).to_numpy()
            place = np.arange(len(edges)) - np.searchsorted(stretch, stretch)
            maybe = bits.holds(shipped.value, _cells(edges, 8 * len(shipped.value)))
            before, stretch = np.where(place > 0, np.roll(edges, 1), 0)[maybe], stretch[maybe]
            at = batch.column("at").to_numpy()[stretch] + place[maybe]
            yield pa.RecordBatch.from_pydict({
                "edge": edges[maybe], "before": before, "doc_id": batch.column("doc_id").take(pa.array(stretch)),
                "row": batch.column("row").take(pa.array(stretch)), "at": at.astype(np.int32), "size": np.ones(len(at), np.int32)})

    return opened.mapInArrow(emit, "edge long, before long, doc_id long, row long, at int, size int")


def occurrences(found: DataFrame, *more: str) -> DataFrame:
    """``edge, n, first, low, high``: how often an edge occurs, where first, and the range of the edges before it."""
    # The second key keeps later joins on the edge free to split an edge that is very common.
    return found.groupBy("edge", F.pmod("edge", F.lit(2)).alias("_odd")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "at", "row", *more)).alias("first"),
        F.min("before").alias("low"), F.max("before").alias("high")).drop("_odd")


def path_ends(every: DataFrame) -> DataFrame:
    """``edge, first, head, tail`` of the repeated edges at which a path begins or ends."""
    # An edge goes on with the path of the one before it if neither ever occurs without the other.
    only = every.where("low = high AND low <> 0").select(F.col("edge").alias("next"), F.col("low").alias("edge"), F.col("n").alias("m"))
    inner = every.select("edge", "n").join(only, "edge").where("n = m").select("edge", "next").checkpoint()
    marked = (every.select("edge", F.struct("first.doc_id", "first.at", "first.row").alias("first"))
              .join(inner.select(F.col("next").alias("edge"), F.lit(False).alias("head")), "edge", "left")
              .join(inner.select("edge", F.lit(False).alias("tail")), "edge", "left"))
    return marked.select("edge", "first", F.coalesce("head", F.lit(True)).alias("head"),
                         F.coalesce("tail", F.lit(True)).alias("tail")).where("head OR tail")


def path_marks(found: DataFrame, ends: DataFrame, level: int) -> DataFrame:
    """``row, mark``: where copies of the paths of repeated edges begin and end in each text."""
    # All edges of a path have their first occurrence in that of the path, so the marks of a copy come in pairs.
    copy = (F.col("row") != F.col("first.row")) | (F.col("at") != F.col("first.at"))
    return found.select("edge", "row", "at", "size").join(ends, "edge").where(copy).select(
        "row", F.struct(F.lit(level).alias("level"), "at", "size", "head", "tail").alias("mark"))


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the words on the paths in their ``marks``."""
    for part, data, bounds in _parts(batches):
        starts, ends = word_places(data)
        first = np.searchsorted(starts, bounds)
        marks = pc.list_flatten(part.column("marks"))
        at, size, head, tail = (pc.struct_field(marks, c).to_numpy(zero_copy_only=False) for c in ("at", "size", "head", "tail"))
        at = at + first[pc.list_parent_indices(part.column("marks")).to_numpy()]
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, at[head.astype(bool)], 1)
        np.add.at(change, (at + size - 1 + WORDS)[tail.astype(bool)], -1)
        left = np.cumsum(change)[:-1] == 0
        count = np.concatenate([[0], np.cumsum(left)])[first]
        starts, ends = starts[left], ends[left]
        # A word stays with the white space after it, the last of a text without.
        step = np.zeros(len(data) + 1, np.int8)
        step[starts] += 1
        step[ends + 1] -= 1
        stays = np.cumsum(step[:-1], dtype=np.int8) == 1
        out = data.copy()
        out[ends] = ord(" ")
        stays[ends[count[1:][np.diff(count) > 0] - 1]] = False
        bounds = np.concatenate([[0], np.cumsum(stays)])[bounds]
        text = pa.Array.from_buffers(pa.large_string(), len(part), [None, pa.py_buffer(bounds), pa.py_buffer(out[stays])])
        yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "text": text.cast(pa.string()),
                                          "n_words": np.diff(first), "n_removed": np.diff(first) - np.diff(count)})


def _marked(batch: pa.RecordBatch, held: np.ndarray) -> pa.Array:
    return pa.array(bits.holds(held, _cells(batch.column("row").to_numpy(), 8 * len(held))))


def marked_texts(rows: DataFrame, held: Broadcast) -> DataFrame:
    """The ``rows`` that may have marks, by the filter ``held``."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.filter(_marked(batch, held.value)) for batch in batches)

    return rows.mapInArrow(emit, rows.schema)


def without_spans(rows: DataFrame, marks: DataFrame, cells: int) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: the words of each text outside the paths in its ``marks``."""
    held = rows.sparkSession.sparkContext.broadcast(bits.gathered(marks.select(_cell(F.col("row"), cells)), cells))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _removed(batch.filter(pc.invert(_marked(batch, held.value))) for batch in batches)

    schema = "doc_id long, text string, n_words long, n_removed long"
    unmarked = rows.withColumn("marks", F.lit(None).cast(marks.schema["marks"].dataType))
    met = marked_texts(rows, held).join(marks, "row", "left").select("doc_id", "text", "marks")
    return met.mapInArrow(_removed, schema).union(unmarked.mapInArrow(whole, schema))


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` for every row: the words left, joined by one space.

    A word goes if a run of 20 words over it also starts earlier: in a document with a smaller id, or further up.
    Runs are judged on the texts as they came.  NULL counts as a text without words.  Rows equal in id and text are
    one document stored twice.  Further columns are ignored.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0  # about an anchor in 40 bytes
    cells = 1 << max(15, min(MAX_CELLS, size // 2 + 1).bit_length() - 1)
    every = occurrences(stretches(rows, repeated_anchors(docs, cells)), "anchor").checkpoint()
    ends = path_ends(every.where("n > 1")).checkpoint()
    few = max(1 << 15, cells // 4)  # the next filters hold a part of the stretches
    marks = path_marks(named_stretches(rows, bits.gathered(ends.select(_cell(F.col("edge"), few)), few)), ends, 0)

    # Stretches that differ share edges only if they share their anchor.  An edge's first occurrence lies in the first
    # occurrence of its stretch, so the others needn't be taken apart.
    firsts = every.select("first.anchor", F.col("first.row").bitwiseXOR(F.col("first.at").cast("long")).alias("place"))
    shared = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    places = firsts.join(shared, "anchor").select(_cell(F.col("place"), few))
    opened = opened_stretches(rows, bits.gathered(places, few)).checkpoint()
    fine = opened.select(F.explode("edges").alias("edge")).select(_cell(F.col("edge"), few * _FINER))
    single = single_edges(opened, repeated(fine, few))
    marks = marks.union(path_marks(single, path_ends(occurrences(single).where("n > 1").checkpoint()), 1))
    marks = marks.groupBy("row").agg(F.collect_set("mark").alias("marks")).checkpoint()  # no more than words in a text
    return without_spans(rows, marks, few)


def deduplicated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of words, how many repeat an earlier passage, and a digest of the others."""
    done = without_repeated_spans(tables.read(spark, folder, "documents"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
