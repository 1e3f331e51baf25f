"""Finding benchmark items in documents, copied word for word or with small edits.

Windows of an item's size are laid where a document shares pairs of words with it.  The CGK random walk embeds item and window so that few edits leave few
differing symbols; repeated samples of those symbols pick the windows worth checking,
and bit-parallel edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm import tables
from estatelake.llm.shingles import run_hashes, word_hashes

# Edits allowed, as a share of an item's length.
EDITS = 0.1
# Symbols in a sample, the share of symbols that a copy with few edits keeps at least, and the recall aimed at.
SAMPLE, KEPT, RECALL = 4, 0.4, 0.999
REPEATS = ceil(log(1 - RECALL) / log(1 - KEPT ** SAMPLE))
# The share of an item's word pairs that must fall in place for a window to be looked at.
BACKING = 0.1
# Items that are looked for in one pass over the documents.
BLOCK = 20_000
_WINDOWS, _PART = 1 << 12, 1 << 21
FOUND = "doc_id long, item_id long, start long, edits int"


def plain(text: str | None) -> bytes:
    """The text in lower case with one space between words."""
    return b" ".join((text or "").lower().encode().split())


def edit_distance_within(item: bytes, text: bytes, most: int | None = None) -> int:
    """The fewest edits that turn ``item`` into some part of ``text``; all of the item's bits advance at once.

    Once more than ``most`` edits are certain, some number above ``most`` is returned.
    """
    masks: dict[int, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    more, less, now = full, 0, len(item)
    best = now
    most = len(item) if most is None else most
    for left, c in zip(range(len(text), 0, -1), text):
        if now - left > most and best > most:  # each step takes off one at most
            break
        equal = masks.get(c, 0)
        across = (((equal & more) + more) ^ more) | equal | less
        up, down = less | (full & ~(across | more)), more & across
        now += bool(up & last) - bool(down & last)
        best = min(best, now)
        up, down = up << 1 & full, down << 1 & full
        more, less = down | (full & ~((equal | less) | up)), up & (equal | less)
    return best


class Items(NamedTuple):
    ids: list[int]
    texts: list[bytes]
    pairs: np.ndarray   # hashes of word pairs, sorted
    owner: np.ndarray   # the item of each pair
    offset: np.ndarray  # where the pair starts in it
    sizes: np.ndarray
    least: np.ndarray   # word pairs that must fall in place
    walks: np.ndarray   # each item's embedding, (step, item)


def prepare(rows: list) -> Items:
    ids, texts, pairs, owner, offset = [], [], [], [], []
    for row in rows:
        text = plain(row.text)
        words, starts = word_hashes(text)
        if len(words) > 1:
            found = run_hashes(words, 2)
            pairs.append(found)
            owner.append(np.full(len(found), len(ids)))
            offset.append(starts[:-1])
            ids.append(row.item_id)
            texts.append(text)
    if not ids:
        return Items([], [], *(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, np.int64)), np.zeros((0, 0), np.uint8))
    order = np.argsort(np.concatenate(pairs), kind="stable")
    sizes = np.array([len(t) for t in texts])
    least = np.array([min(len(p), max(2, ceil(BACKING * len(p)))) for p in pairs])
    walks = embed(np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes, 2 * int(sizes.max()))
    return Items(ids, texts, *(np.concatenate(x)[order] for x in (pairs, owner, offset)), sizes, least, walks)


def embed(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, steps: int) -> np.ndarray:
    """The symbols of each window's walk, (step, window): at every step it repeats its symbol or moves on."""
    moves = np.random.default_rng(11).integers(0, 2, (steps, 256), dtype=np.int64)
    at, ends, last = starts.copy(), starts + sizes, len(data) - 1
    out = np.zeros((steps, len(starts)), np.uint8)
    for step in range(steps):
        out[step] = np.where(at < ends, data[np.minimum(at, last)], 0)
        at += moves[step][out[step]]
    return out


# Where the samples lie, as shares of a walk.
_SHARES = np.random.default_rng(12).random((REPEATS * SAMPLE, 1))


def _windows(items: Items, text: bytes) -> np.ndarray:
    """(item, start) of the windows to look at in one text: items laid where enough of their word pairs fall
    in place, give or take the edits allowed."""
    words, places = word_hashes(text)
    hashes = run_hashes(words, 2)
    if not len(hashes) or not len(items.pairs):
        return np.zeros((2, 0), np.int64)
    low = np.searchsorted(items.pairs, hashes)
    hits = np.flatnonzero(items.pairs[np.minimum(low, len(items.pairs) - 1)] == hashes)
    if not len(hits):
        return np.zeros((2, 0), np.int64)
    counts = np.searchsorted(items.pairs, hashes[hits], side="right") - low[hits]
    seeds = np.repeat(low[hits], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.maximum(0, np.repeat(places[hits], counts) - items.offset[seeds])
    owner = items.owner[seeds]
    order = np.lexsort((starts, owner))
    owner, starts = owner[order], starts[order]
    line = owner * (1 << 40) + starts  # items far apart, so that one search counts within each
    slack = (EDITS * items.sizes[owner]).astype(np.int64)
    backing = np.searchsorted(line, line + slack, side="right") - np.searchsorted(line, line - slack)
    first = np.concatenate([[True], line[1:] != line[:-1]])
    return np.stack([owner, starts])[:, first & (backing >= items.least[owner])]


def _alike(items: Items, data: np.ndarray, owner: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether a window agrees with its item in all symbols of some sample."""
    steps = 2 * int(items.sizes[owner].max())
    same = embed(data, starts, items.sizes[owner], steps) == items.walks[:steps, owner]
    picked = same[(_SHARES * 2 * items.sizes[owner]).astype(np.int64), np.arange(len(owner))]
    return picked.reshape(REPEATS, SAMPLE, -1).all(1).any(0)


def matches(items: Items, texts: list[str | None]) -> Iterator[tuple[int, int, int, int]]:
    """(text, item id, start, edits) of the best place of every item in each whole text."""
    part: list[tuple[int, bytes, np.ndarray]] = []
    size = 0
    for i, text in enumerate([*texts, None]):
        words = plain(text)
        found = _windows(items, words)
        if found.shape[1]:
            part.append((i, words, found))
            size += len(words)
        if part and (size > _PART or i == len(texts)):
            yield from _checked(items, part)
            part, size = [], 0


def _checked(items: Items, part: list[tuple[int, bytes, np.ndarray]]) -> Iterator[tuple[int, int, int, int]]:
    data = np.frombuffer(b"".join(text for _, text, _ in part), np.uint8)
    first = np.cumsum([0] + [len(text) for _, text, _ in part])
    place = np.repeat(np.arange(len(part)), [w.shape[1] for *_, w in part])
    owner, starts = np.concatenate([w for *_, w in part], axis=1)
    best: dict[tuple[int, int], tuple[int, int]] = {}
    known: dict[tuple[int, bytes], int] = {}  # texts that repeat themselves show the same windows again and again
    for i in range(0, len(owner), _WINDOWS):
        rows = slice(i, i + _WINDOWS)
        alike = _alike(items, data, owner[rows], starts[rows] + first[place[rows]])
        last = (-1, -1), 0
        for row in i + np.flatnonzero(alike):
            item, start, key = int(owner[row]), int(starts[row]), (int(place[row]), int(owner[row]))
            slack = int(EDITS * items.sizes[item])
            # What is checked is long enough for the windows that start shortly after.
            if best.get(key, (0, 1))[1] and not (key == last[0] and start - last[1] <= slack // 2):
                last = key, start
                text = part[key[0]][1][max(0, start - slack):start + int(items.sizes[item]) + slack + slack // 2]
                if (item, text) not in known:
                    known[item, text] = edit_distance_within(items.texts[item], text, slack)
                edits = known[item, text]
                if edits <= slack and (key not in best or edits < best[key][1]):
                    best[key] = (start, edits)
    for (where, item), (start, edits) in best.items():
        yield part[where][0], items.ids[item], start, edits


def _in_blocks(docs: DataFrame, benchmark: DataFrame, block: int) -> Iterator[Broadcast]:
    """The benchmark's items on all executors, at most about ``block`` at a time."""
    texts = benchmark.select("item_id", "text").where("text IS NOT NULL")
    blocks = max(1, -(-texts.count() // block))
    for i in range(blocks):
        items = prepare(texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect())
        yield docs.sparkSession.sparkContext.broadcast(items)


def without_items(docs: DataFrame, benchmark: DataFrame, block: int = BLOCK) -> DataFrame:
    """The rows of ``docs`` in which ``find_items`` finds nothing, all columns kept.

    Each row is judged by its own text, whether or not it has an id of its own.
    """
    for shipped in _in_blocks(docs, benchmark, block):
        def keep(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = {i for i, *_ in matches(shipped.value, batch.column("text").to_pylist())}
                yield batch.filter(pa.array([i not in leaks for i in range(len(batch))], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def find_items(docs: DataFrame, benchmark: DataFrame, block: int = BLOCK) -> DataFrame:
    """``doc_id, item_id, start, edits``: every item in every document, with up to a tenth of its length edited.

    Case and white space don't count; ``start`` and
    ``edits`` count bytes of the text so written.  Items of fewer than two
    words, NULL and empty texts match nothing.  Large benchmarks are looked for in blocks.
    """
    found = None
    for shipped in _in_blocks(docs, benchmark, block):
        def search(batches: Iterator[pd.DataFrame], shipped=shipped) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids = batch["doc_id"].astype("Int64")
                rows = [(ids.iloc[i], *found) for i, *found in matches(shipped.value, list(batch["text"]))]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "edits"]).astype(
                    {"doc_id": "Int64", "item_id": "Int64", "start": "int64", "edits": "int32"})

        part = docs.select("doc_id", "text").mapInPandas(search, FOUND)
        found = part if found is None else found.union(part)
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_items(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
