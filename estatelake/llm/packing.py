"""Packing tokenised documents into sequences of fixed length.

Only the number of pieces of each length decides a packing, so the plan is made
from a histogram with one row per length.  First comes Martello and Toth's
reduction: where one set of partners for a length dominates every other, it is
fixed for good.  Best fit, longest first, packs what remains.  The plan speaks of
runs of equal pieces and equal sequences, so its size depends on the sequence
length alone; Spark numbers the pieces of each length and looks their places up.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm import tables
from estatelake.llm.numbering import with_slot
from estatelake.session import shared_dir

SEQUENCE_LENGTH = 2048
END = 0
# The vocabulary's one token that is taken whole from the text.
MARKER = {"<|endoftext|>": 50256}
VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Run(NamedTuple):
    """Pieces ``first`` to ``last - 1`` of one length, ``each`` to a sequence, in sequences from ``sequence`` on."""
    length: int
    first: int
    last: int
    each: int
    sequence: int
    offset: int


class Space(NamedTuple):
    """``count`` sequences from ``sequence`` on, all filled up to ``used``."""
    used: int
    sequence: int
    count: int


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("bytes", pat_str=SPLIT, special_tokens=MARKER,
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """The documents' token ids, each document ended by id 0, cut into pieces of at most ``size``.

    Only documents longer than ``size`` are cut, into full pieces after a first one that may be shorter.  NULL
    counts as empty: one end id.  ``with_ids`` adds the ids themselves.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), END], dtype="<u4")
                start, end = 0, (len(ids) - 1) % size + 1
                for piece in range(-(-len(ids) // size)):
                    part = ids[start:end]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), *[part] * with_ids))
                    start, end = end, end + size
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES + ", ids array<int>" * with_ids)


class _Plan:
    def __init__(self, counts: dict[int, int], size: int):
        self.size, self.left = size, {n: c for n, c in counts.items() if c}
        self.taken = dict.fromkeys(self.left, 0)
        self.runs: list[Run] = []
        self.sequences = 0

    def put(self, length: int, count: int, each: int, sequence: int, offset: int) -> None:
        first = self.taken[length]
        self.runs.append(Run(length, first, first + count, each, sequence, offset))
        self.taken[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]

    def largest(self, room: int, but: int) -> int:
        """The greatest length up to ``room`` of which a piece is left besides one of length ``but``; else 0."""
        return max((n for n in self.left if n <= room and (n != but or self.left[n] > 1)), default=0)

    def reduce(self) -> None:
        """Fix sequences that hold a dominating set: no packing is better than the best one that has them."""
        for length in sorted(self.left, reverse=True):
            while length in self.left:
                room = self.size - length
                mate = self.largest(room, length)
                if not mate:  # nothing fits beside it
                    count = self.left[length]
                    self.put(length, count, 1, self.sequences, 0)
                    self.sequences += count
                    continue
                smallest = min(self.left)
                if mate < room and 2 * smallest <= room:
                    break  # two or more shorter pieces may do better than the longest mate
                if mate == length:
                    count = self.left[length] // 2
                    self.put(length, 2 * count, 2, self.sequences, 0)
                else:
                    count = min(self.left[length], self.left[mate])
                    self.put(length, count, 1, self.sequences, 0)
                    self.put(mate, count, 1, self.sequences, length)
                self.sequences += count

    def best_fit(self) -> None:
        """Longest first, each piece into the fullest sequence that it fits."""
        spaces: dict[int, list[Space]] = {}
        for length in sorted(self.left, reverse=True):
            while length in self.left:
                used = max((u for u in spaces if u + length <= self.size), default=0)
                if used:
                    space = spaces[used].pop()
                    if not spaces[used]:
                        del spaces[used]
                else:
                    each = self.size // length
                    space = Space(0, self.sequences, -(-self.left[length] // each))
                    self.sequences += space.count
                count, each = self.left[length], (self.size - space.used) // length
                full = min(space.count, count // each)
                if full:
                    self.put(length, full * each, each, space.sequence, space.used)
                    spaces.setdefault(space.used + each * length, []).append(Space(0, space.sequence, full))
                rest = space.count - full
                if rest and length in self.left:  # fewer than a sequence takes
                    some = self.left[length]
                    self.put(length, some, some, space.sequence + full, space.used)
                    spaces.setdefault(space.used + some * length, []).append(Space(0, space.sequence + full, 1))
                    full, rest = full + 1, rest - 1
                if rest:
                    spaces.setdefault(space.used, []).append(Space(0, space.sequence + full, rest))
            # The key holds how full a space is; keep it in the record too.
            spaces = {u: [Space(u, s.sequence, s.count) for s in found] for u, found in spaces.items()}


def plan_packing(counts: dict[int, int], size: int = SEQUENCE_LENGTH) -> tuple[list[Run], int]:
    """Places for ``counts[length]`` pieces of each length, and the number of sequences."""
    plan = _Plan(counts, size)
    plan.reduce()
    plan.best_fit()
    return plan.runs, plan.sequences


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: gapless from 0 in each sequence of at most ``size`` tokens."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row per length
    runs, _ = plan_packing(counts, size)
    numbered = with_slot(pieces, "length", ["doc_id", "piece", "ids_crc32"], "_slot", sum(counts.values()))
    plan = pieces.sparkSession.createDataFrame(
        runs, "length long, _first long, _last long, _each long, _sequence long, _offset long")
    step = F.col("_slot") - F.col("_first")
    # The plan has a few runs per length whatever the input, so it can be broadcast.
    return numbered.join(F.broadcast(plan), "length").where("_slot >= _first AND _slot < _last").select(
        *pieces.columns, (F.col("_sequence") + F.floor(step / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + F.pmod(step, F.col("_each")) * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece of a document: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Repeated rows are packed as often as they occur; further columns are ignored.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    shared_dir(docs.sparkSession)
    return pack_pieces(token_pieces(docs, vocabulary, size).checkpoint(), size)


def token_sequences(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, ids``, ready to be written for training."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = token_pieces(docs, vocabulary, size, with_ids=True)
    shared_dir(docs.sparkSession)
    packed = pack_pieces(pieces.checkpoint(), size)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return pack_documents(tables.read(spark, folder, "documents"))
