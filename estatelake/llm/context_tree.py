"""Scoring texts with a byte-level context tree, and with word frequencies as a base line.

A context is the last few bytes.  The next byte is eight binary decisions, and at
each the Krichevsky-Trofimov estimates of all depths are mixed with the weights of
context-tree weighting.  Every context that occurs is kept, however rare, in a table
of byte strings that grows with the texts.  Contexts with the same last bytes are
weighted together; only the short contexts above them meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm import tables
from estatelake.llm.shingles import mixed, word_hashes
from estatelake.session import new_work_dir, shared_dir

# Bytes of the longest context, and of the contexts above which the tree is put together on the driver.
DEPTH, NEAR = 6, 2
# Groups that the contexts of ``NEAR`` bytes are dealt into.
GROUPS = 256
# Words and byte strings whose values go to every task; the others are joined.
COMMON_WORDS, COMMON_GRAMS = 1 << 17, 3 << 20
FOLDS, HELD_OUT = 7, 2
# Ends a text, as a byte and among the hashes of words.
END, END_WORD = 0, 0
_PART = 1 << 18
# Bytes whose contexts, or words, a task sorts at a time, and different byte strings that it holds, about.
_SORTED, _HELD = 1 << 21, 1 << 22
_LOG2 = np.log(2)
_LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))


def words_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words, A to Z in lower case, with an end for each text; and the text of each."""
    data = [(t or "").encode().translate(_LOWER) for t in texts]
    words, starts = word_hashes(b" ".join(data))
    first = np.cumsum([0] + [len(d) + 1 for d in data[:-1]])
    owner = np.searchsorted(first, starts, side="right") - 1
    return np.r_[words.view(np.int64), np.full(len(texts), END_WORD)], np.r_[owner, np.arange(len(texts))]


def _joined(texts: list[str | None]) -> np.ndarray:
    """The texts' bytes, each after ``DEPTH`` zero bytes and ended by one."""
    return np.frombuffer(b"".join(bytes(DEPTH) + (t or "").encode() + bytes([END]) for t in texts), np.uint8)


def _places(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Where each symbol to predict lies in the joined bytes, and the text that it belongs to."""
    sizes = np.array([len((t or "").encode()) + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    return np.arange(len(owner)) + DEPTH * (owner + 1), owner


def _parts(texts: list[str | None], most: int = _PART) -> Iterator[tuple[int, list[str | None]]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size > most or i == len(texts) - 1:
            yield start, texts[start:i + 1]
            start, size = i + 1, 0


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte (lowest) with the ``DEPTH`` bytes before it, the nearest highest; and the text that it belongs to."""
    data, (places, owner) = _joined(texts).astype(np.int64), _places(texts)
    grams = data[DEPTH:].copy()
    for d in range(1, DEPTH + 1):
        grams |= data[DEPTH - d:-d] << 8 * (DEPTH + 1 - d)
    return grams[places - DEPTH], owner


def _summed(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*found))
    order = np.argsort(keys, kind="stable")  # quick on runs that are sorted already
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(counts, starts)


def gram_counts(docs: DataFrame) -> DataFrame:
    """``gram, n``: all byte strings of ``text``, and how often they occur where ``learn`` holds."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for batch in batches:
            learn = batch["learn"].to_numpy(np.int64)
            for start, part in _parts(list(batch["text"]), _SORTED):
                grams, owner = _grams(part)
                found.append(np.unique(grams << 1 | learn[start + owner], return_counts=True))
                size += len(found[-1][0])
                if size > _HELD:
                    found = [_summed(found)]
                    size = len(found[0][0])
                    if size > _HELD // 2:
                        yield counted(found)
                        found, size = [], 0
        if found:
            yield counted(found)

    def counted(found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        keys, counts = _summed(found)
        return pd.DataFrame(dict(zip(("gram", "n"), _summed([(keys >> 1, counts * (keys & 1))]))))

    return docs.select("text", "learn").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: hashes of words and how often they occur, the end of each text included."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for batch in batches:
            for _, part in _parts(list(batch["text"])):
                found.append(words_of(part)[0])
                size += len(found[-1])
                if size > _SORTED:
                    yield summed(found)
                    found, size = [], 0
        if found:
            yield summed(found)

    def summed(found: list[np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("word", "n"), np.unique(np.concatenate(found), return_counts=True))))

    return docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = x.copy()
    for i in range(1, 8):
        shift *= x + i
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) - np.log(shift)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of the decisions seen, by Krichevsky and Trofimov; 0 where there were none."""
    out = np.zeros(zeros.shape)
    seen = (zeros + ones) > 0
    a, b = zeros[seen].astype(float), ones[seen].astype(float)
    out[seen] = _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1) - np.log(np.pi)
    return out


class _Level(NamedTuple):
    """Decisions on one bit of the next byte, after the contexts of one length that occur."""
    names: np.ndarray  # the context, then the bits decided before
    zeros: np.ndarray
    ones: np.ndarray
    log: np.ndarray  # of the weighted probability of all that was seen here
    stop: np.ndarray  # the weight of this context against longer ones
    above: np.ndarray  # the place of the context one byte shorter


def _levels(names: np.ndarray, sums: list[np.ndarray], bit: int, depth: int, end: int) -> list[_Level]:
    """The levels from ``depth`` up to ``end`` bytes; ``sums`` are zeros, ones and, but for leaves, the logs of longer contexts."""
    out = []
    for d in range(depth, end - 1, -1):
        own = _log_estimate(*sums[:2])
        log = np.logaddexp(own, sums[2]) - _LOG2 if len(sums) > 2 else own
        stop = np.exp(own - _LOG2 - log) if len(sums) > 2 else np.ones(len(own))
        shorter, above = _shorter(names, bit) if d else (names, np.zeros(len(names), np.int64))
        out.append(_Level(names, *sums[:2], log, stop, above))
        names, sums = shorter, [np.bincount(above, x, len(shorter)) for x in (*sums[:2], log)]
    return out


def _shorter(names: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(names >> bit + 8 << bit | names & (1 << bit) - 1, return_inverse=True)


def _mixed(levels: list[_Level], state: np.ndarray) -> np.ndarray:
    """Mixes the estimates from the shortest context to the longest.

    ``state`` has, for the shortest contexts, the mixture of those above, the weight left, and the last estimate.
    """
    for i, level in enumerate(reversed(levels)):
        sofar, left, last = state[:, level.above] if i else state
        seen = level.zeros + level.ones
        last = np.where(seen > 0, (level.ones + 0.5) / (seen + 1), last)  # a context never seen adds nothing new
        state = np.stack([sofar + left * level.stop * last, left * (1 - level.stop), last])
    return state


def _leaves(grams: np.ndarray, n: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray, list[_Level]]:
    """The value of a bit in each of the sorted ``grams``, the leaf that decides it, and the levels up to ``NEAR`` bytes."""
    names, value = grams >> 8 - bit, grams >> 7 - bit & 1
    new = np.r_[True, names[1:] != names[:-1]]
    leaf = np.cumsum(new) - 1
    return value, leaf, _levels(names[new], [np.bincount(leaf, n * (1 - value)), np.bincount(leaf, n * value)], bit, DEPTH, NEAR)


def _top(near: pd.DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each bit, the decisions after ``NEAR`` bytes and what ``_mixed`` makes of the shorter contexts above them."""
    out = {}
    for bit, rows in near.sort_values("name").groupby("bit"):
        names = rows["name"].to_numpy()
        shorter, above = _shorter(names, bit)
        levels = _levels(shorter, [np.bincount(above, rows[c], len(shorter)) for c in ("zeros", "ones", "log")], bit, NEAR - 1, 0)
        root = np.repeat([[0.0], [1.0], [0.5]], len(levels[-1].names), 1)
        out[bit] = names, _mixed(levels, root)[:, above]
    return out


def gram_logs(counts: DataFrame) -> DataFrame:
    """``gram, n, log``: log10 of the last byte of each byte string after the bytes before it; ``n`` may be 0."""
    groups = counts.groupBy(F.pmod(F.xxhash64(F.shiftright("gram", 8 * (DEPTH + 1 - NEAR))), F.lit(GROUPS)).alias("group"))

    def weigh(rows: pd.DataFrame) -> pd.DataFrame:
        rows, found = rows.sort_values("gram"), []
        for bit in range(8):
            near = _leaves(rows["gram"].to_numpy(), rows["n"].to_numpy(), bit)[2][-1]
            found.append(pd.DataFrame({"bit": bit, "name": near.names, "zeros": near.zeros, "ones": near.ones, "log": near.log}))
        return pd.concat(found)

    # No more than the decisions after two bytes.
    top = _top(groups.applyInPandas(weigh, "bit int, name long, zeros double, ones double, log double").toPandas())
    shipped = counts.sparkSession.sparkContext.broadcast(top)

    def predict(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("gram")
        log = np.zeros(len(rows))
        for bit in range(8):
            value, leaf, levels = _leaves(rows["gram"].to_numpy(), rows["n"].to_numpy(), bit)
            names, state = shipped.value[bit]
            one = _mixed(levels, state[:, np.searchsorted(names, levels[-1].names)])[0]
            log += np.log10(np.where(value == 1, one[leaf], 1 - one[leaf]))
        return pd.DataFrame({"gram": rows["gram"], "n": rows["n"], "log": log})

    return groups.applyInPandas(predict, "gram long, n long, log float")


class Tree(NamedTuple):
    """All contexts with the bytes that follow them, as ``gram, n``."""
    counts: DataFrame

    def logs_of(self, grams: np.ndarray) -> np.ndarray:
        """log10 of the last bytes of a few byte strings, sorted and distinct."""
        wanted = self.counts.sparkSession.createDataFrame(pd.DataFrame({"gram": grams, "n": 0}))
        every = self.counts.union(wanted).groupBy("gram").agg(F.sum("n").alias("n"))
        return gram_logs(every).join(wanted.select("gram"), "gram").sort("gram").toPandas()["log"].to_numpy()

    @property
    def logs(self) -> np.ndarray:
        """log10 of every next byte, a row for each of the longest contexts; for small trees."""
        contexts = np.unique(self.counts.select("gram").toPandas()["gram"].to_numpy() >> 8)
        return self.logs_of((contexts[:, None] << 8 | np.arange(256)).ravel()).reshape(-1, 256)


def fit_tree(training: DataFrame) -> Tree:
    """The tree of every context in the texts; where ``learn`` is false, they only name what will be looked up."""
    spark = training.sparkSession
    if "learn" not in training.columns:
        training = training.withColumn("learn", F.lit(True))
    folder = new_work_dir(spark, "contexts")
    gram_counts(training).write.parquet(folder)
    return Tree(spark.read.schema("gram long, n long").parquet(folder))


def log_probabilities(tree: Tree, texts: list[str | None]) -> np.ndarray:
    """log10 of the probability of a few texts, their ends included."""
    grams, owner = _grams(texts)
    names, place = np.unique(grams, return_inverse=True)
    return np.bincount(owner, tree.logs_of(names)[place], len(texts))


class Values(NamedTuple):
    """Values by byte string, in tables where a string has one cell; those whose cell is taken go to the next table."""
    tables: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, names: np.ndarray, values: np.ndarray) -> Values:
        tables = []
        while len(names):
            bits = max(4, len(names).bit_length())
            held, logs = np.full(1 << bits, -1), np.zeros(1 << bits, np.float32)
            cells = cls._cells(names, len(tables), bits)
            held[cells], logs[cells] = names, values
            # Of several strings in a cell the last one stays, with its value.
            left = held[cells] != names
            names, values = names[left], values[left]
            tables.append((held, logs))
        return cls(tables)

    @staticmethod
    def _cells(names: np.ndarray, table: int, bits: int) -> np.ndarray:
        spread = (names.astype(np.uint64) + np.uint64(table)) * np.uint64(0x9E3779B97F4A7C15 + (table << 33))
        return (spread >> np.uint64(64 - bits)).astype(np.int64)

    def values_of(self, names: np.ndarray) -> np.ndarray:
        """The value of each name, NaN for those not held."""
        out, left = np.full(len(names), np.nan, np.float32), np.arange(len(names))
        for i, (held, logs) in enumerate(self.tables):
            wanted = names[left]
            cells = self._cells(wanted, i, len(held).bit_length() - 1)
            here = held[cells] == wanted
            out[left[here]] = logs[cells[here]]
            left = left[~here]
        return out


def _common(logs: DataFrame) -> tuple[Values, Column]:
    """The most frequent byte strings with their logs; and the condition for the others."""
    size = F.floor(4 * F.log2(F.col("n") + 1))
    least, total = 0, 0
    for row in logs.groupBy(size.alias("size")).count().sort(F.desc("size")).collect():  # four rows for each power of two
        total += row["count"]
        if total > COMMON_GRAMS:
            least = row["size"] + 1
            break

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grams": [batch["gram"].to_numpy().tobytes()], "logs": [batch["log"].to_numpy().tobytes()]})

    # As plain bytes they take the least of the driver's memory.
    rows = logs.where(size >= least).select("gram", "log").mapInPandas(pack, "grams binary, logs binary").toLocalIterator()
    packed = [(np.frombuffer(row.grams, np.int64), np.frombuffer(row.logs, np.float32)) for row in rows]
    grams, values = map(np.concatenate, zip(*packed)) if packed else (np.zeros(0, np.int64), np.zeros(0, np.float32))
    return Values.of(grams, values), size < least


def score_documents(docs: DataFrame, training: DataFrame | Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``score`` is the tree's log10 probability of the text and ``base_score`` that of its words by their smoothed
    frequency, both learned from ``training``: other texts, or the rows of ``docs`` for which a condition holds.
    NULL counts as an empty text, of which only the end is scored.  With nothing to learn from, every byte is
    equally likely.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    if isinstance(training, Column):
        texts = docs.select("text", F.coalesce(training, F.lit(False)).alias("learn"))
    else:
        texts = docs.select("text", F.lit(False).alias("learn")).union(training.select("text", F.lit(True)))
    folder = new_work_dir(spark, "context-logs")
    gram_logs(fit_tree(texts).counts).write.parquet(folder)
    logs = spark.read.schema("gram long, n long, log float").parquet(folder)
    frequent, others = _common(logs)
    counts = word_counts(texts.where("learn")).checkpoint()
    n, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas().sort_values("word").to_numpy(np.int64)
    shipped = spark.sparkContext.broadcast((frequent, common))  # bounded by the constants above

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, common = shipped.value
        names, known = common[:, 0], np.log10((common[:, 1] + 1) / (n + distinct + 1))
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, texts = batch["doc_id"].astype("Int64"), list(batch["text"])
            logs = np.zeros(len(texts))
            for start, part in _parts(texts, _SORTED):
                every, owner = _grams(part)
                values = frequent.values_of(every)
                rare = np.isnan(values)
                logs[start:start + len(part)] = np.bincount(owner[~rare], values[~rare], len(part))
                yield from _rare(row + start + owner[rare], every[rare], True)
            for start, part in _parts(texts):
                words, owner = words_of(part)
                found, place = _looked_up(names, words)
                rows = row + np.arange(len(part))
                yield pd.DataFrame({
                    # A key of its own deals a row out evenly where rare words meet their counts.
                    "row": rows, "is_gram": False, "word": mixed(rows.astype(np.uint64)).view(np.int64), "times": 0,
                    "n_tokens": np.bincount(owner, minlength=len(part)),
                    "n_common": np.bincount(owner[found], minlength=len(part)),
                    "base": np.bincount(owner[found], known[place[found]], len(part)),
                    "doc_id": ids.iloc[start:start + len(part)].array, "score": logs[start:start + len(part)]})
                yield from _rare(row + owner[~found], words[~found], False)
                row += len(part)

    schema = ("row long, is_gram boolean, word long, times long, n_tokens long, n_common long, base double, doc_id long, "
              "score double")
    values = counts.select(F.lit(False).alias("is_gram"), "word", "n", F.lit(0.0).alias("log")).union(
        logs.where(others).select(F.lit(True), "gram", F.lit(0), "log"))
    seen = F.coalesce(F.col("n"), F.lit(0))
    rare = F.when(F.col("is_gram"), 0.0).otherwise(F.col("times") * F.log10((seen + 1) / F.lit(float(n + distinct + 1))))
    rows = docs.select("doc_id", "text").mapInPandas(score, schema).join(values, ["is_gram", "word"], "left")
    return rows.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_common") + F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), F.sum(F.col("base") + rare).alias("base_score"),
        F.sum(F.col("score") + F.col("times") * F.coalesce("log", F.lit(0.0))).alias("score")).drop("row")


def _looked_up(names: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``names``, and where."""
    place = np.minimum(np.searchsorted(names, wanted), max(0, len(names) - 1))
    return names[place] == wanted if len(names) else np.zeros(len(wanted), bool), place


def _rare(rows: np.ndarray, names: np.ndarray, is_gram: bool) -> Iterator[pd.DataFrame]:
    if len(rows):
        found = pd.DataFrame({"row": rows, "word": names}).groupby(["row", "word"], sort=False).size().reset_index(name="times")
        yield found.assign(is_gram=is_gram, n_tokens=0, n_common=0, base=0.0, doc_id=pd.array([None] * len(found), "Int64"), score=0.0)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a tree learned from six of seven folds."""
    docs = tables.read(spark, folder, "documents")
    held_out = tables.fold(F.col("doc_id"), FOLDS) == HELD_OUT
    found = score_documents(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
