"""Toxicity by the nearest labelled texts, compared by exact TF-IDF cosine.

Terms are lower-case words and the first letters of words, which catch inflected
forms.  Only terms that separate the two labels in the examples are compared.
The examples lie in an inverted index whose postings are cut into blocks of
examples; the greatest weight of each term in a block bounds every cosine there,
so a search ends once no block left can reach the neighbours found.  Neighbours
vote by closeness, and their votes are calibrated on the examples themselves.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm import tables
from estatelake.llm.sampling import labelled_sample

# Examples of each label in the index, about, and terms compared at most.
EXAMPLES = 4000
TERMS = 4096
STEM = 4
NEIGHBOURS = 15
BLOCK = 64
THRESHOLD = 0.3
FOLDS, HELD_OUT = 4, 2
_WORD = re.compile(r"[^\W\d_]+")
SCORES = "doc_id long, score double, predicted int, neighbours array<long>, cosines array<double>"


def term_counts(text: str | None, known: Iterable[str] | None = None) -> Counter:
    """How often each term occurs in the whole text; of the ``known`` terms only, where they are given."""
    words = Counter(_WORD.findall((text or "").lower()))
    out: Counter = Counter()
    for word, n in words.items():
        stem = word[:STEM] + "*"
        if known is None or word in known:
            out[word] += n
        if known is None or stem in known:
            out[stem] += n
    return out


def separating_terms(counts: list[Counter], toxic: np.ndarray, most: int = TERMS) -> list[str]:
    """Terms that toxic texts hold more often than others by more than chance, the clearest first.

    The chi-square statistic must exceed what the best of so many unrelated terms would reach.
    """
    seen = [Counter(t for c, y in zip(counts, toxic) if y == label for t in c) for label in (0, 1)]
    sizes = [max(1, int((toxic == label).sum())) for label in (0, 1)]
    tested = seen[0].keys() | seen[1].keys()
    least = 2 * math.log(len(tested) + 1) + 4
    found = []
    for term in tested:
        a, b = seen[0][term], seen[1][term]
        share = (a + b) / sum(sizes)
        if a + b >= 3 and share < 1:
            chi = (a / sizes[0] - b / sizes[1]) ** 2 / (share * (1 - share) * (1 / sizes[0] + 1 / sizes[1]))
            if chi > least and b / sizes[1] > a / sizes[0]:
                found.append((-chi, term))
    return [term for _, term in sorted(found)[:most]]


class Example(NamedTuple):
    doc_id: int | None
    toxic: int
    weight: float
    counts: Counter


class BlockMaxIndex:
    """Examples by term; ``nearest`` is exact: it skips only blocks that can't hold a nearer example."""

    def __init__(self, examples: list[Example], idf: dict[str, float]):
        self.number = {term: i for i, term in enumerate(idf)}
        self.idf = np.array(list(idf.values()))
        vectors = [self.vector(e.counts) for e in examples]
        # Examples with the same leading term share blocks, so that few blocks hold large weights of a term.
        order = sorted(range(len(examples)), key=lambda i: int(vectors[i][0][vectors[i][1].argmax()]) if len(vectors[i][0]) else -1)
        self.examples = [examples[i] for i in order]
        self.blocks = max(1, -(-len(examples) // BLOCK))
        self.bounds = np.zeros((len(idf), self.blocks))
        postings: list[list[tuple[int, float]]] = [[] for _ in idf]
        for place, i in enumerate(order):
            for term, value in zip(*vectors[i]):
                postings[term].append((place, value))
                self.bounds[term, place // BLOCK] = max(self.bounds[term, place // BLOCK], value)
        self.postings = [(np.array([p for p, _ in found], np.int64), np.array([v for _, v in found])) for found in postings]

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        known = sorted((self.number[t], n) for t, n in counts.items() if t in self.number)
        terms = np.array([t for t, _ in known], np.int64)
        values = (1 + np.log([n for _, n in known])) * self.idf[terms] if known else np.zeros(0)
        return terms, values / (np.sqrt((values ** 2).sum()) or 1.0)

    def nearest(self, counts: Counter, k: int = NEIGHBOURS) -> list[tuple[float, int]]:
        """Up to ``k`` (cosine, place) with a cosine above 0, the nearest first; of equally near ones, any."""
        terms, values = self.vector(counts)
        best: list[tuple[float, int]] = []
        reach = values @ self.bounds[terms]
        blocks = np.argsort(-reach, kind="stable")[:np.count_nonzero(reach > 0)]
        start, size = 0, 4
        while start < len(blocks) and (len(best) < k or reach[blocks[start]] > best[-1][0] + 1e-12):
            opened = np.zeros(self.blocks, bool)
            opened[blocks[start:start + size]] = True
            cosines = np.zeros(self.blocks * BLOCK)
            for term, value in zip(terms, values):
                places, weights = self.postings[term]
                inside = opened[places // BLOCK]
                cosines[places[inside]] += value * weights[inside]
            near = np.flatnonzero(cosines > (best[-1][0] if len(best) == k else 0))
            near = near[np.argsort(-cosines[near], kind="stable")[:k]]
            best = sorted(best + [(float(cosines[p]), int(p)) for p in near], key=lambda x: -x[0])[:k]
            start, size = start + size, 2 * size
        return best


class Model:
    """The index and the calibration of its votes."""

    def __init__(self, examples: list[Example], idf: dict[str, float]):
        self.index = BlockMaxIndex(examples, idf)
        self.terms = frozenset(idf)
        self.prior = sum(e.weight * e.toxic for e in examples) / sum(e.weight for e in examples)
        # What texts without any separating term were labelled.
        bare = [e for e in examples if not e.counts.keys() & self.terms]
        self.bare = (self.prior + sum(e.weight * e.toxic for e in bare)) / (1 + sum(e.weight for e in bare))
        votes = [(self.vote(e.counts, but=i), e) for i, e in enumerate(self.index.examples) if e.counts.keys() & self.terms]
        self.steps, self.rates = _rising_rates(votes, self.prior)

    def vote(self, counts: Counter, but: int) -> float:
        """The vote on an example by the others."""
        return self.count_votes([(c, p) for c, p in self.index.nearest(counts, NEIGHBOURS + 1) if p != but])

    def count_votes(self, found: list[tuple[float, int]]) -> float:
        closeness = [(1 / (1.02 - min(c, 1.0)), self.index.examples[p]) for c, p in found]
        total = sum(w * e.weight for w, e in closeness)
        return sum(w * e.weight * e.toxic for w, e in closeness) / total if total else self.prior

    def score(self, counts: Counter) -> tuple[float, list[tuple[float, int]]]:
        if not counts:
            return self.bare, []
        near = self.index.nearest(counts)
        place = np.searchsorted(self.steps, self.count_votes(near), side="right") - 1
        return float(self.rates[max(0, place)]), near


def _rising_rates(votes: list[tuple[float, Example]], prior: float) -> tuple[np.ndarray, np.ndarray]:
    """The share of toxic examples as a rising step function of the vote: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for vote, e in sorted(votes, key=lambda v: v[0]):
        if pools and pools[-1][0] == vote:
            pools[-1][1] += e.weight * e.toxic
            pools[-1][2] += e.weight
        else:
            pools.append([vote, e.weight * e.toxic, e.weight])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            _, toxic, weight = pools.pop()
            pools[-1][1] += toxic
            pools[-1][2] += weight
    if not pools:
        return np.zeros(1), np.array([prior])
    return np.array([p[0] for p in pools]), np.array([(p[1] + prior) / (p[2] + 1) for p in pools])


def document_frequencies(docs: DataFrame, terms: list[str]) -> tuple[dict[str, int], int]:
    """In how many of all documents each term occurs, and the number of documents."""
    known = frozenset(terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = Counter(), 0
        for batch in batches:
            rows += len(batch)
            for text in batch["text"]:
                seen.update(term_counts(text, known).keys())
        yield pd.DataFrame([("", rows), *seen.items()], columns=["term", "n"])

    found = docs.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {r.term: r.n for r in found.collect()}  # at most a row per separating term
    return counts, counts.pop("", 0)


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Model | None:
    """A model from ``labels`` (``doc_id, toxic``; about ``examples`` of each are indexed, and one labelled twice
    counts as toxic if any label says so) and the term statistics of all ``docs``.  None where nothing is labelled."""
    single = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ids, sizes = labelled_sample(single, "toxic", examples, ["doc_id"])
    chosen = F.broadcast(docs.sparkSession.createDataFrame(ids, "doc_id long, toxic int"))  # bounded by ``examples``
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").limit(4 * examples).collect()
    if not rows:
        return None
    rows = list({(r.text, r.toxic): r for r in rows}.values())  # copies would make any of their words look telling
    picked = Counter(r.toxic for r in rows)
    counts = [term_counts(r.text) for r in rows]
    weights = np.array([sizes[r.toxic] / picked[r.toxic] for r in rows])
    terms = separating_terms(counts, np.array([r.toxic for r in rows]))
    seen, total = document_frequencies(docs, terms)
    idf = {t: math.log((total + 1) / (seen.get(t, 0) + 0.5)) for t in terms}
    known = idf.keys()
    return Model([Example(r.doc_id, int(r.toxic), float(w), Counter({t: n for t, n in c.items() if t in known}))
                  for r, c, w in zip(rows, counts, weights)], idf)


def score_toxicity(docs: DataFrame, model: Model | None, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` and the evidence: ids and cosines of the nearest labelled documents.

    The score is the chance that a text is labelled toxic.  A text without any separating term, such as a NULL or
    empty one, gets the rate of such examples; with no model every score is 0.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the number of examples and terms

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fitted = shipped.value

        @lru_cache(maxsize=50_000)
        def of(key: tuple[tuple[str, int], ...]) -> tuple[float, list[int], list[float]]:
            chance, near = fitted.score(Counter(dict(key)))
            return chance, [fitted.index.examples[p].doc_id for _, p in near], [float(c) for c, _ in near]

        for batch in batches:
            found = [(0.0, [], []) if fitted is None else of(tuple(sorted(term_counts(t, fitted.terms).items())))
                     for t in batch["text"]]
            scores = np.array([f[0] for f in found], float)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": scores,
                                "predicted": (scores >= threshold).astype("int32"),
                                "neighbours": [f[1] for f in found], "cosines": [f[2] for f in found]})

    return docs.select("doc_id", "text").mapInPandas(score, SCORES)


def without_toxic(docs: DataFrame, model: Model | None, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose score stays under the threshold."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shipped.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield batch.filter(pa.array([fitted is None or fitted.score(term_counts(t, fitted.terms))[0] < threshold
                                         for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def fit_on_folds(spark: SparkSession, folder: str, docs: DataFrame) -> Model | None:
    """A model of the labels outside the held-out fold."""
    labels = tables.read(spark, folder, "labels").select("doc_id", "toxic")
    return fit(docs, labels.where(tables.fold(F.col("doc_id"), FOLDS) != HELD_OUT))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being toxic, with the labelled documents most like it."""
    docs = tables.read(spark, folder, "documents")
    found = score_toxicity(docs, fit_on_folds(spark, folder, docs))
    held_out = tables.fold(F.col("doc_id"), FOLDS) == HELD_OUT
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted", "neighbours", "cosines")
