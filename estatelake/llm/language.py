"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes from both sides, labels every position,
and a document's probabilities are the mean over all its positions.  It is
trained here by backpropagation through time on a bounded sample of labelled
documents.  Long texts are read in windows, side by side, so every byte counts
and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm import tables
from estatelake.llm.sampling import labelled_sample

# Documents of each language to learn from, about.
EXAMPLES = 400
UNITS = 8
WINDOW = 128
# Windows that are read side by side.
LANES = 4096
UNKNOWN = "und"
FOLDS, HELD_OUT = 3, 1
Weights = dict[str, np.ndarray]


def _start(labels: int, units: int, rng: np.random.Generator) -> Weights:
    w = {}
    for side in "fb":
        w[f"in_{side}"] = rng.normal(0, 0.3, (3 * units, 256))
        w[f"state_{side}"] = rng.normal(0, 0.5 / units ** 0.5, (3 * units, units))
        w[f"out_{side}"] = rng.normal(0, 0.3, (labels, units))
    return w | {"bias": np.zeros((labels, 1))}


def _step(w: Weights, side: str, symbols: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """One position of every lane: update gate, reset gate, candidate, its state part, new state."""
    n = len(h)
    a, s = w[f"in_{side}"].take(symbols, axis=1), w[f"state_{side}"] @ h
    gates = np.tanh((a[: 2 * n] + s[: 2 * n]) * 0.5) * 0.5 + 0.5  # the logistic function
    keep, reset, part = gates[:n], gates[n:], s[2 * n:]
    new = np.tanh(a[2 * n:] + reset * part)
    return keep, reset, new, part, new + keep * (h - new)


def label_positions(w: Weights, symbols: np.ndarray) -> np.ndarray:
    """Probabilities (position, label, lane) for ``symbols`` (position, lane)."""
    steps, lanes = symbols.shape
    out = np.empty((steps, len(w["bias"]), lanes), w["bias"].dtype)
    out[:] = w["bias"]
    for side in "fb":
        h = np.zeros((w["state_f"].shape[1], lanes), w["bias"].dtype)
        for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
            h = _step(w, side, symbols[t], h)[-1]
            out[t] += w[f"out_{side}"] @ h
    np.exp(out - out.max(1, keepdims=True), out=out)
    out /= out.sum(1, keepdims=True)
    return out


def loss_and_gradient(w: Weights, symbols: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy over all positions, and its gradient by backpropagation through time."""
    steps, lanes = symbols.shape
    n = w["state_f"].shape[1]
    probs = label_positions(w, symbols)
    picked = (slice(None), labels, np.arange(lanes))
    loss = -np.log(np.maximum(probs[picked], 1e-30)).mean()
    probs[picked] -= 1
    error = probs / (steps * lanes)
    grad = {k: np.zeros_like(v) for k, v in w.items()}
    grad["bias"] += error.sum((0, 2))[:, None]
    for side in "fb":
        order = range(steps) if side == "f" else range(steps - 1, -1, -1)
        h, tape = np.zeros((n, lanes)), []
        for t in order:
            found = _step(w, side, symbols[t], h)
            tape.append((t, h, *found))
            h = found[-1]
        back = np.zeros((n, lanes))
        for t, before, keep, reset, new, part, after in reversed(tape):
            grad[f"out_{side}"] += error[t] @ after.T
            back = back + w[f"out_{side}"].T @ error[t]
            d_new = back * (1 - keep) * (1 - new ** 2)
            d_gates = np.concatenate([back * (before - new) * keep * (1 - keep), d_new * part * reset * (1 - reset)])
            d_in = np.concatenate([d_gates, d_new])
            d_state = np.concatenate([d_gates, d_new * reset])
            np.add.at(grad[f"in_{side}"].T, symbols[t], d_in.T)
            grad[f"state_{side}"] += d_state @ before.T
            back = back * keep + w[f"state_{side}"].T @ d_state
    return loss, grad


def train(texts: list[bytes], labels: list[int], count: int, steps: int = 500, lanes: int = 128, window: int = 64,
          rate: float = 0.02, seed: int = 0) -> Weights:
    """Weights fitted by Adam on windows drawn from the texts, each language as often as the others."""
    rng = np.random.default_rng(seed)
    w = _start(count, UNITS, rng)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    padded = [np.frombuffer(t.ljust(window), np.uint8) for t in texts]
    by_label = [np.flatnonzero(np.array(labels) == k) for k in range(count)]
    for i in range(1, steps + 1):
        drawn = rng.integers(0, count, lanes)
        picks = [padded[rng.choice(by_label[k])] for k in drawn]
        starts = [rng.integers(0, len(p) - window + 1) for p in picks]
        batch = np.stack([p[s:s + window] for p, s in zip(picks, starts)], axis=1)
        _, grad = loss_and_gradient(w, batch, drawn)
        for k, g in grad.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            step = rate * min(1.0, 2 * (1 - i / (steps + 1)))
            w[k] -= step * mean[k] / (1 - 0.9 ** i) / (np.sqrt(square[k] / (1 - 0.99 ** i)) + 1e-8)
    return {k: v.astype(np.float32) for k, v in w.items()}


def pooled(w: Weights, texts: list[bytes]) -> np.ndarray:
    """Each text's label probabilities: the mean over all its bytes (NaN for an empty text)."""
    lengths = np.array([len(t) for t in texts], np.int64)
    windows = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(texts)), windows)
    first = np.cumsum(lengths) - lengths
    within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = first[owner] + within * WINDOW
    sizes = np.minimum(WINDOW, first[owner] + lengths[owner] - starts)
    data = np.frombuffer(b"".join(texts) + bytes(WINDOW), np.uint8)
    total = np.zeros((len(texts), len(w["bias"])))
    order = np.argsort(-sizes, kind="stable")  # windows of like size together: less padding
    for i in range(0, len(order), LANES):
        lanes = order[i:i + LANES]
        places = np.arange(sizes[lanes[0]])[:, None]
        inside = places < sizes[lanes]
        symbols = np.where(inside, data[starts[lanes] + places], 0)
        np.add.at(total, owner[lanes], np.einsum("tkl,tl->lk", label_positions(w, symbols), inside.astype(np.float32)))
    with np.errstate(invalid="ignore"):
        return total / lengths[:, None]


def identify(docs: DataFrame, weights: Weights | None, languages: list[str]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; ``und`` with score 0 for texts that are NULL or have no letter."""
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"]
            read = np.array([weights is not None and t is not None and any(map(str.isalpha, t)) for t in texts], bool)
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if read.any():
                probs = pooled(weights, [t.encode() for t in texts[read]])
                names[read] = np.array(languages, object)[probs.argmax(1)]
                scores[read] = np.clip(probs.max(1), 0, 1)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "lang_pred": names, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def fit(docs: DataFrame, examples: int = EXAMPLES) -> tuple[Weights | None, list[str]]:
    """Weights and languages learned from the non-null ``lang`` of about ``examples`` documents each."""
    rows, sizes = labelled_sample(docs.where("text <> ''").select("text", "lang"), "lang", examples, ["text"])
    languages = sorted(sizes)
    if not rows:
        return None, []
    return train([r.text.encode() for r in rows], [languages.index(r.lang) for r in rows], len(languages)), languages


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two of three folds of the documents."""
    docs = tables.read(spark, folder, "documents")
    held_out = tables.fold(F.col("doc_id"), FOLDS) == HELD_OUT
    found = identify(docs, *fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
