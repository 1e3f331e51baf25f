"""Hashes of words and of runs of words, the same in every process."""

from __future__ import annotations

import numpy as np

from estatelake.llm.tables import BLANKS

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_BLANK = np.isin(np.arange(256), list(BLANKS.encode()))
# Powers of the step and of its inverse, as far as the longest text so far needs them.
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(size: int) -> list[np.ndarray]:
    while len(_powers[0]) < size:
        for i, step in enumerate((_STEP, _BACK)):
            _powers[i] = np.concatenate([_powers[i], _powers[i] * (_powers[i][-1:] * step)])
    return _powers


def word_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word between white space starts, and where the byte after it is."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _BLANK[data], [True]])))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word between white space, and where it starts.

    A word's hash is a difference of running sums, so the whole text is hashed at once.
    """
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_places(data)
    up, down = _power(len(data) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_VALUES[data] * up[:len(data)])])
    return mixed((sums[ends] - sums[starts]) * down[starts]), starts


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive word hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    # The hash of a longer run follows from those of the two shorter runs that it is made of.
    out, done = words, 1
    for bit in bin(size)[3:]:
        out, done = out[:-done] * np.uint64(pow(int(_STEP), done, 1 << 64)) + out[done:], 2 * done
        if bit == "1":
            out, done = out[:-1] * _STEP + words[done:], done + 1
    return mixed(out)
