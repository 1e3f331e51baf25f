"""A sorted vocabulary as minimal acyclic transducers, which give each term its place in the order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

ARC = np.dtype([("key", "<i8"), ("to", "<i4"), ("skip", "<i4")])


class Transducer:
    """The smallest automaton that accepts the given terms, with the number of terms that each arc passes over.

    ``arcs`` are ordered by ``key``, the state times 256 plus the byte read; the last state is the first one read.
    """

    def __init__(self, arcs: np.ndarray, ends: np.ndarray):
        self.arcs, self.ends = arcs, ends

    @classmethod
    def of(cls, terms: Iterable[bytes]) -> Transducer:
        """From distinct terms in ascending order."""
        numbers: dict[tuple, int] = {}
        sizes: list[int] = []  # how many terms end in or after each state
        arcs: list[tuple[int, int, int]] = []
        opened: list[tuple[list, bool]] = [([], False)]  # the states along the last term, not yet shared
        last = b""

        def close(depth: int) -> None:
            while len(opened) > depth:
                after, ends = opened.pop()
                shape = (ends, *after)
                number = numbers.get(shape)
                if number is None:
                    number = numbers[shape] = len(numbers)
                    size = int(ends)
                    for byte, to in after:
                        arcs.append((number << 8 | byte, to, size))
                        size += sizes[to]
                    sizes.append(size)
                if opened:
                    opened[-1][0].append((last[len(opened) - 1], number))

        for term in terms:
            common = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
            close(common + 1)
            last = term
            opened.extend(([], False) for _ in term[common:])
            opened[-1] = (opened[-1][0], True)
        close(0)
        return cls(np.array(arcs, ARC), np.array([shape[0] for shape in numbers], bool))

    def places(self, text: bytes) -> np.ndarray:
        """The place of each term of ``text``, which are set apart by one space; -1 for terms not held."""
        data = np.frombuffer(text + b" ", np.uint8)
        stops = np.flatnonzero(data == 32)
        at = np.concatenate([[0], stops[:-1] + 1])
        found, place = np.full(len(stops), -1), np.zeros(len(stops), np.int64)
        state, left = np.full(len(stops), len(self.ends) - 1), np.arange(len(stops))
        while len(left):
            byte = data[at[left]]
            done = byte == 32
            whole = left[done & self.ends[state[left]]]
            found[whole] = place[whole]
            left, byte = left[~done], byte[~done]
            if not len(self.arcs):
                break
            key = state[left] << 8 | byte
            arc = self.arcs[np.minimum(np.searchsorted(self.arcs["key"], key), len(self.arcs) - 1)]
            held = arc["key"] == key
            left, arc = left[held], arc[held]
            state[left] = arc["to"]
            place[left] += arc["skip"]
            at[left] += 1
        return found

    def terms(self) -> Iterator[bytes]:
        """All terms in order."""
        starts = np.searchsorted(self.arcs["key"], np.arange(len(self.ends) + 1) << 8).tolist()
        labels, to, ends = (self.arcs["key"] & 255).tolist(), self.arcs["to"].tolist(), self.ends.tolist()
        stack = [(len(ends) - 1, b"")]
        while stack:
            state, read = stack.pop()
            if ends[state]:
                yield read
            stack.extend((to[i], read + bytes([labels[i]])) for i in range(starts[state + 1] - 1, starts[state] - 1, -1))
