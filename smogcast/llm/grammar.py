"""Run-length grammar of a sequence by recompression, and exact extension queries on it.

Block compression (each maximal block of one symbol becomes a symbol) and pair compression (symbols are
parted in two classes, and every neighbouring pair from the first and the second class becomes a symbol)
alternate until no symbol repeats. Equal stretches of the sequence are replaced alike but for a few symbols
at their ends, so two stretches are compared symbol by symbol, high in the grammar, in logarithmic time.
"""

from __future__ import annotations

import numpy as np

_SHUFFLE = 0x9E3779B97F4A7C15


class Grammar:
    """Grammar over a sequence of whole numbers whose first and last ones occur nowhere else.

    A node is one symbol of one level; the nodes of a level follow each other. ``forward[i, j]`` gives how far
    the stretches that start at `i` and `j` agree, and ``backward`` does so for stretches that end there.
    """

    def __init__(self, sequence: np.ndarray):
        level = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
        sizes = np.ones(len(level), dtype=np.int64)
        symbols, lengths, firsts, starts = [level], [sizes], [], [0]
        blocks = True
        turn = 0
        while level.max() + 1 < len(level):
            joined = level[1:] == level[:-1] if blocks else _pairs(level, turn)
            first = np.flatnonzero(np.concatenate(([True], ~joined)))
            count = np.diff(np.append(first, len(level)))
            # A block is its symbol and its size. A pair is its two symbols, which differ; a single one is put twice.
            second = count if blocks else level[first + count - 1]
            blocks = not blocks
            turn += 1
            if not joined.any():
                continue
            key = level[first] * (second.max() + 1) + second
            sizes = np.add.reduceat(sizes, first)
            level = np.unique(key, return_inverse=True)[1].astype(np.int64)
            starts.append(starts[-1] + len(symbols[-1]))
            firsts.append(first)
            symbols.append(level)
            lengths.append(sizes)
        self._symbols = np.concatenate(symbols)
        self._lengths = np.concatenate(lengths)
        self._forward = self._links(symbols, firsts, starts, ends=False)
        self._backward = self._links(symbols, firsts, starts, ends=True)

    @staticmethod
    def _links(symbols: list[np.ndarray], firsts: list[np.ndarray], starts: list[int], ends: bool):
        """For every node: the parent it is the outermost child of, its own outermost child, and its block's rest."""
        up, down, rest = [], [np.full(len(symbols[0]), -1)], []
        for n, level in enumerate(symbols):
            parents = np.full(len(level), -1)
            if n < len(firsts):
                outer = np.append(firsts[n][1:], len(level)) - 1 if ends else firsts[n]
                parents[outer] = starts[n + 1] + np.arange(len(outer))
                down.append(starts[n] + outer)
            up.append(parents)
            place = np.arange(len(level))
            border = np.flatnonzero(level[1:] != level[:-1])
            block = np.searchsorted(border, place)
            if ends:
                rest.append(place - np.concatenate(([0], border + 1))[block] + 1)
            else:
                rest.append(np.append(border, len(level) - 1)[block] - place + 1)
        return np.concatenate(up), np.concatenate(down), np.concatenate(rest)

    def forward(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many places agree from `i` and `j` on, these included; `i` and `j` differ everywhere."""
        return self._extend(i, j, self._forward, 1)

    def backward(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many places agree from `i` and `j` back, these included."""
        return self._extend(i, j, self._backward, -1)

    def _extend(self, i: np.ndarray, j: np.ndarray, links, step: int) -> np.ndarray:
        up, down, rest = links
        agree = np.zeros(len(i), dtype=np.int64)
        query, i, j = np.arange(len(i)), np.asarray(i), np.asarray(j)
        while len(query):
            above_i, above_j = up[i], up[j]
            rise = (above_i >= 0) & (above_j >= 0) & (self._symbols[above_i] == self._symbols[above_j])
            equal = self._symbols[i] == self._symbols[j]
            move = np.where(equal & ~rise, np.minimum(rest[i], rest[j]), 0)
            agree[query] += move * self._lengths[i]
            i = np.where(rise, above_i, np.where(equal, i + step * move, down[i]))
            j = np.where(rise, above_j, np.where(equal, j + step * move, down[j]))
            left = i >= 0
            query, i, j = query[left], i[left], j[left]
        return agree


def _pairs(level: np.ndarray, turn: int) -> np.ndarray:
    """Which places join the next one: those of the first class before one of the second class.

    Classes come from hashed symbols; of both orders the one that joins more pairs is taken.
    """
    hashed = (level.astype(np.uint64) + np.uint64(1)) * np.uint64(_SHUFFLE)
    hashed ^= hashed >> np.uint64(29)
    hashed *= np.uint64(_SHUFFLE + 2 * turn)
    second = (hashed >> np.uint64(40)) & np.uint64(1) == 1
    one, other = ~second[:-1] & second[1:], second[:-1] & ~second[1:]
    return one if one.sum() >= other.sum() else other
