"""Prediction by partial matching over bytes: how likely is each symbol after the ones before it.

A gram is a context and the symbol that follows it, packed into one whole number with the latest symbol lowest.
A symbol that never followed the full context is predicted by shorter ones. Each step to a shorter context pays for
the escape, whose chance grows with the number of different symbols seen there, and leaves out the symbols
that the longer context would have predicted itself.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BITS = 9
BORDER = 256  # stands before and after every text
SYMBOLS = 257


def grams_of(texts: Sequence[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The grams with `order` symbols of context at every byte and at the end of each text, and where each text's end."""
    pad = np.full(order, BORDER, dtype=np.int64)
    parts = [pad]
    for text in texts:
        parts += [np.frombuffer(text, dtype=np.uint8), pad]
    symbols = np.concatenate(parts).astype(np.int64) if texts else pad
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    grams = np.zeros(len(symbols) - order, dtype=np.int64)
    for k in range(order + 1):
        grams <<= BITS
        grams |= symbols[k : k + len(grams)]
    # Behind each text stand `order` borders. The first one is its end, the others begin the next text.
    keep = np.ones(len(grams), dtype=bool)
    for k in range(1, order):
        keep[ends + (order - 1) * np.arange(len(ends)) + k - 1] = False
    return grams[keep[: len(grams)]], ends


class Level:
    """All grams with one length of context and their counts, and what is known of each context."""

    def __init__(self, length: int, grams: np.ndarray, counts: np.ndarray, shorter: Level | None):
        """`grams` are sorted, each with a count above 0; `shorter` is the level whose contexts have one symbol less."""
        self.mask = (1 << BITS * (length + 1)) - 1
        self.grams, self.counts = grams, counts
        first = np.flatnonzero(np.diff(grams >> BITS, prepend=-1))
        self.contexts = grams[first] >> BITS
        self.kinds = np.diff(np.append(first, len(grams)))
        # How often a context comes up, and how often the shorter one is followed by a symbol that this one knows.
        self.total = np.add.reduceat(counts, first) if len(first) else counts
        known = shorter.count(grams & shorter.mask) if shorter else np.zeros_like(counts)
        self.covered = np.add.reduceat(known, first) if len(first) else known

    def count(self, grams: np.ndarray) -> np.ndarray:
        place, found = find(self.grams, grams)
        return np.where(found, self.counts[place], 0) if len(self.grams) else np.zeros(len(grams), dtype=np.int64)


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted key among the sorted `keys`, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def merge(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the grams and add up the counts of equal ones."""
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def build(grams: np.ndarray, counts: np.ndarray, lengths: range, shorter: list[Level]) -> list[Level]:
    """Levels for these lengths of context from the counts of the longest grams, behind the levels of `shorter`."""
    used = counts > 0
    whole = {lengths[-1]: merge(grams[used], counts[used])}
    for length in lengths[-2::-1]:
        longer = whole[length + 1]
        whole[length] = merge(longer[0] & ((1 << BITS * (length + 1)) - 1), longer[1])
    levels = list(shorter)
    for length in lengths:
        levels.append(Level(length, *whole[length], levels[-1] if levels else None))
    return levels


def log_chances(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Log10 of the chance of each gram's last symbol behind its context; `levels` start with the empty context."""
    logs = np.zeros(len(grams))
    left = np.arange(len(grams))
    covered = kinds = np.zeros(len(grams), dtype=np.int64)
    for level in reversed(levels):
        own = grams[left] & level.mask
        place, seen = find(level.contexts, own >> BITS)
        if not len(level.contexts):
            continue
        # What remains once the symbols are left out that the longer context would have predicted.
        total = np.where(seen, level.total[place] - covered, 0)
        others = np.where(seen, level.kinds[place] - kinds, 0)
        count = level.count(own)
        hit = count > 0
        logs[left[hit]] += np.log10((count[hit] - 0.5) / total[hit])
        escape = ~hit & (total > 0)
        logs[left[escape]] += np.log10(others[escape] / (2 * total[escape]))
        covered = np.where(seen, level.covered[place], 0)[~hit]
        kinds = np.where(seen, level.kinds[place], 0)[~hit]
        left = left[~hit]
    # Symbols that no text held are equally likely.
    logs[left] -= np.log10(SYMBOLS - kinds)
    return logs
