"""Word and shingle hashing over whole texts, vectorised with NumPy.

A word is a run of bytes other than ASCII white space (space and 0x09-0x0D).
Texts may be null or empty: both have no words. A word's 64-bit hash depends on
its bytes alone, so it is the same in every process and for every text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_RADIX = 0x9E3779B97F4A7C15 | 3
_RADIX_INVERSE = pow(_RADIX, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(radix: int, size: int) -> np.ndarray:
    """Powers 0 to size-1 of an odd number modulo 2**64, kept up to the chunk size."""
    table = _powers.get(radix)
    if table is None or len(table) < size:
        table = np.ones(max(size, CHUNK_BYTES + 1), dtype=np.uint64)
        table[1:] = np.uint64(radix)
        np.multiply.accumulate(table, out=table)
        if size <= 4 * CHUNK_BYTES:
            _powers[radix] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def chunks(texts: Sequence[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Encode texts and group neighbours to about `limit` bytes, with the first one's position.

    A longer text forms a chunk of its own and is never cut.
    """
    start, group, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(data) > limit:
            yield start, group
            start, group, size = i, [], 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield start, group


def word_hashes(texts: Sequence[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts; return the hashes and each text's first position in them.

    The second array has one more entry than there are texts. `lower` lower-cases A-Z first.
    """
    joined = b" " + b" ".join(texts) + b" "
    data = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    first, last = edges[0::2], edges[1::2]
    values = _BYTE_VALUES[data]
    values *= _power_table(_RADIX, len(data))[: len(data)]
    np.cumsum(values, out=values)
    words = values[last] - values[first]
    words *= _power_table(_RADIX_INVERSE, len(data))[first]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return mix(words), np.searchsorted(first, begins)


def shingle_sets(words: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of `width` words as sorted hashes.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    runs = shingle_hashes(words, width)
    sets = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if b - a >= width:
            own = np.sort(runs[a : b - width + 1])
            keep = np.ones(len(own), dtype=bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        else:
            sets.append(shingle_hashes(words[a:b], b - a) if b > a else words[:0])
    return sets


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of `width` neighbouring words, over text borders too."""
    if width < 1 or len(words) < width:
        return words[:0]
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += words[k : len(words) - width + 1 + k]
    return mix(total)
