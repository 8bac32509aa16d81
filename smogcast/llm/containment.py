"""Finding short reference texts inside long documents by MinHash over overlapping windows.

Reference texts are partitioned by size: one whose shingles number at most 2**k is sought in windows
of 2**(k+1) shingles that start every 2**k, so that every run as long as the text lies in one window
whole. A reference and a window that holds four fifths of it then have a Jaccard similarity of at
least 0.19, whatever the document's length. Each of 64 hash functions forms a band of one row: the
window's minimum is looked up among the references' minima, which misses such a text with a
probability of less than two in a million. Every candidate is verified on the document's own
shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm import hashing

HASHES = 64
_MULTIPLIERS = np.random.default_rng(11).integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
MATCHES = "id long, reference int, shared long, shingles long, first_word long, last_word long"


class References(NamedTuple):
    """References of one shingle width, with their minima sorted for each hash function and level."""

    width: int
    numbers: list[int]
    sets: list[np.ndarray]
    levels: dict[int, tuple[np.ndarray, np.ndarray]]


def index_references(texts: list[str | None], words: int) -> list[References]:
    """Index reference texts; one with fewer than `words` words is sought by its whole sequence."""
    hashes, offsets = hashing.word_hashes([(t or "").encode("utf-8", "surrogatepass") for t in texts])
    counts = np.minimum(np.diff(offsets), words)
    indexes = []
    for width in sorted(set(counts[counts > 0].tolist())):
        numbers = np.flatnonzero(counts == width).tolist()
        all_sets = hashing.shingle_sets(hashes, offsets, width)
        sets = [all_sets[n] for n in numbers]
        level_of = np.array([int(len(s) - 1).bit_length() for s in sets])
        levels = {}
        for level in sorted(set(level_of.tolist())):
            members = np.flatnonzero(level_of == level)
            high = [(sets[m] >> np.uint64(32)).astype(np.uint32) for m in members]
            minima = np.array([[(h * a).min() for h in high] for a in _MULTIPLIERS])
            order = np.argsort(minima, axis=1)
            levels[level] = (np.take_along_axis(minima, order, 1), members[order])
        indexes.append(References(width, numbers, sets, levels))
    return indexes


def _candidates(runs: np.ndarray, index: References) -> set[tuple[int, int, int]]:
    """References that may lie in the windows: (reference, first shingle, end of the window)."""
    top = max(index.levels)
    size = 1 << top
    values = np.full((len(runs) // size + 2) * size, 2**32 - 1, dtype=np.uint32)
    high = (runs >> np.uint64(32)).astype(np.uint32)
    found = set()
    for k, multiplier in enumerate(_MULTIPLIERS):
        np.multiply(high, multiplier, out=values[: len(high)])
        values[len(high) :] = 2**32 - 1
        blocks = values
        for level in range(top + 1):
            if level:
                blocks = np.minimum(blocks[0::2], blocks[1::2])
            if level not in index.levels:
                continue
            minima, members = index.levels[level][0][k], index.levels[level][1][k]
            windows = np.minimum(blocks[:-1], blocks[1:])
            near = windows <= minima[-1]
            places = np.flatnonzero(near)
            begin = np.searchsorted(minima, windows[places], "left")
            hit = minima[np.minimum(begin, len(minima) - 1)] == windows[places]
            for place, b in zip(places[hit].tolist(), begin[hit].tolist(), strict=True):
                while b < len(minima) and minima[b] == windows[place]:
                    found.add((int(members[b]), place << level, (place + 2) << level))
                    b += 1
    return found


def contained(texts: list[bytes], indexes: list[References], percent: int) -> dict[tuple[int, int], tuple[int, ...]]:
    """References of which a text holds at least `percent` hundredths of the shingles.

    Maps (text, reference) to the shared shingles, the reference's shingles, and the first and last
    word of the passage, counted from 0 in the text.
    """
    words, offsets = hashing.word_hashes(texts)
    results: dict[tuple[int, int], tuple[int, ...]] = {}
    for index in indexes:
        runs = hashing.shingle_hashes(words, index.width)
        if not len(runs):
            continue
        pairs: dict[tuple[int, int], list[int]] = {}
        for reference, begin, end in _candidates(runs, index):
            first = int(np.searchsorted(offsets, begin, "right")) - 1
            last = int(np.searchsorted(offsets, min(end, len(words)), "left"))
            for text in range(max(first, 0), min(last, len(texts))):
                span = pairs.setdefault((text, reference), [begin, end])
                span[0], span[1] = min(span[0], begin), max(span[1], end)
        for (text, reference), (begin, end) in pairs.items():
            begin = max(begin, int(offsets[text]))
            end = min(end, int(offsets[text + 1]) - index.width + 1)
            own = runs[begin : max(begin, end)]
            at = np.flatnonzero(np.isin(own, index.sets[reference]))
            shared, size = len(np.unique(own[at])), len(index.sets[reference])
            if shared and 100 * shared >= percent * size:
                start = begin - int(offsets[text])
                key = (text, index.numbers[reference])
                results[key] = (shared, size, start + int(at[0]), start + int(at[-1]) + index.width - 1)
    return results


def find_references(docs: DataFrame, references: list[str | None], words: int, percent: int) -> DataFrame:
    """Scan the column `text` of all rows for the references; see `MATCHES` for the result's columns.

    `docs` has the columns `id` (long) and `text`; `reference` is a position in `references`.
    """
    indexes = index_references(references, words)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_pylist()
            rows = [
                (ids[start + text], reference, *where)
                for start, group in hashing.chunks(batch.column("text").to_pylist())
                for (text, reference), where in sorted(contained(group, indexes, percent).items())
            ]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["id", "reference", "shared", "shingles", "first_word", "last_word"],
            )

    return docs.select(F.col("id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, MATCHES)
