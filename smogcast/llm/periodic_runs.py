"""Stretches of text that repeat themselves: find every periodic run of words and collapse it to one period.

A run is a stretch of words in which words one period apart are the same, that goes on for several periods and
that no neighbouring word extends. Repetition of this kind comes from broken scrapers, boilerplate and models
that loop. A run of period q must hold some places of a grid of step 2q, together with the places one and two
periods later, so that few places of each text have to be tried; a grammar of the text then tells exactly how far
the period reaches to both sides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smogcast.llm.grammar import Grammar
from smogcast.llm.hashing import chunks

CANDIDATES_AT_ONCE = 1 << 21

RUNS_SCHEMA = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def periodic_runs(docs: DataFrame, min_periods: int = 4, min_words: int = 6) -> DataFrame:
    """Add each text's runs of at least `min_periods` periods and `min_words` words, and the text without repeats.

    `docs` needs `text`; of its other columns those with the names of added columns are replaced. Words are
    parted by ASCII white space and numbered from 0. `runs` is ordered by start and period, and holds each run
    once, under its smallest period. `collapsed` joins by single spaces the words that no run repeats: of a run,
    its first period stays. A null or empty text has no words, no runs and an empty `collapsed`.
    Texts are never cut: a task holds one whole text at a time, and its memory grows with the longest text.
    """
    if min_periods < 4:
        raise ValueError("runs of fewer than four periods are not supported")
    added = [name.split()[0] for name in RUNS_SCHEMA.split(", ")]
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept])
    place = kept.index("text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(place).to_pylist()):
                found = _collapse(texts, min_periods, min_words)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(texts)).columns, *found], [*batch.schema.names, *added]
                )

    return rows.mapInArrow(find, StructType(rows.schema.fields + StructType.fromDDL(RUNS_SCHEMA).fields))


def _collapse(texts: list[bytes], min_periods: int, min_words: int) -> list[pa.Array]:
    words = [t.split() for t in texts]
    runs = find_runs(words, min_periods, min_words)
    collapsed, offsets = [], [0]
    for own, found in zip(words, runs, strict=True):
        if len(found):
            drop = np.zeros(len(own) + 1, dtype=np.int64)
            np.add.at(drop, found[:, 0] + found[:, 2], 1)
            np.add.at(drop, found[:, 0] + found[:, 1], -1)
            own = [own[k] for k in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]
        collapsed.append(b" ".join(own))
        offsets.append(offsets[-1] + len(found))
    flat = np.concatenate(runs) if runs else np.zeros((0, 3), dtype=np.int64)
    structs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
    return [
        pa.array([len(w) for w in words], pa.int64()),
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs),
        pa.array(collapsed, pa.binary()).cast(pa.string()),
    ]


def find_runs(texts: list[list[bytes]], min_periods: int = 4, min_words: int = 6) -> list[np.ndarray]:
    """Rows of start, length and period of every run of each text, ordered by start and period."""
    numbers = defaultdict(count().__next__)
    ids = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts]
    tried = [_candidates(own, min_periods) for own in ids]
    found = [np.zeros((0, 3), dtype=np.int64) for _ in texts]
    busy = [n for n, t in enumerate(tried) if len(t)]
    if not busy:
        return found
    # One grammar serves all texts with candidates; single numbers between them stop every extension.
    parts, offsets, place = [np.array([-1])], {}, 1
    for n in busy:
        parts += [ids[n], np.array([-2 - n])]
        offsets[n] = place
        place += len(ids[n]) + 1
    grammar = Grammar(np.concatenate(parts))
    for n in busy:
        spans = []
        for a in range(0, len(tried[n]), CANDIDATES_AT_ONCE):
            place, period = tried[n][a : a + CANDIDATES_AT_ONCE].T
            i = place + offsets[n]
            start = place - grammar.backward(i, i + period) + 1
            end = place + period + grammar.forward(i, i + period)
            keep = end - start >= np.maximum(min_words, min_periods * period)
            spans.append(np.unique(np.stack([start, end - start, period], axis=1)[keep], axis=0))
        own = np.unique(np.concatenate(spans), axis=0)
        # The same stretch also has the multiples of its period: its smallest one comes first.
        first = np.ones(len(own), dtype=bool)
        first[1:] = (own[1:, :2] != own[:-1, :2]).any(axis=1)
        own = own[first]
        found[n] = own[np.lexsort((own[:, 2], own[:, 0]))]
    return found


def _candidates(ids: np.ndarray, min_periods: int) -> np.ndarray:
    """Places and periods that may lie in a run: words one and two periods later are the same.

    A run of four or more periods q holds such a place on every grid of step 2q.
    """
    longest = len(ids) // min_periods
    found = [np.zeros((0, 2), dtype=np.int64)]
    period = 1
    while period <= longest:
        # As many periods at once as give about the wanted number of places.
        upto = period
        size = 0
        while upto <= longest and size < CANDIDATES_AT_ONCE:
            block = np.arange(upto, min(longest, 2 * upto) + 1)
            size += int((len(ids) // (2 * block) + 1).sum())
            upto = int(block[-1]) + 1
        periods = np.arange(period, upto)
        # Places 0, 2q, 4q ... whose word two periods later still lies in the text.
        counts = (len(ids) - 1) // (2 * periods)
        each = np.repeat(periods, counts)
        order = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
        place = order * 2 * each
        same = (ids[place] == ids[place + each]) & (ids[place] == ids[place + 2 * each])
        found.append(np.stack([place[same], each[same]], axis=1))
        period = upto
    return np.concatenate(found)
