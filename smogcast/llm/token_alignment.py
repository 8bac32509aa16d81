"""Align the tokens of two tokenizers: where both end a token at the same byte, the text is cut into groups.

One tokenizer is a byte-level BPE file of the library `tokenizers`, the other a SentencePiece model. Both report
which characters a token covers; these spans are the coarse cuts. Where a token ends inside a character (parts of
multibyte characters, byte-fallback tokens, the added leading space), the bytes it stands for give the exact end.
Linked tokens end together, so one's bytes are the end of the other's: the number of different pairs is bounded by
the two vocabularies, whatever the number of documents.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.tables import table
from smogcast.workspace import materialize

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
ALIGNED_SCHEMA = "doc_id long, a array<int>, b array<int>, a_last array<int>, b_last array<int>"
COUNTED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, links array<int>"


# A space between two visible characters: both tokenizers start a new token there, whatever surrounds it.
WORD_BORDER = re.compile(r" (?<=\S )(?=\S)")
KNOWN_WORDS = 200_000
WORDS_AT_ONCE = 1_000
ROWS_AT_ONCE = 250


@dataclass
class Alignment:
    """Token ids of both sides, and for each group its last token's place on either side and its last byte's end."""

    a: np.ndarray
    b: np.ndarray
    a_last: np.ndarray
    b_last: np.ndarray
    ends: np.ndarray


NOTHING = Alignment(*[np.zeros(0, dtype=np.int64)] * 5)


class Aligner:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, byte_bpe: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_bpe)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=pieces)
        self.a_bytes = _byte_level_tokens(self._a)
        self.b_bytes = [_piece_bytes(self._b, n) for n in range(self._b.get_piece_size())]
        self._a_sizes = np.array([len(t) for t in self.a_bytes])
        self._b_sizes = np.array([len(t) for t in self.b_bytes])
        # Pieces that go on behind a space would make the tokens of a word depend on the words before it.
        if any(b" " in t.lstrip(b" ") for t in self.b_bytes):
            raise ValueError(f"{pieces} has pieces with a space inside")
        # Each id as text, followed by the mark between tokens or the one at the end of its side of a group.
        self._written = [f"{n}{mark}" for n in range(len(self.a_bytes)) for mark in ",|"]
        self._written += [f"{n}{mark}" for n in range(len(self.b_bytes)) for mark in ",;"]

    def align(self, text: str | None) -> Alignment:
        """Align one text. There are no tokens if it is empty or if either side does not give back its bytes."""
        if not text:
            return NOTHING
        data = b" " + text.encode("utf-8")
        a_found = self._a.encode(" " + text, add_special_tokens=False)
        b_found = self._b.encode(data[1:], return_type="offset_mapping")
        a, b = a_found.ids, b_found["ids"]
        if b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            return NOTHING
        a, a_spans = np.array(a), _spans(a_found.offsets)
        b, b_spans = np.array(b), _spans(b_found["offsets"])
        if len(data) > len(text) + 1:
            starts = np.flatnonzero((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80)
            a_ends = np.append(starts, len(data))[a_spans[1]]
        else:
            a_ends = a_spans[1]
        # A token that shares a character with the next one, or covers none, ends inside of it.
        a_inside = np.append(a_spans[0][1:] < a_spans[1][:-1], False)
        b_inside = b_spans[0] == b_spans[1]
        a_ends = _refine(a_ends, a_inside, self._a_sizes[a])
        b_ends = _refine(b_spans[1] + 1, b_inside, self._b_sizes[b])
        at = np.minimum(np.searchsorted(b_ends, a_ends), len(b_ends) - 1)
        a_last = np.flatnonzero(b_ends[at] == a_ends)
        return Alignment(a, b, a_last, at[a_last], a_ends[a_last])

    def write(self, found: Alignment) -> str:
        """The groups as text: `a1,a2|b1;a3|b2,b3`."""
        if not len(found.a):
            return ""
        marks = []
        for ids, last, base in ((found.a, found.a_last, 0), (found.b, found.b_last, 2 * len(self.a_bytes))):
            codes = base + 2 * ids
            codes[last] += 1
            marks.append(codes)
        # A group's tokens of the first side stand after all earlier groups, those of the second one behind them.
        a_sizes, b_sizes = np.diff(found.a_last, prepend=-1), np.diff(found.b_last, prepend=-1)
        merged = np.empty(len(found.a) + len(found.b), dtype=np.int64)
        merged[np.arange(len(found.a)) + np.repeat(found.b_last + 1 - b_sizes, a_sizes)] = marks[0]
        merged[np.arange(len(found.b)) + np.repeat(found.a_last + 1, b_sizes)] = marks[1]
        return "".join(map(self._written.__getitem__, merged.tolist()))[:-1]


class KnownWords:
    """Alignments of words, so that a word that texts repeat is tokenized once.

    A word here reaches from one `WORD_BORDER` to the next. `pairs` holds the linked tokens of all words, one after
    the other, `upto` where each word's pairs end, and `sizes` each word's tokens of both sides.
    """

    def __init__(self, tool: Aligner):
        self._tool = tool
        self.index: dict[str, int] = {}
        self.written: list[str] = []
        self.sizes = np.zeros((0, 2), dtype=np.int64)
        self.pairs, self.upto = np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)

    def learn(self, words: Iterable[str]) -> None:
        """Know all of these words. The first `KNOWN_WORDS` are kept, others only until the next call."""
        for word in list(islice(self.index, KNOWN_WORDS, None)):
            del self.index[word]
        kept = len(self.index)
        del self.written[kept:]
        self.sizes, self.upto = self.sizes[:kept], self.upto[: kept + 1]
        self.pairs = self.pairs[: self.upto[-1]]
        new = set(words) - self.index.keys()
        # A text may begin or end with white space. Such words can't be joined with others.
        loose = {w for w in new if w[0].isspace() or w[-1].isspace()}
        plain = sorted(new - loose)
        parts = [plain[i : i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)] + [[w] for w in loose]
        sizes, pairs, counts = [self.sizes], [self.pairs], [np.diff(self.upto)]
        # The tokenizers return very many small tuples, between which the search for unused cycles takes half the time.
        collecting = gc.isenabled()
        gc.disable()
        try:
            for part in parts:
                for found in self._tokenize(part):
                    sizes.append(found[0])
                    pairs.append(found[1])
                    counts.append(found[2])
        finally:
            if collecting:
                gc.enable()
        self.sizes, self.pairs = np.concatenate(sizes), np.concatenate(pairs)
        self.upto = np.concatenate([[0], np.cumsum(np.concatenate(counts))])

    def _tokenize(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Number these words, and give the tokens of each one's sides, the linked pairs and each one's number of them."""
        found = self._tool.align(" ".join(words))
        if len(words) > 1 and not len(found.a):
            # A tokenizer changed one of the words: find it by halves.
            yield from self._tokenize(words[: len(words) // 2])
            yield from self._tokenize(words[len(words) // 2 :])
            return
        last = np.searchsorted(found.ends, np.cumsum([len(w.encode("utf-8")) + 1 for w in words]), side="right")
        groups = self._tool.write(found).split(";")
        self.index.update(zip(words, range(len(self.written), len(self.written) + len(words)), strict=True))
        self.written += [";".join(groups[i:k]) for i, k in zip([0, *last[:-1].tolist()], last.tolist(), strict=True)]
        tokens = [np.diff(np.append(-1, side)[last], prepend=-1) for side in (found.a_last, found.b_last)]
        pairs = (found.a[found.a_last] << 32) | found.b[found.b_last]
        yield np.stack(tokens, axis=1), pairs, np.diff(last, prepend=0)

    def count(self, words: list[str]) -> tuple[tuple[int, int, int, str], np.ndarray, np.ndarray]:
        """Tokens of both sides, groups and their digest of a text of known words; its pairs, and how often each is linked."""
        numbers = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        own, times = np.unique(numbers, return_counts=True)
        links = self.upto[own + 1] - self.upto[own]
        if not len(own) or not links.all():
            return (0, 0, 0, ""), own[:0], own[:0]
        place = np.arange(links.sum()) + np.repeat(self.upto[own] - np.cumsum(links) + links, links)
        written = ";".join(map(self.written.__getitem__, numbers.tolist()))
        a, b = (times[:, None] * self.sizes[own]).sum(axis=0).tolist()
        digest = sha256(written.encode()).hexdigest()
        return (a, b, int((times * links).sum()), digest), self.pairs[place], np.repeat(times, links)


@cache
def aligner(byte_bpe: str, pieces: str) -> Aligner:
    """The tokenizers are loaded once in each worker process."""
    return Aligner(byte_bpe, pieces)


@cache
def known_words(byte_bpe: str, pieces: str) -> KnownWords:
    """One worker process runs many tasks, which share the words that it knows."""
    return KnownWords(aligner(byte_bpe, pieces))


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Token ids of both tokenizers for each `doc_id` and `text`, and where the groups end.

    `byte_bpe` and `pieces` are paths of tokenizer files that every executor can read. `a_last` and `b_last` hold
    for each group the places of its last tokens. The first side reads a space before the text, as the second one
    adds it. Texts that are null, empty or changed by a tokenizer have no tokens. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(byte_bpe, pieces)
        for ids, texts in _parts(batches):
            found = [tool.align(t) for t in texts]
            lists = [_lists([getattr(f, side) for f in found], pa.int32()) for side in ("a", "b", "a_last", "b_last")]
            yield pa.RecordBatch.from_arrays([ids, *lists], ["doc_id", "a", "b", "a_last", "b_last"])

    return _ids_and_texts(docs).mapInArrow(run, ALIGNED_SCHEMA)


def count_links(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Count for each document its tokens, groups and links, and how common its links are in all documents.

    A link is a pair of tokens, one from either side, that end together. `n_best` counts the links that no other
    partner of the same second-side token beats over all documents, and `count_sum` adds up how often each link's
    pair is linked in all documents. `groups_sha256` is the digest of the written groups, empty without tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_words(byte_bpe, pieces)
        for ids, texts in _parts(batches):
            cut = [WORD_BORDER.split(t) if t else [] for t in texts]
            known.learn(chain.from_iterable(cut))
            rows, pairs, links = zip(*map(known.count, cut), strict=True)
            sizes = [pa.array([r[k] for r in rows], pa.string() if k == 3 else pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays(
                [ids, *sizes, _lists(pairs, pa.int64()), _lists(links, pa.int32())],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "links"],
            )

    # Stored, so that the texts are tokenized once.
    counted = materialize(_ids_and_texts(docs).mapInArrow(run, COUNTED_SCHEMA))
    each = counted.select(F.explode(F.arrays_zip("pairs", "links")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
    # One row for each pair of tokens that can end together, so its size is bounded by the vocabularies.
    totals = each.agg(F.sum("p.links").alias("n")).orderBy("pair").toArrow()
    pair, total = totals.column("pair").to_numpy(), totals.column("n").to_numpy()
    highest = np.zeros(int((pair & 0xFFFFFFFF).max()) + 1 if len(pair) else 0, dtype=np.int64)
    np.maximum.at(highest, pair & 0xFFFFFFFF, total)
    shared = docs.sparkSession.sparkContext.broadcast((pair, total, total == highest[pair & 0xFFFFFFFF]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, total, best = shared.value
        known_words.cache_clear()
        for batch in (b.slice(n, ROWS_AT_ONCE) for b in batches for n in range(0, b.num_rows, ROWS_AT_ONCE)):
            lists, links = batch.column("pairs"), batch.column("links").flatten().to_numpy()
            at = np.searchsorted(pair, lists.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            sums = []
            for values in (links, links * best[at], links * total[at]):
                upto = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends]
                sums.append(pa.array(np.diff(upto), pa.int64()))
            columns = [batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")]
            yield pa.RecordBatch.from_arrays(
                [*columns, *sums, batch.column("groups_sha256")],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    return counted.mapInArrow(
        rate,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Link counts of the table `documents`; `tokenizers` is the folder of both files, by default TOKENIZER_DIR."""
    where = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_links(table(spark, folder, "documents"), f"{where}/{BYTE_BPE_FILE}", f"{where}/{PIECE_FILE}")


def _ids_and_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text")


def _parts(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts in small parts, because token lists take several times the room of their texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part.column(0), part.column(1).to_pylist()


def _lists(values: Sequence[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(values), kind))


def _spans(offsets: list[tuple[int, int]]) -> np.ndarray:
    """Begins and ends."""
    return np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(offsets)).reshape(-1, 2).T


def _refine(ends: np.ndarray, inside: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Replace the ends of tokens that end inside a character: the last sure end, plus the bytes since then."""
    if not inside.any():
        return ends
    upto = np.cumsum(sizes)
    sure = np.maximum.accumulate(np.where(inside, -1, np.arange(len(ends))))
    start = np.where(sure >= 0, ends[sure] - upto[sure], 0)
    return np.where(inside, start + upto, ends)


def _byte_level_tokens(tokenizer) -> list[bytes]:
    """Bytes of each token: printable bytes stand for themselves, the others for letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(0x100 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    names = [tokenizer.id_to_token(n) for n in range(tokenizer.get_vocab_size())]
    return [bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode() for name in names]


def _piece_bytes(pieces, n: int) -> bytes:
    name = pieces.id_to_piece(n)
    return bytes([int(name[3:5], 16)]) if pieces.is_byte(n) else name.replace("▁", " ").encode()
