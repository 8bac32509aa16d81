"""How likely each text is under a byte model that all training texts teach.

The model's tables grow with the corpus, so no machine ever holds them whole. Documents are dealt out to groups of
bounded size. Each group lists its different grams (a few symbols of context and the next one) with their training
counts; slices of the context trie add up the counts of all groups, work out each gram's chance once, and answer the
groups that asked; each group then adds up its texts. Words are counted in the same way. What travels is one entry for
each different gram of a group, which for large groups is a small part of their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm import context_trie as trie
from smogcast.llm.hashing import chunks, word_hashes
from smogcast.llm.tables import table
from smogcast.workspace import materialize

ORDER = 5
SHARED_ORDER = 2  # contexts up to this length are few enough for every task: 257**3 grams at most
GROUP_BYTES = 32 << 20
MERGED_AT_ONCE = 1 << 20
END = np.iinfo(np.int64).max  # counts the ends of texts among the words

GRAMS, WORDS = 0, 1
ASKED_SCHEMA = "kind int, slice int, group int, keys binary, counts binary"
ANSWER_SCHEMA = "kind int, group int, keys binary, found binary, tokens long, words long"
SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, word_logs double, score double"


def score_texts(docs: DataFrame, trained: Column, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Score every `text`, learning from the rows where `trained` is true; one row for each row of `docs`.

    A text is read as its words (parted by ASCII white space, A-Z lower-cased) with single spaces between them and an
    end behind them; a null or empty text is an end alone. `score` is the log10 of the chance of that under a model of
    bytes with up to five symbols of context. `base_score` is the same under word frequencies with half a count added,
    `n_known` the number of tokens (words and the end) that training texts hold, `train_tokens` the number of all those.
    Without any training rows all symbols are equally likely.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(trained, F.lit(False)).alias("trained"))
    size = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    groups = 1 + size // group_bytes
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int"))

    def ask(group: pa.Table) -> pa.Table:
        return _ask(group, groups)

    asked = materialize(dealt.groupBy("group").applyInArrow(ask, ASKED_SCHEMA))
    short = asked.where(F.col("kind") == GRAMS).mapInArrow(_shortened, "gram long, n long")
    common = short.groupBy("gram").agg(F.sum("n").alias("n")).orderBy("gram").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(tuple(c.to_numpy() for c in common.columns))

    def answer(part: pa.Table) -> pa.Table:
        return _answer(part, *shared.value)

    answers = materialize(asked.groupBy("kind", "slice").applyInArrow(answer, ANSWER_SCHEMA))
    tokens, words = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    scored = dealt.groupBy("group").cogroup(answers.drop("tokens", "words").groupBy("group")).applyInArrow(_score, SCORE_SCHEMA)
    weight = float(np.log10(tokens + 0.5 * (words + 1)))
    return scored.select(
        "doc_id", "trained", "n_tokens", "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("word_logs") - F.col("n_tokens") * F.lit(weight)).alias("base_score"),
        "score",
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the table `documents`. A fifth of them, chosen by a checksum of their ids, teaches nothing."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = score_texts(table(spark, folder, "documents"), ~held_out)
    return scored.select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def _parts(group: pa.Table) -> Iterator[tuple[slice, list[bytes]]]:
    """The group's texts, as the model reads them, in parts of bounded size, with the rows they come from."""
    for batch_start, batch in _batches(group):
        for first, texts in chunks(batch.column("text").to_pylist()):
            start = batch_start + first
            yield slice(start, start + len(texts)), [b" ".join(t.lower().split()) for t in texts]


def _batches(group: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    for start in range(0, group.num_rows, 1_000):
        yield start, group.slice(start, 1_000)


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each text's first position in them with one more entry at the end."""
    hashes, begins = word_hashes(texts)
    return hashes.view(np.int64), begins


def _ask(group: pa.Table, slices: int) -> pa.Table:
    """The different grams and words of a group with their training counts, dealt out to the trie's slices."""
    trained = group.column("trained").to_numpy()
    found = {kind: [(np.zeros(0, dtype=np.int64),) * 2] for kind in (GRAMS, WORDS)}
    for rows, texts in _parts(group):
        for learn in (True, False):
            own = [t for t, used in zip(texts, trained[rows], strict=True) if used == learn]
            if own:
                words = np.append(_words(own)[0], np.full(len(own), END))
                for kind, keys in ((GRAMS, trie.grams_of(own, ORDER)[0]), (WORDS, words)):
                    different, counts = np.unique(keys, return_counts=True)
                    found[kind].append((different, counts if learn else np.zeros_like(counts)))
                    if sum(len(keys) for keys, _ in found[kind][1:]) > MERGED_AT_ONCE:
                        found[kind] = [_merge_all(found[kind])]
    out = []
    for kind, parts in found.items():
        keys, counts = _merge_all(parts)
        if len(keys):
            # Grams whose contexts end alike stay together, because they share their shorter contexts.
            place = _scatter((keys >> trie.BITS) & ((1 << trie.BITS * (SHARED_ORDER + 1)) - 1) if kind == GRAMS else keys, slices)
            order = np.argsort(place, kind="stable")
            used, first = np.unique(place[order], return_index=True)
            for n, own in zip(used.tolist(), np.split(order, first[1:]), strict=True):
                out.append((kind, n, group.column("group")[0].as_py(), keys[own].tobytes(), counts[own].tobytes()))
    return _rows(out, ASKED_SCHEMA)


def _merge_all(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return trie.merge(*map(np.concatenate, zip(*parts, strict=True)))


def _scatter(keys: np.ndarray, slices: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(33)) % np.uint64(slices)).astype(np.int64)


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of the grams with short contexts."""
    mask = (1 << trie.BITS * (SHARED_ORDER + 1)) - 1
    for batch in batches:
        for keys, counts in zip(batch.column("keys"), batch.column("counts"), strict=True):
            grams, n = trie.merge(_numbers(keys) & mask, _numbers(counts))
            yield pa.RecordBatch.from_arrays([pa.array(grams[n > 0]), pa.array(n[n > 0])], ["gram", "n"])


def _answer(part: pa.Table, grams: np.ndarray, n: np.ndarray) -> pa.Table:
    """For each group that asked: the log chance of its grams, or the training counts of its words."""
    asked = [_numbers(k) for k in part.column("keys")]
    keys, counts = trie.merge(np.concatenate(asked), np.concatenate([_numbers(c) for c in part.column("counts")]))
    kind = part.column("kind")[0].as_py()
    totals = [(0, 0)] * len(asked)
    if kind == GRAMS:
        shared = trie.build(grams, n, range(SHARED_ORDER + 1), [])
        values = trie.log_chances(trie.build(keys, counts, range(SHARED_ORDER + 1, ORDER + 1), shared), keys)
    else:
        values = counts.astype(np.float64)
        totals[0] = (int(counts.sum()), int((counts > 0).sum()))
    out = []
    for group, own, total in zip(part.column("group").to_pylist(), asked, totals, strict=True):
        out.append((kind, group, own.tobytes(), values[np.searchsorted(keys, own)].tobytes(), *total))
    return _rows(out, ANSWER_SCHEMA)


def _score(group: pa.Table, answers: pa.Table) -> pa.Table:
    """Add up the answers over the texts of a group."""
    known = {}
    for kind in (GRAMS, WORDS):
        own = [a for a in answers.to_pylist() if a["kind"] == kind]
        keys = np.frombuffer(b"".join(a["keys"] for a in own), np.int64)
        order = np.argsort(keys)
        known[kind] = keys[order], np.frombuffer(b"".join(a["found"] for a in own))[order]
    numbers = [np.zeros((0, 4))]
    for _, texts in _parts(group):
        grams, ends = trie.grams_of(texts, ORDER)
        keys, logs = known[GRAMS]
        scores = np.add.reduceat(logs[np.searchsorted(keys, grams)], np.append(0, ends[:-1]))
        words, begins = _words(texts)
        keys, counts = known[WORDS]
        # An end behind each text's words.
        count = np.insert(counts[np.searchsorted(keys, words)], begins[1:], counts[np.searchsorted(keys, END)])
        first = begins[:-1] + np.arange(len(texts))
        sizes = np.diff(begins) + 1
        numbers.append(np.stack([
            sizes, np.add.reduceat(count > 0, first, dtype=np.int64), np.add.reduceat(np.log10(count + 0.5), first), scores,
        ], axis=1))
    n_tokens, n_known, logs, scores = np.concatenate(numbers).T
    whole = [pa.array(c.astype(np.int64)) for c in (n_tokens, n_known)]
    return pa.table([*(group.column(c) for c in ("doc_id", "trained")), *whole, pa.array(logs), pa.array(scores)],
                    names=[c.split()[0] for c in SCORE_SCHEMA.split(", ")])


def _numbers(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_py(), np.int64)


def _rows(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.table([pa.array([r[k] for r in rows], kinds[kind]) for k, (_, kind) in enumerate(fields)], names=[n for n, _ in fields])
