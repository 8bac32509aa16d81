"""Toxic documents by a small convolutional network over hashed words.

Every word picks a row of an embedding table by its hash. Filters of one to three words run over the
whole text, the largest value of each filter is kept, and a logistic layer turns them into a score.
The network is trained in NumPy on labelled documents; the gradient of a maximum touches only the
words that made it, so training is as cheap as scoring. The first embedding dimension starts as the
word's log-odds of standing in a toxic document, which lets a few hundred labels suffice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogcast.llm import hashing
from smogcast.llm.tables import table

#: Largest number of labelled documents to learn from; of more, those with the lowest id hashes.
TRAINING_ROWS = 12_000
BUCKETS, DIMENSIONS = 1 << 18, 8
#: A word must stand in this many labelled documents to have an embedding; others are blank.
LEAST_DOCUMENTS = 3
WIDTHS, FILTERS = (1, 2, 3), 8
EPOCHS, BATCH, RATE = 6, 32, 0.02


class Network(NamedTuple):
    """`table` embeds words, `filters` has one (width, dimensions, filters) array for each width."""

    table: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray


def _buckets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words of some texts, and where each text begins. Bucket 0 pads both ends."""
    for _, group in hashing.chunks(texts):
        words, offsets = hashing.word_hashes(group)
        pad = max(WIDTHS)
        begins = offsets + pad * np.arange(len(offsets))
        buckets = np.zeros(begins[-1] + pad, dtype=np.int64)
        places = np.arange(len(words)) + pad * np.searchsorted(offsets[1:], np.arange(len(words)), "right")
        buckets[places] = 1 + (words % np.uint64(BUCKETS - 1)).astype(np.int64)
        yield buckets, begins


def _pooled(network: Network, buckets: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Largest value of every filter over each text."""
    embedded, features = network.table[buckets], []
    for width, filters in zip(WIDTHS, network.filters, strict=True):
        count = len(buckets) - width + 1
        values = sum(embedded[k : count + k] @ filters[k] for k in range(width))
        features.append(np.maximum.reduceat(values, begins[:-1], axis=0))
    return np.maximum(np.concatenate(features, axis=1), 0)


def scores(network: Network, texts: list[str | None]) -> np.ndarray:
    """Score whole texts from 0 to 1. Null and empty texts get the score of a text without words."""
    found = [_pooled(network, *part) @ network.weights + network.bias for part in _buckets(texts)]
    return 1 / (1 + np.exp(-np.clip(np.concatenate(found), -30, 30))) if found else np.zeros(0)


def train(texts: list[str | None], toxic: list[int], seed: int = 1) -> Network:
    """Fit the network to labelled texts by Adam on the logistic loss."""
    random = np.random.default_rng(seed)
    labels = np.array(toxic, dtype=np.float64)
    documents = [
        buckets[a:b] for buckets, begins in _buckets(texts) for a, b in zip(begins[:-1], begins[1:], strict=True)
    ]
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embedding[:, 0], seen = _log_odds(documents, labels)
    blank = seen < LEAST_DOCUMENTS
    blank[0] = True
    embedding[blank] = 0
    filters = [random.normal(0, 0.15, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, : FILTERS // 2] = np.abs(f[:, 0, : FILTERS // 2]) + 0.5 / len(f)
    weights = np.full(FILTERS * len(WIDTHS), 0.1)
    network = Network(embedding, filters, weights, np.zeros(1) + np.log((labels.sum() + 1) / (len(labels) + 2 - labels.sum())))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (*filters, weights, network.bias, embedding)]
    step = 0
    for epoch in range(EPOCHS):
        order = random.permutation(len(documents))
        for start in range(0, len(order), BATCH):
            step += 1
            batch = order[start : start + BATCH]
            gradients = _gradients(network, [documents[i] for i in batch], labels[batch], blank)
            rate = RATE * (1 - epoch / EPOCHS) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for part, gradient, (mean, square) in zip(
                (*network.filters, network.weights, network.bias), gradients[:-1], moments[:-1], strict=True
            ):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                part -= (rate * mean / (np.sqrt(square) + 1e-6)).astype(part.dtype)
            # Only the words that made a maximum move.
            rows, gradient = gradients[-1]
            square = moments[-1][1]
            square[rows] += gradient**2
            network.table[rows] -= (0.5 * rate * gradient / (np.sqrt(square[rows]) + 1e-6)).astype(np.float32)
    return network


def _log_odds(documents: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much more likely each bucket's documents are toxic than any document, and their number."""
    seen = np.zeros((2, BUCKETS))
    for words, label in zip(documents, labels, strict=True):
        seen[int(label), np.unique(words)] += 1
    prior = (labels.sum() + 1) / (len(labels) + 2)
    # Ten average documents are added, so that rare words say little.
    rate = (seen[1] + 10 * prior) / (seen.sum(0) + 10)
    return (np.log(rate / (1 - rate)) - np.log(prior / (1 - prior))).astype(np.float32), seen.sum(0)


def _gradients(network: Network, documents: list[np.ndarray], labels: np.ndarray, blank: np.ndarray) -> list:
    begins = np.cumsum([0, *(len(d) for d in documents)])
    buckets = np.concatenate([*documents, np.zeros(max(WIDTHS), dtype=np.int64)])
    pooled, places = [], []
    for width, filters in zip(WIDTHS, network.filters, strict=True):
        count = len(buckets) - width + 1
        values = sum(network.table[buckets[k : count + k]] @ filters[k] for k in range(width))
        at = np.array([a + values[a:b].argmax(0) for a, b in zip(begins[:-1], begins[1:], strict=True)])
        places.append(at)
        pooled.append(np.take_along_axis(values, at, 0))
    features = np.maximum(np.concatenate(pooled, 1), 0)
    error = (1 / (1 + np.exp(-np.clip(features @ network.weights + network.bias, -30, 30))) - labels) / len(labels)
    back = error[:, None] * network.weights * (features > 0)
    gradients, rows, moves = [], [], []
    for n, (width, filters) in enumerate(zip(WIDTHS, network.filters, strict=True)):
        own = back[:, n * FILTERS : (n + 1) * FILTERS]
        gradient = np.zeros_like(filters)
        for k in range(width):
            words = buckets[places[n] + k]
            gradient[k] = np.einsum("df,dfe->ef", own, network.table[words])
            rows.append(words.ravel())
            moves.append((own[:, :, None] * filters[k].T[None]).reshape(-1, DIMENSIONS))
        gradients.append(gradient)
    rows, place = np.unique(np.concatenate(rows), return_inverse=True)
    move = np.zeros((len(rows), DIMENSIONS))
    np.add.at(move, place, np.concatenate(moves))
    move[blank[rows]] = 0
    return [*gradients, features.T @ error, np.array([error.sum()]), (rows, move)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Train on at most `rows` documents of `docs` (`doc_id`, `text`) that have a label `toxic` of 0 or 1.

    Without labelled documents, the network gives every text the score 0.5.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    read = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "toxic", "text").toArrow()
    )
    return train(read.column("text").to_pylist(), read.column("toxic").to_pylist())


def toxicity_scores(docs: DataFrame, network: Network) -> DataFrame:
    """Score every row's whole text: all columns of `docs`, and `score` from 0 to 1.

    Only `text` decides. Null and empty texts get the score of a text without words. A column that is
    already named `score` is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(scores(shared.value, batch.column("text").to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def language_thresholds(
    scored: DataFrame, precision: float = 0.95, least_rows: int = 50, least_toxic: int = 20
) -> dict[str | None, float]:
    """The lowest score from which on enough of a language's labelled documents are toxic.

    `scored` has `lang`, `score` and `toxic`. Scores are counted in hundredths, so the result needs
    one small row for each language and hundredth. The threshold of all languages together has the
    empty string as its key. It also holds for a language in which no score is precise enough.

    Fewer than `least_rows` labelled or `least_toxic` toxic documents cannot show such a precision.
    Their language gets the threshold of all languages, or that of its own most precise score if it
    is lower. If no score is precise enough over all languages, their most precise one is taken.
    """
    steps = scored.groupBy("lang", F.floor(F.col("score") * 100).cast("int").alias("step")).agg(
        F.count("*").alias("rows"), F.sum("toxic").alias("toxic")
    )
    counted: dict[str | None, np.ndarray] = {"": np.zeros((101, 2))}
    for lang, step, rows, toxic in steps.collect():
        counted.setdefault(lang, np.zeros((101, 2)))[step] += (rows, toxic)
        if lang != "":
            counted[""][step] += (rows, toxic)
    above = {lang: table_[::-1].cumsum(0)[::-1] for lang, table_ in counted.items()}
    overall = above[""][:, 1] / np.maximum(above[""][:, 0], 1)
    good = np.flatnonzero((overall >= precision) & (above[""][:, 1] > 1))
    common = good[0] / 100 if len(good) else _most_precise(above[""])
    thresholds: dict[str | None, float] = {"": common}
    del above[""]
    for lang, own in above.items():
        if own[0, 0] < least_rows or own[0, 1] < least_toxic:
            thresholds[lang] = min(common, _most_precise(own))
            continue
        # Ten documents as precise as those of all languages are added, so that no single one decides.
        good = np.flatnonzero((own[:, 1] + 10 * overall) / (own[:, 0] + 10) >= precision)
        thresholds[lang] = good[0] / 100 if len(good) else common
    return thresholds


def _most_precise(above: np.ndarray) -> float:
    """The score from which on the largest share is toxic: two documents at least, and more than half.

    One average document is added, so that of equal shares that of more documents counts.
    """
    rows, toxic = above.T
    share = np.where(toxic > 1, (toxic + toxic[0] / max(rows[0], 1)) / (rows + 1), 0)
    return share.argmax() / 100 if share.max() > 0.5 else 2.0


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents that are toxic by their language's threshold.

    The network learns from four fifths of the labels, the thresholds from the others. Without toxic
    labels in both, nothing is dropped. Returns the columns of `docs`.
    """
    scored = toxicity_scores(docs, fit_toxicity(docs, labels.where(~held_out())))
    known = labels.where(held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    # At most one small row for each language and hundredth leaves the executors.
    thresholds = language_thresholds(scored.select("doc_id", "lang", "score").join(known, "doc_id"))
    limit = F.lit(thresholds.pop(""))
    for lang, threshold in thresholds.items():
        limit = F.when(F.equal_null("lang", F.lit(lang)), threshold).otherwise(limit)
    return scored.where(F.col("score") < limit).select(*docs.columns)


def held_out() -> Column:
    """Whether a document's label is kept from training: one in five, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    network = fit_toxicity(docs, table(spark, folder, "labels").where(~held_out()))
    return toxicity_scores(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
