"""Gradient-boosted regression trees for tables of any size.

Training works on one byte per feature. A table of up to ``ROWS_PER_TASK`` rows is one task's work, which needs no
exchange: many small models then train side by side. The rows of a larger table stay spread over the cluster, and each
level of a tree is one short Spark job, in which every task counts its own rows, block by block, and returns their histograms. The splits
are chosen from the sums, so traffic and the memory of a task do not depend on the number of rows.

Rows are drawn for a tree by a hash of their values, so that the number of tasks does not change the draw.
"""

from __future__ import annotations

import base64
import io
import uuid
import zlib
from collections import OrderedDict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.plans.tree_growth import Tree, TreeSettings, grow, grow_on, histograms

BINS = 64
SUMMARY_VALUES = 1024
ROWS_PER_TASK = 250_000
ROWS_PER_BLOCK = 100_000  # what a task holds of a spread table at a time
TREES_SENT_AT_ONCE = 16
ROWS_REMEMBERED = 50_000_000  # predictions that a process keeps, of 8 bytes each
PREDICTED_AT_ONCE = 2_000


class BoostedTreesModel(
    Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fitted trees; adds the sum of their values as the prediction column."""

    trees = Param(Params._dummy(), "trees", "fitted trees as compressed arrays", TypeConverters.toString)

    def __init__(self, trees: str | None = None):
        super().__init__()
        if trees is not None:
            self._set(trees=trees)

    def setPredictionCol(self, value: str) -> BoostedTreesModel:
        return self._set(predictionCol=value)

    @property
    def arrays(self) -> dict[str, np.ndarray]:
        """The nodes of all trees, one tree after the other; ``roots`` holds each tree's first node."""
        return _unpack(self.getOrDefault(self.trees))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        packed = dataset.sparkSession.sparkContext.broadcast(self.getOrDefault(self.trees))

        @F.arrow_udf("double")
        def predict(rows: pa.Array) -> pa.Array:
            values = rows.flatten().to_numpy(zero_copy_only=False)
            return pa.array(predict_rows(_unpack(packed.value), values.reshape(len(rows), -1)))

        return dataset.withColumn(self.getPredictionCol(), predict(vector_to_array(self.getFeaturesCol())))


class BoostedTrees(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    """Boosting with squared loss.

    ``numLeaves`` above 0 grows each tree's best leaf first and stops at that number; otherwise trees grow level by
    level. A split needs ``minRows`` rows on both sides and a gain above ``minGain``; ``l1`` and ``l2`` shrink the values
    of leaves. ``subsample`` and ``colsample`` are the shares of rows and features that each tree sees. Missing feature
    values (NaN) count as higher than all others.
    """

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "most splits above a leaf", TypeConverters.toInt)
    numLeaves = Param(Params._dummy(), "numLeaves", "most leaves of a tree, 0 for no limit", TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "share of each tree's value that is added", TypeConverters.toFloat)
    minRows = Param(Params._dummy(), "minRows", "fewest rows of a leaf", TypeConverters.toFloat)
    minGain = Param(Params._dummy(), "minGain", "gain that a split must exceed", TypeConverters.toFloat)
    l1 = Param(Params._dummy(), "l1", "penalty on the size of leaf values", TypeConverters.toFloat)
    l2 = Param(Params._dummy(), "l2", "penalty on the square of leaf values", TypeConverters.toFloat)
    subsample = Param(Params._dummy(), "subsample", "share of rows for each tree", TypeConverters.toFloat)
    colsample = Param(Params._dummy(), "colsample", "share of features for each tree", TypeConverters.toFloat)
    rowsPerTask = Param(Params._dummy(), "rowsPerTask", "most training rows that one task handles alone", TypeConverters.toInt)

    @keyword_only
    def __init__(
        self, *, featuresCol="features", labelCol="label", predictionCol="prediction", seed=0, numTrees=100, maxDepth=6,
        numLeaves=0, stepSize=0.1, minRows=1.0, minGain=0.0, l1=0.0, l2=0.0, subsample=1.0, colsample=1.0,
        rowsPerTask=ROWS_PER_TASK,
    ):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(numTrees=100, maxDepth=6, numLeaves=0, stepSize=0.1, minRows=1.0, minGain=0.0, l1=0.0, l2=0.0,
                         subsample=1.0, colsample=1.0, rowsPerTask=ROWS_PER_TASK, seed=0)

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        settings = {p.name: self.getOrDefault(p) for p in self.params if self.isDefined(p)}
        rows = dataset.select(
            vector_to_array(self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).cast("double").alias("y")
        ).where("y is not null")
        if rows.count() > settings["rowsPerTask"]:
            packed = _train_spread(rows, settings)
        else:
            def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                yield pa.RecordBatch.from_arrays([pa.array([_train(list(batches), settings)])], ["trees"])

            packed = rows.coalesce(1).mapInArrow(train, "trees string").first()["trees"]
        model = BoostedTreesModel(packed)
        return model._set(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol())


def _tree_settings(settings: dict) -> TreeSettings:
    return TreeSettings(
        settings["maxDepth"], settings["numLeaves"] or None, settings["minRows"], settings["minGain"], settings["l1"], settings["l2"]
    )


def _drawn_columns(settings: dict, tree: int, width: int) -> np.ndarray:
    order = np.random.default_rng([settings["seed"], tree]).permutation(width)
    return np.sort(order[: max(1, round(settings["colsample"] * width))])


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def blocks_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of all rows, in blocks that end with the batch that brings them to `size` rows."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            held.append(batch)
        if held and (batch is None or sum(b.num_rows for b in held) >= size):
            yield np.concatenate([_values(b) for b in held]), np.concatenate([b.column("y").to_numpy() for b in held])
            held = []


def binned(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, x[:, k]).astype(np.uint8) for k, c in enumerate(cuts)], axis=1)


def _train(batches: list[pa.RecordBatch], settings: dict) -> str:
    """Train on these rows and return the packed trees."""
    batches = [b for b in batches if b.num_rows]
    x = np.concatenate([_values(b) for b in batches]) if batches else np.zeros((0, 0))
    y = np.concatenate([b.column("y").to_numpy() for b in batches]) if batches else np.zeros(0)
    width = x.shape[1]
    cuts = choose_cuts([_summary(x)], width)
    bins = binned(x, cuts) if width else x
    keys = row_keys(x, y)
    del x, batches
    base = y.mean() if len(y) else 0.0
    predicted = np.full(len(y), base)
    trees = []
    for n in range(settings["numTrees"] if width else 0):
        drawn = np.flatnonzero(draw(keys, settings["seed"], n) < settings["subsample"])
        columns = _drawn_columns(settings, n, width)
        tree = grow(bins, predicted - y, drawn, columns, BINS, _tree_settings(settings), lambda sums: sums)
        tree.value = tree.value * settings["stepSize"]
        predicted += tree.predict(bins)
        trees.append(tree)
    return _pack(base, trees, cuts)


def binned_blocks(rows: DataFrame, tasks: int) -> tuple[RDD, list[np.ndarray]]:
    """The rows in blocks of bins, labels and row keys, as bytes, in at most `tasks` partitions; and the borders of the bins."""
    spread = rows.coalesce(tasks) if rows.rdd.getNumPartitions() >= tasks else rows.repartition(tasks)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, width = [], 0
        for x, _ in blocks_of(batches, ROWS_PER_BLOCK):
            found.append(_summary(x))
            width = x.shape[1]
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array([width]), pa.array([merge_summaries(found, width).tobytes()])], ["width", "summary"]
            )

    summaries = spread.mapInArrow(summarise, "width long, summary binary").collect()
    width = summaries[0]["width"]
    cuts = choose_cuts([np.frombuffer(s["summary"]).reshape(-1, 3) for s in summaries], width)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, y in blocks_of(batches, ROWS_PER_BLOCK):
            block = binned(x, cuts), y, row_keys(x, y)
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()]) for part in block], ["bins", "y", "keys"])

    encoded = spread.mapInArrow(encode, "bins binary, y binary, keys binary")
    return encoded.rdd.map(lambda r: (bytes(r["bins"]), bytes(r["y"]), bytes(r["keys"]))), cuts


def _train_spread(rows: DataFrame, settings: dict) -> str:
    """Train on rows that stay where they are in the cluster, and return the packed trees."""
    context = rows.sparkSession.sparkContext
    blocks, cuts = binned_blocks(rows, context.defaultParallelism)
    width = len(cuts)
    if not width:
        return _pack(rows.agg(F.avg("y")).first()[0], [], cuts)

    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    fit = uuid.uuid4().hex
    sent: list[Broadcast] = []
    recent: list[Tree] = []
    try:
        sums = blocks.map(lambda block: (len(block[1]) // 8, float(np.frombuffer(block[1]).sum()))).collect()
        base = sum(s[1] for s in sums) / sum(s[0] for s in sums)
        for n in range(settings["numTrees"]):
            columns = _drawn_columns(settings, n, width)
            tree = grow_on(_SpreadRows(blocks, _Progress(fit, base, sent, recent), settings, n, columns), columns, _tree_settings(settings))
            tree.value = tree.value * settings["stepSize"]
            recent = [*recent, tree]
            if len(recent) == TREES_SENT_AT_ONCE:
                sent, recent = [*sent, context.broadcast(recent)], []
        return _pack(base, [t for some in sent for t in some.value] + recent, cuts)
    finally:
        blocks.unpersist()
        for some in sent:
            some.unpersist()


# What this process has predicted for blocks of rows so far, by fit and block: the number of trees and their sum.
_predicted: OrderedDict[str, dict[int, tuple[int, np.ndarray]]] = OrderedDict()


class _Progress:
    """The trees of a fit so far. All but the newest are broadcast."""

    def __init__(self, fit: str, base: float, sent: list[Broadcast], recent: list[Tree]):
        self._fit, self._base, self._sent, self._recent = fit, base, sent, recent

    def predict(self, bins: np.ndarray, block: int) -> np.ndarray:
        """The sum of all trees. Only those are added that this process has not added for the same block before."""
        known = _predicted.setdefault(self._fit, {})
        _predicted.move_to_end(self._fit)
        while len(_predicted) > 1 and sum(len(p) for fit in _predicted.values() for _, p in fit.values()) > ROWS_REMEMBERED:
            _predicted.popitem(last=False)
        done, predicted = known.get(block) or (0, np.full(len(bins), self._base))
        total = len(self._sent) * TREES_SENT_AT_ONCE + len(self._recent)
        for n in range(done, total):
            part, place = divmod(n, TREES_SENT_AT_ONCE)
            tree = (self._sent[part].value if part < len(self._sent) else self._recent)[place]
            predicted = predicted + tree.predict(bins)
        known[block] = total, predicted
        return predicted


class _SpreadRows:
    """Rows in the cluster. They find their leaf from the splits so far, so that no task has to keep it."""

    def __init__(self, blocks: RDD, progress: _Progress, settings: dict, number: int, columns: np.ndarray):
        self._blocks, self._progress, self._settings, self._number, self._columns = blocks, progress, settings, number, columns
        self._splits: dict[int, tuple[int, int, int, int]] = {}

    def split(self, node: int, feature: int, bin: int, left: int, right: int) -> None:
        self._splits[node] = int(self._columns[feature]), bin, left, right

    def count(self, nodes: list[int]) -> np.ndarray:
        size = 1 + 2 * len(self._splits)
        shape = np.tile([0, 0, -1, -1], (size, 1))
        for node, split in self._splits.items():
            shape[node] = split
        tree = Tree(*shape.T, np.zeros(size))
        progress, columns, seed, number, share = (
            self._progress, self._columns, self._settings["seed"], self._number, self._settings["subsample"]
        )

        def count_block(block: tuple[bytes, bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
            y, keys = np.frombuffer(block[1]), np.frombuffer(block[2], np.uint64)
            bins = np.frombuffer(block[0], np.uint8).reshape(len(y), -1)
            gradient = progress.predict(bins, zlib.crc32(block[2])) - y
            places = np.full(size, len(nodes), dtype=np.uint16 if len(nodes) < 2**16 else np.int64)
            places[nodes] = np.arange(len(nodes))
            place = places[tree.leaves(bins)]
            rows = np.flatnonzero((place < len(nodes)) & (draw(keys, seed, number) < share))
            place = place[rows]
            ends = np.cumsum(np.bincount(place, minlength=len(nodes)))[:-1]
            parts = np.split(rows[np.argsort(place, kind="stable")], ends)
            sums = histograms(bins, gradient, parts, columns, BINS)
            return np.ascontiguousarray(sums[:, 0]), sums[:, 1].astype(np.uint32)

        def count_task(blocks: Iterator[tuple[bytes, bytes, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            total = None
            for counted in map(count_block, blocks):
                total = counted if total is None else tuple(a + b for a, b in zip(total, counted, strict=True))
            if total is not None:
                yield total

        whole = np.zeros((len(nodes), 2, len(columns), BINS))
        for gradients, rows in self._blocks.mapPartitions(count_task).collect():
            whole[:, 0] += gradients
            whole[:, 1] += rows
        return whole


def _summary(x: np.ndarray) -> np.ndarray:
    """Feature, value and weight of up to `SUMMARY_VALUES` values of each feature, evenly spread over its rows."""
    parts = [np.zeros((0, 3))]
    for k in range(x.shape[1]):
        parts.append(_evenly_spread(k, *np.unique(x[~np.isnan(x[:, k]), k], return_counts=True)))
    return np.concatenate(parts)


def merge_summaries(summaries: list[np.ndarray], width: int) -> np.ndarray:
    """One summary, of the usual size, for the rows of all."""
    if len(summaries) == 1:
        return summaries[0]
    whole, parts = np.concatenate(summaries), [np.zeros((0, 3))]
    for k in range(width):
        own = whole[whole[:, 0] == k]
        values, place = np.unique(own[:, 1], return_inverse=True)
        parts.append(_evenly_spread(k, values, np.bincount(place, own[:, 2], len(values)).astype(np.int64)))
    return np.concatenate(parts)


def _evenly_spread(feature: int, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    if len(values) > SUMMARY_VALUES:
        upto = np.cumsum(counts)
        marks = upto[-1] * np.arange(1, SUMMARY_VALUES + 1) // SUMMARY_VALUES
        place = np.unique(np.searchsorted(upto, marks))
        values, counts = values[place], np.diff(upto[place], prepend=0)
    return np.stack([np.full(len(values), feature), values, counts], axis=1)


def choose_cuts(summaries: list[np.ndarray], width: int, n_bins: int = BINS) -> list[np.ndarray]:
    """Borders between bins of about equally many rows, halfway between neighbouring values."""
    whole = np.concatenate(summaries)
    cuts = []
    for k in range(width):
        own = whole[whole[:, 0] == k]
        values, place = np.unique(own[:, 1], return_inverse=True)
        upto = np.cumsum(np.bincount(place, own[:, 2], len(values)))
        chosen = np.arange(len(values) - 1)
        if len(values) > n_bins:
            chosen = np.unique(np.searchsorted(upto, upto[-1] * np.arange(1, n_bins) / n_bins))
            chosen = chosen[chosen < len(values) - 1]
        cuts.append((values[chosen] + values[chosen + 1]) / 2 if len(values) else values)
    return cuts


def row_keys(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    odd = np.random.default_rng(7).integers(1, 2**63, x.shape[1] + 1, dtype=np.uint64) | np.uint64(1)
    return (np.ascontiguousarray(x).view(np.uint64) * odd[1:]).sum(axis=1, dtype=np.uint64) + y.view(np.uint64) * odd[0]


def draw(keys: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """A number from 0 to 1 for each row and tree."""
    mixed = keys + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) / 2.0**53


def _pack(base: float, trees: list[Tree], cuts: list[np.ndarray]) -> str:
    """All trees as one list of nodes. A leaf is its own child, so that a walk may go on below it."""
    roots = np.cumsum([0, *(len(t.value) for t in trees)])
    parts: dict[str, list] = {name: [] for name in ("feature", "threshold", "left", "right", "value")}
    for tree, root in zip(trees, roots[:-1], strict=True):
        leaf = tree.left < 0
        own = np.arange(len(leaf))
        parts["feature"].append(tree.feature)
        # A bin behind the last border holds only missing values, which are higher than all others.
        thresholds = [np.inf if end else cuts[f][b] if b < len(cuts[f]) else np.inf for f, b, end in zip(tree.feature, tree.bin, leaf, strict=True)]
        parts["threshold"].append(np.array(thresholds))
        parts["left"].append(np.where(leaf, own, tree.left) + root)
        parts["right"].append(np.where(leaf, own, tree.right) + root)
        parts["value"].append(np.where(leaf, tree.value, 0.0))
    arrays = {name: np.concatenate(part) if part else np.zeros(0) for name, part in parts.items()}
    for name in ("feature", "left", "right"):
        arrays[name] = arrays[name].astype(np.int32)
    file = io.BytesIO()
    np.savez_compressed(file, base=np.array([base]), roots=roots[:-1], **arrays)
    return base64.b64encode(file.getvalue()).decode()


@lru_cache(maxsize=16)
def _unpack(packed: str) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(base64.b64decode(packed))) as found:
        return dict(found)


def predict_rows(trees: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """The base value plus each tree's leaf value, for every row of `x`."""
    out = np.full(len(x), trees["base"][0])
    for start in range(0, len(x), PREDICTED_AT_ONCE):
        some = x[start : start + PREDICTED_AT_ONCE]
        node = np.tile(trees["roots"], (len(some), 1))
        rows = np.arange(len(some))[:, None]
        moving = node.size > 0
        while moving:
            goes_left = some[rows, trees["feature"][node]] <= trees["threshold"][node]
            below = np.where(goes_left, trees["left"][node], trees["right"][node])
            moving = bool((below != node).any())
            node = below
        out[start : start + PREDICTED_AT_ONCE] += trees["value"][node].sum(axis=1) if node.size else 0.0
    return out
