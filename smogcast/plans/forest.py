"""Random forests for tables of any size, with trees as deep as the rows allow.

Each tree learns from its own draw of the rows. Leaves with more rows than one task should hold are split first: for all
trees at once, every task counts its own rows, and the splits are chosen from the sums. Then the rows of each remaining
leaf meet in one task, which grows the whole tree below it. So a row moves once for each tree that has drawn it, however
deep the trees are.
"""

from __future__ import annotations

import io
import math
import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from smogcast.plans.boosting import BINS, ROWS_PER_TASK, binned, binned_blocks, draw
from smogcast.plans.tree_growth import Leaf, Tree, TreeSettings, find_splits, grow, histograms

ROWS_PER_BLOCK = 10_000  # smaller tables are not worth more partitions
ROWS_PREDICTED_AT_ONCE = 100_000
VALUES_AT_ONCE = 1 << 16  # with their sums they fit into a core's cache
# How likely a row is drawn at most 0, 1, 2 ... times when as many rows are drawn as there are.
DRAWN_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])

Block = tuple[bytes, bytes, bytes]


class ForestModel(Model, HasFeaturesCol, HasPredictionCol, MLReadable, MLWritable):
    """Fitted trees; adds the mean of their values as the prediction column."""

    borders = Param(Params._dummy(), "borders", "borders between the bins of each feature", TypeConverters.identity)

    def __init__(self, trees: list[bytes] | None = None, borders: list[list[float]] | None = None):
        super().__init__()
        self.trees = trees or []
        self._sent: Broadcast | None = None
        if borders is not None:
            self._set(borders=borders)

    def setPredictionCol(self, value: str) -> ForestModel:
        return self._set(predictionCol=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self._sent is None:
            self._sent = dataset.sparkSession.sparkContext.broadcast(self.trees)
        sent, cuts = self._sent, [np.array(b) for b in self.getOrDefault(self.borders)]

        @F.arrow_udf("double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            held: list[np.ndarray] = []
            for rows in batches:
                held.append(binned(rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1), cuts))
                if sum(map(len, held)) >= ROWS_PREDICTED_AT_ONCE:
                    yield pa.array(mean_of_trees(sent.value, np.concatenate(held)))
                    held = []
            if held:
                yield pa.array(mean_of_trees(sent.value, np.concatenate(held)))

        return dataset.withColumn(self.getPredictionCol(), predict(vector_to_array(self.getFeaturesCol())))

    def write(self) -> _ForestWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> _ForestReader:
        return _ForestReader(cls)


class _ForestWriter(DefaultParamsWriter):
    """Keeps the trees in a table beside the settings."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        trees = self.sparkSession.sparkContext.parallelize(list(enumerate(self.instance.trees)))
        self.sparkSession.createDataFrame(trees, "number int, tree binary").write.parquet(os.path.join(path, "trees"))


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> ForestModel:
        model = super().load(path)
        rows = self.sparkSession.read.parquet(os.path.join(path, "trees")).collect()
        model.trees = [bytes(r["tree"]) for r in sorted(rows, key=lambda r: r["number"])]
        return model


class Forest(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    """Mean of trees that each learn from as many rows as there are, drawn with repeats.

    A split has ``minRows`` drawn rows on both sides and ``minSplit`` in all. With ``rootOfFeatures`` each split considers
    only the square root of the number of features, drawn anew; otherwise all. Missing values (NaN) count as higher than
    all others.
    """

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "most splits above a leaf", TypeConverters.toInt)
    minRows = Param(Params._dummy(), "minRows", "fewest rows of a leaf", TypeConverters.toInt)
    minSplit = Param(Params._dummy(), "minSplit", "fewest rows of a leaf that splits", TypeConverters.toInt)
    rootOfFeatures = Param(Params._dummy(), "rootOfFeatures", "whether splits consider few features", TypeConverters.toBoolean)
    rowsPerTask = Param(Params._dummy(), "rowsPerTask", "most rows of a leaf that one task grows", TypeConverters.toInt)

    @keyword_only
    def __init__(
        self, *, featuresCol="features", labelCol="label", predictionCol="prediction", seed=0, numTrees=100, maxDepth=10,
        minRows=1, minSplit=2, rootOfFeatures=False, rowsPerTask=ROWS_PER_TASK,
    ):
        super().__init__()
        self._setDefault(numTrees=100, maxDepth=10, minRows=1, minSplit=2, rootOfFeatures=False, rowsPerTask=ROWS_PER_TASK, seed=0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ForestModel:
        settings = {p.name: self.getOrDefault(p) for p in self.params if self.isDefined(p)}
        rows = dataset.select(
            vector_to_array(self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).cast("double").alias("y")
        ).where("y is not null")
        known = rows.agg(F.count("y").alias("rows"), F.avg("y").alias("mean"), F.min("y").alias("low"), F.max("y").alias("high")).first()
        if not known["rows"]:
            raise ValueError("a forest needs rows with a label")
        cores = dataset.sparkSession.sparkContext.defaultParallelism
        blocks, cuts = binned_blocks(rows, min(cores, -(-known["rows"] // ROWS_PER_BLOCK)))
        blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            trees = _grow_forest(blocks, known, len(cuts), settings, cores)
        finally:
            blocks.unpersist()
        model = ForestModel(trees, [c.tolist() for c in cuts])
        return model._set(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol())


class _Top:
    """The upper part of a tree. `waiting` has the depth of each leaf whose rows go to one task."""

    def __init__(self):
        self.nodes: list[list] = [[0, 0, -1, -1, 0.0]]
        self.large: dict[int, int] = {}
        self.waiting: dict[int, int] = {}

    def split(self, node: int, feature: int, bin: int) -> tuple[int, int]:
        left = len(self.nodes)
        self.nodes[node][:4] = feature, bin, left, left + 1
        self.nodes += [[0, 0, -1, -1, 0.0], [0, 0, -1, -1, 0.0]]
        return left, left + 1

    @property
    def tree(self) -> Tree:
        return Tree(*map(np.array, zip(*self.nodes, strict=True)))


def times_drawn(keys: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often each row is drawn for a tree."""
    return np.searchsorted(DRAWN_AT_MOST, draw(keys, seed, tree), side="right").astype(np.uint8)


def _features_of_split(seed: int, tree: int, node: int, width: int, drawn: int) -> np.ndarray:
    if drawn == width:
        return np.arange(width)
    return np.sort(np.random.default_rng([seed, tree, node]).permutation(width)[:drawn])


def _arrays(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    y = np.frombuffer(block[1])
    return np.frombuffer(block[0], np.uint8).reshape(len(y), -1), y, np.frombuffer(block[2], np.uint64)


def _grow_forest(blocks: RDD, known: Row, width: int, settings: dict, cores: int) -> list[bytes]:
    seed, limit, n_rows = settings["seed"], settings["rowsPerTask"], known["rows"]
    drawn = math.ceil(math.sqrt(width)) if settings["rootOfFeatures"] else width
    limits = TreeSettings(settings["maxDepth"], min_rows=settings["minRows"], min_split=settings["minSplit"])
    tops = [_Top() for _ in range(settings["numTrees"])]
    for top in tops:
        (top.large if n_rows > limit else top.waiting)[0] = 0
    while any(top.large for top in tops):
        _split_large_leaves(blocks, tops, seed, width, drawn, limits, limit, cores)

    groups = [(t, node, depth) for t, top in enumerate(tops) for node, depth in top.waiting.items()]
    number = {(t, node): n for n, (t, node, _) in enumerate(groups)}
    upper = [(top.tree, list(top.waiting)) for top in tops]

    def deal(blocks: Iterable[Block]) -> Iterator[tuple[int, tuple[int, bytes, bytes, bytes]]]:
        for block in blocks:
            bins, y, keys = _arrays(block)
            tag = zlib.crc32(block[2])
            for t, (tree, waiting) in enumerate(upper):
                times = times_drawn(keys, seed, t)
                kept = np.flatnonzero(times)
                leaf = tree.leaves(bins)[kept] if len(tree.left) > 1 else np.zeros(len(kept), np.int64)
                for node in waiting:
                    own = kept[leaf == node]
                    if len(own):
                        # Feature by feature, because equal values in a row compress well.
                        yield number[t, node], (tag, bins[own].T.tobytes(), y[own].tobytes(), times[own].tobytes())

    def grow_groups(dealt: Iterable[tuple[int, tuple[int, bytes, bytes, bytes]]]) -> Iterator[tuple[int, bytes]]:
        held = defaultdict(list)
        for group, part in dealt:
            held[group].append(part)
        for group in list(held):
            parts = sorted(held.pop(group))
            bins = np.concatenate([np.frombuffer(p[1], np.uint8).reshape(width, -1) for p in parts], axis=1).T
            y, times = (np.frombuffer(b"".join(p[k] for p in parts), kind) for k, kind in ((2, np.float64), (3, np.uint8)))
            t, node, depth = groups[group]
            below = replace(limits, max_depth=limits.max_depth - depth)
            yield group, pack(grow_tree(np.ascontiguousarray(bins), y, times, drawn, below, [seed, t, node]))

    # Enough partitions that a task holds about as many rows as one large leaf may have.
    partitions = max(min(len(groups), 3 * cores), -(-n_rows * len(tops) // limit))
    grown = dict(blocks.mapPartitions(deal).partitionBy(partitions, int).mapPartitions(grow_groups).collect()) if groups else {}
    trees = []
    for t, top in enumerate(tops):
        parts = {node: grown[number[t, node]] for node in top.waiting if number[t, node] in grown}
        if len(top.nodes) == 1 and parts:
            trees.append(parts[0])
        else:  # a tree that has drawn no row predicts the mean
            if len(top.nodes) == 1 and 0 in top.waiting:
                top.nodes[0][4] = known["mean"]
            tree = joined(top.tree, {node: unpack(part) for node, part in parts.items()})
            tree.value = np.clip(tree.value, known["low"], known["high"])  # sums of large leaves are rounded
            trees.append(pack(tree))
    return trees


def _split_large_leaves(
    blocks: RDD, tops: list[_Top], seed: int, width: int, drawn: int, limits: TreeSettings, limit: int, cores: int
) -> None:
    """Split every large leaf once. The new leaves are large, wait for their task, or stay leaves."""
    open_trees = [(t, top.tree, dict(top.large)) for t, top in enumerate(tops) if top.large]

    def count(blocks: Iterable[Block]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        for block in blocks:
            bins, y, keys = _arrays(block)
            for t, tree, large in open_trees:
                times, leaf = times_drawn(keys, seed, t), tree.leaves(bins)
                for node in large:
                    own = np.flatnonzero(leaf == node)
                    own = np.repeat(own, times[own])
                    if len(own):
                        yield (t, node), histograms(bins, -y, [own], _features_of_split(seed, t, node, width, drawn), BINS)[0]

    depths = {(t, node): depth for t, _, large in open_trees for node, depth in large.items()}

    def best_split(counted: tuple[tuple[int, int], np.ndarray]) -> tuple[tuple[int, int], Leaf]:
        place, sums = counted
        leaf = Leaf(place[1], depths[place], tuple(sums[:, 0].sum(axis=1).tolist()), sums)
        if leaf.may_split(limits):
            find_splits([leaf], limits)
        leaf.sums = None
        return place, leaf

    found = blocks.mapPartitions(count).reduceByKey(np.add, cores).map(best_split).collect()
    for top in tops:
        top.large = {}
    for (t, node), leaf in sorted(found, key=lambda f: f[0]):
        top = tops[t]
        top.nodes[node][4] = -leaf.total[0] / leaf.total[1]
        if leaf.gain > 0:
            features = _features_of_split(seed, t, node, width, drawn)
            sides = top.split(node, int(features[leaf.feature]), leaf.bin)
            for side, total in zip(sides, (leaf.left, leaf.right), strict=True):
                top.nodes[side][4] = -total[0] / total[1]
                if Leaf(side, leaf.depth + 1, total).may_split(limits):
                    (top.large if total[1] > limit else top.waiting)[side] = leaf.depth + 1


def grow_tree(
    bins: np.ndarray, y: np.ndarray, times: np.ndarray, drawn: int, limits: TreeSettings, seed: list[int]
) -> Tree:
    """Grow one tree on rows that count `times` each; every split considers `drawn` features."""
    width = bins.shape[1]
    if drawn == width:
        tree = grow(bins, -y, np.repeat(np.arange(len(y)), times), np.arange(width), BINS, limits, lambda sums: sums)
    else:
        tree = _grow_on_few_features(bins, y - y.mean(), times.astype(float), drawn, limits, np.random.default_rng(seed))
    leaf = tree.leaves(bins)
    rows = np.bincount(leaf, times, len(tree.left))
    sums = np.bincount(leaf, times * y, len(tree.left))
    tree.value = np.clip(np.divide(sums, rows, out=np.zeros(len(rows)), where=rows > 0), y.min(), y.max())
    return tree


def _grow_on_few_features(
    bins: np.ndarray, y: np.ndarray, times: np.ndarray, drawn: int, limits: TreeSettings, random: np.random.Generator
) -> Tree:
    """Level by level. The rows of a leaf follow each other, and sorting their values shows all of its splits."""
    feature, bin, left = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [np.full(1, -1)]
    rows, sizes, places = np.arange(len(y)), np.array([len(y)]), np.zeros(1, np.int64)
    count = 1
    for _ in range(limits.max_depth):
        starts = np.cumsum(sizes) - sizes
        own = y[rows]
        may_split = np.add.reduceat(times[rows], starts) >= max(2 * limits.min_rows, limits.min_split)
        may_split &= np.minimum.reduceat(own, starts) < np.maximum.reduceat(own, starts)
        rows, sizes, places = rows[np.repeat(may_split, sizes)], sizes[may_split], places[may_split]
        if not len(sizes):
            break
        upto = np.cumsum(sizes)
        found, first = [], 0
        while first < len(sizes):
            begin = upto[first] - sizes[first]
            end = max(first + 1, int(np.searchsorted(upto, begin + VALUES_AT_ONCE // drawn, side="right")))
            found.append(_best_splits(bins, y, times, rows[begin : upto[end - 1]], sizes[first:end], drawn, limits, random))
            first = end
        chosen, border = (np.concatenate(part) for part in zip(*found, strict=True))
        splits = chosen >= 0
        rows, sizes, places = rows[np.repeat(splits, sizes)], sizes[splits], places[splits]
        chosen, border = chosen[splits], border[splits]
        if not len(sizes):
            break
        feature[-1][places], bin[-1][places] = chosen, border
        left[-1][places] = count + 2 * np.arange(len(places))
        leaf = np.repeat(np.arange(len(sizes)), sizes)
        side = 2 * leaf + (bins[rows, chosen[leaf]] > border[leaf])
        rows, sizes = rows[np.argsort(side, kind="stable")], np.bincount(side, minlength=2 * len(sizes))
        places = np.arange(len(sizes))
        count += len(sizes)
        for part, start in ((feature, 0), (bin, 0), (left, -1)):
            part.append(np.full(len(sizes), start))
    below = np.concatenate(left)
    return Tree(np.concatenate(feature), np.concatenate(bin), below, np.where(below < 0, -1, below + 1), np.zeros(count))


def _best_splits(
    bins: np.ndarray, y: np.ndarray, times: np.ndarray, rows: np.ndarray, sizes: np.ndarray, drawn: int,
    limits: TreeSettings, random: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Feature and highest left bin of each leaf's best split; feature -1 where none gains."""
    features = np.argpartition(random.random((len(sizes), bins.shape[1])), drawn - 1, axis=1)[:, :drawn]
    leaf = np.repeat(np.arange(len(sizes)), sizes)
    values = bins.ravel().take(features[leaf] + (rows * bins.shape[1])[:, None])
    # Sorted by leaf, feature and bin; the lowest digits say which row it is.
    digits = int(len(rows)).bit_length()
    order = (((leaf * drawn)[:, None] + np.arange(drawn)) * BINS + values << digits) + np.arange(len(rows))[:, None]
    order = np.sort(order, axis=None)
    cell = order >> digits
    row = rows[order & ((1 << digits) - 1)]
    weight = times[row]
    upto_rows, upto_sums = np.cumsum(weight), np.cumsum(weight * y[row])
    lengths = np.repeat(sizes, drawn)
    ends = np.cumsum(lengths)
    before_rows, before_sums = (np.concatenate([[0.0], upto[ends[:-1] - 1]]) for upto in (upto_rows, upto_sums))
    all_rows, all_sums = upto_rows[ends - 1] - before_rows, upto_sums[ends - 1] - before_sums
    left_rows, left_sums = upto_rows - np.repeat(before_rows, lengths), upto_sums - np.repeat(before_sums, lengths)
    right_rows, right_sums = np.repeat(all_rows, lengths) - left_rows, np.repeat(all_sums, lengths) - left_sums
    allowed = (left_rows >= limits.min_rows) & (right_rows >= max(limits.min_rows, 1))
    allowed[:-1] &= cell[1:] != cell[:-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        score = np.where(allowed, left_sums**2 / left_rows + right_sums**2 / right_rows, -np.inf)
    leaf_starts = (np.cumsum(sizes) - sizes) * drawn
    best = np.maximum.reduceat(score, leaf_starts)
    before = all_sums[::drawn] ** 2 / all_rows[::drawn]
    hits = np.flatnonzero(score == np.repeat(best, sizes * drawn))
    place = cell[hits[np.searchsorted(hits, leaf_starts)]]
    gains = best - before > 1e-10 * np.maximum(before, 1.0)
    chosen = features[np.arange(len(sizes)), place // BINS % drawn]
    return np.where(gains, chosen, -1), place % BINS


def joined(top: Tree, below: dict[int, Tree]) -> Tree:
    """The tree whose leaves go on as the trees `below`."""
    parts = {name: [getattr(top, name).copy()] for name in ("feature", "bin", "left", "right", "value")}
    count = len(top.left)
    for node, tree in below.items():
        shift = count - 1  # the root takes the place of the leaf
        for name, part in parts.items():
            values = getattr(tree, name)
            if name in ("left", "right"):
                values = np.where(values < 0, -1, values + shift)
            part[0][node] = values[0]
            part.append(values[1:])
        count += len(tree.left) - 1
    return Tree(**{name: np.concatenate(part) for name, part in parts.items()})


def pack(tree: Tree) -> bytes:
    """A tree in few bytes. The right child always follows the left one."""
    leaf = tree.left < 0
    file = io.BytesIO()
    np.savez(
        file, feature=tree.feature.astype(np.min_scalar_type(int(tree.feature.max()))), bin=tree.bin.astype(np.uint8),
        left=tree.left.astype(np.int32), value=tree.value[leaf],
    )
    return zlib.compress(file.getvalue(), 1)


def unpack(packed: bytes) -> Tree:
    with np.load(io.BytesIO(zlib.decompress(packed))) as found:
        left, value = found["left"].astype(np.int64), np.zeros(len(found["left"]))
        value[left < 0] = found["value"]
        return Tree(found["feature"], found["bin"], left, np.where(left < 0, -1, left + 1), value)


def mean_of_trees(trees: list[bytes], bins: np.ndarray) -> np.ndarray:
    total = np.zeros(len(bins))
    for packed in trees:
        total += unpack(packed).predict(bins)
    return total / len(trees)
