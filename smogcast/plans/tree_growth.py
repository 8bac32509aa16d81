"""Growing regression trees for squared loss from histograms of binned features.

For every open leaf, a histogram holds the sum of gradients and the number of rows for each bin of each feature. The
best split of a leaf is read from its histogram alone, so tasks that hold different rows only have to add up their
histograms, wherever the rows are. Of two new leaves only the smaller one is
counted; the other's histogram is what remains of their parent's. Trees grow level by level, and each level is counted
at once. With a limit on leaves, a level splits only those leaves that would be among the best so far. Deeper levels can
only displace splits from that choice, never bring one back, so the result is the tree that splits its best leaf first.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np

ROWS_POWER = 13
ROWS_AT_ONCE = 1 << ROWS_POWER  # their places fit into a core's cache
LEAVES_AT_ONCE = 16  # their histograms fit into a core's cache


@dataclass(frozen=True)
class TreeSettings:
    """Limits and penalties of one tree. With `leaves` it grows its best leaf first and has no more than that number.

    A leaf splits only if it has `min_split` rows, and so that both sides have `min_rows`.
    """

    max_depth: int = 6
    leaves: int | None = None
    min_rows: float = 1.0
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    min_split: float = 2.0


@dataclass
class Tree:
    """Nodes in order of creation. Rows with a bin up to `bin` go left; a leaf has no children (-1)."""

    feature: np.ndarray
    bin: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.value[self.leaves(bins)]

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The leaf that holds each row."""
        found = np.zeros(len(bins), dtype=np.int64)
        if self.left[0] < 0:
            return found
        values, width = np.ravel(bins), bins.shape[1]
        # A leaf is its own child, so that all rows may go on until none moves.
        own, leaf = np.arange(len(self.left)), self.left < 0
        below = np.stack([np.where(leaf, own, self.left), np.where(leaf, own, self.right)], axis=1).ravel()
        feature = self.feature.astype(np.int64)
        for start in range(0, len(bins), ROWS_AT_ONCE):
            node = found[start : start + ROWS_AT_ONCE]
            row_starts = np.arange(start, start + len(node)) * width
            while True:
                goes_right = values.take(feature.take(node) + row_starts) > self.bin.take(node)
                after = below.take(2 * node + goes_right)
                if np.array_equal(after, node):
                    break
                node[:] = after
        return found


class Rows(Protocol):
    """Training rows, which know in which leaf of the growing tree they are. All start in leaf 0."""

    def split(self, node: int, feature: int, bin: int, left: int, right: int) -> None:
        """Move the rows of a leaf with a bin up to `bin` to `left`, the others to `right`."""

    def count(self, nodes: list[int]) -> np.ndarray:
        """The histograms of some leaves, of shape (leaves, 2, features, bins)."""


class RowsAtHand:
    """Rows in this process. ``total`` may add what others have counted."""

    def __init__(
        self, bins: np.ndarray, gradient: np.ndarray, rows: np.ndarray, columns: np.ndarray, n_bins: int,
        total: Callable[[np.ndarray], np.ndarray],
    ):
        self._bins, self._gradient, self._columns, self._n_bins, self._total = bins, gradient, columns, n_bins, total
        self._parts = {0: rows}

    def split(self, node: int, feature: int, bin: int, left: int, right: int) -> None:
        rows = self._parts.pop(node)
        goes_left = self._bins[rows, self._columns[feature]] <= bin
        self._parts[left], self._parts[right] = rows[goes_left], rows[~goes_left]

    def count(self, nodes: list[int]) -> np.ndarray:
        parts = [self._parts[n] for n in nodes]
        return self._total(histograms(self._bins, self._gradient, parts, self._columns, self._n_bins))


@dataclass
class Leaf:
    node: int
    depth: int
    total: tuple[float, float]  # its gradients and its number of rows
    sums: np.ndarray | None = None
    gain: float = 0.0
    feature: int = 0
    bin: int = 0
    left: tuple[float, float] = (0.0, 0.0)

    @property
    def right(self) -> tuple[float, float]:
        return self.total[0] - self.left[0], self.total[1] - self.left[1]

    @property
    def left_is_smaller(self) -> bool:
        return self.left[1] <= self.right[1]

    def may_split(self, settings: TreeSettings) -> bool:
        return self.depth < settings.max_depth and self.total[1] >= max(2 * settings.min_rows, settings.min_split)


def shrink(gradient: np.ndarray, l1: float) -> np.ndarray:
    return np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0.0) if l1 else gradient


def grow(
    bins: np.ndarray, gradient: np.ndarray, rows: np.ndarray, columns: np.ndarray, n_bins: int, settings: TreeSettings,
    total: Callable[[np.ndarray], np.ndarray],
) -> Tree:
    """Grow one tree on `rows` of `bins`, splitting on `columns` only."""
    return grow_on(RowsAtHand(bins, gradient, rows, columns, n_bins, total), columns, settings)


def grow_on(held: Rows, columns: np.ndarray, settings: TreeSettings) -> Tree:
    """Grow one tree on rows that may be anywhere. Their features are the `columns` of the tree, in this order."""
    nodes: dict[str, list] = {"feature": [], "bin": [], "left": [], "right": [], "value": []}

    def add(depth: int, sums: tuple[float, float]) -> Leaf:
        value = -shrink(sums[0], settings.l1) / (sums[1] + settings.l2) if sums[1] + settings.l2 > 0 else 0.0
        for name, start in (("feature", 0), ("bin", 0), ("left", -1), ("right", -1), ("value", float(value))):
            nodes[name].append(start)
        return Leaf(len(nodes["value"]) - 1, depth, sums)

    whole = held.count([0])[0]
    root = add(0, tuple(whole[:, 0].sum(axis=1).tolist()))
    root.sums = whole
    open_leaves = [root] if root.may_split(settings) else []
    gains: dict[int, float] = {}
    while open_leaves:
        for start in range(0, len(open_leaves), LEAVES_AT_ONCE):
            find_splits(open_leaves[start : start + LEAVES_AT_ONCE], settings)
        gains.update({leaf.node: leaf.gain for leaf in open_leaves if leaf.gain > 0})
        chosen = gains if settings.leaves is None else set(best_splits(nodes["left"], nodes["right"], gains, settings.leaves))
        families = []
        for leaf in open_leaves:
            if leaf.node in chosen:
                pair = add(leaf.depth + 1, leaf.left), add(leaf.depth + 1, leaf.right)
                held.split(leaf.node, leaf.feature, leaf.bin, pair[0].node, pair[1].node)
                nodes["feature"][leaf.node], nodes["bin"][leaf.node] = int(columns[leaf.feature]), leaf.bin
                nodes["left"][leaf.node], nodes["right"][leaf.node] = pair[0].node, pair[1].node
                if pair[0].may_split(settings) or pair[1].may_split(settings):
                    families.append((leaf, *(pair if leaf.left_is_smaller else pair[::-1])))
        open_leaves = []
        if families:
            for (leaf, smaller, larger), sums in zip(families, held.count([f[1].node for f in families]), strict=True):
                smaller.sums, larger.sums = sums, leaf.sums - sums
                open_leaves += [side for side in (smaller, larger) if side.may_split(settings)]
    tree = Tree(**{name: np.array(values) for name, values in nodes.items()})
    return tree if settings.leaves is None else best_first(tree, gains, settings.leaves)


def best_splits(left: Sequence[int], right: Sequence[int], gains: dict[int, float], leaves: int) -> list[int]:
    """The nodes that split if the leaf of highest gain always splits next, until there are `leaves` leaves."""
    waiting, splits = [(-gains[0], 0)] if 0 in gains else [], []
    while waiting and len(splits) < leaves - 1:
        node = heapq.heappop(waiting)[1]
        splits.append(node)
        for child in (int(left[node]), int(right[node])):
            if child in gains:
                heapq.heappush(waiting, (-gains[child], child))
    return splits


def best_first(tree: Tree, gains: dict[int, float], leaves: int) -> Tree:
    """The tree without the splits that later ones displaced."""
    splits = best_splits(tree.left, tree.right, gains, leaves)
    kept = [0, *(int(side[node]) for node in splits for side in (tree.left, tree.right))]
    split = np.zeros(len(tree.value), dtype=bool)
    split[splits] = True
    place = np.full(len(tree.value) + 1, -1)
    place[kept] = np.arange(len(kept))
    left, right = (np.where(split[kept], side[kept], -1) for side in (tree.left, tree.right))
    return Tree(tree.feature[kept], tree.bin[kept], place[left], place[right], tree.value[kept])


def histograms(
    bins: np.ndarray, gradient: np.ndarray, parts: list[np.ndarray], columns: np.ndarray, n_bins: int
) -> np.ndarray:
    """Sums of gradients and numbers of rows: one histogram for each part, of shape (parts, 2, columns, bins).

    Of many rows, each is added to its gradient as one number: the row counts as a `unit` that no sum of gradients
    reaches, and gradients are rounded to 25 binary digits of the largest. So one pass over the rows gives both.
    """
    sums = np.zeros((len(parts), 2, len(columns), n_bins))
    rows = np.concatenate(parts)
    part = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    joined = len(rows) > ROWS_AT_ONCE
    if joined:
        power = int(np.frexp(np.abs(gradient).max())[1])
        unit, rounding = np.ldexp(1.0, power + ROWS_POWER + 1), np.ldexp(1.5, power + 27)
        gradient = (gradient + rounding) - rounding + unit
    for start in range(0, len(rows), ROWS_AT_ONCE):
        some, own = rows[start : start + ROWS_AT_ONCE], part[start : start + ROWS_AT_ONCE]
        # The parts follow each other, so these rows touch only the histograms from the first row's to the last one's.
        first, end = own[0], own[-1] + 1
        cells = (end - first) * n_bins
        place = bins.take(some, axis=0).T[columns]
        if end - first > 1:
            place = place + ((own - first) * n_bins).astype(np.uint16 if cells <= 1 << 16 else np.int64)

        def added(weight: np.ndarray | None, place=place, cells=cells) -> np.ndarray:
            return np.stack([np.bincount(p, weight, cells) for p in place]).reshape(len(columns), -1, n_bins).swapaxes(0, 1)

        found = added(gradient.take(some))
        counted = np.rint(found / unit) if joined else added(None)
        sums[first:end, 0] += found - counted * unit if joined else found
        sums[first:end, 1] += counted
    return sums


def _squares(gradient: np.ndarray, l1: float) -> np.ndarray:
    """The squares of the shrunken sums."""
    if l1:
        gradient = np.abs(gradient)
        gradient -= l1
        np.maximum(gradient, 0.0, out=gradient)
    return gradient * gradient


def find_splits(leaves: list[Leaf], settings: TreeSettings) -> None:
    """Set the best split of every leaf; of equal gains the first feature and the lowest bin win."""
    upto = np.cumsum(np.stack([leaf.sums for leaf in leaves]), axis=3)
    left_gradient, left_rows = upto[:, 0], upto[:, 1]
    gradient, rows = np.array([leaf.total for leaf in leaves]).T
    right_rows = rows[:, None, None] - left_rows
    fewest = max(settings.min_rows, 1)
    # Sides without rows may divide by zero, but are not allowed.
    with np.errstate(divide="ignore", invalid="ignore"):
        score = _squares(left_gradient, settings.l1)
        score /= left_rows + settings.l2
        right = _squares(gradient[:, None, None] - left_gradient, settings.l1)
        right /= right_rows + settings.l2
    score += right
    np.putmask(score, (left_rows < fewest) | (right_rows < fewest), -np.inf)
    flat = score.reshape(len(leaves), -1)
    best = flat.argmax(axis=1)
    before = _squares(gradient, settings.l1) / (rows + settings.l2)
    gain = 0.5 * (flat[np.arange(len(leaves)), best] - before) - settings.min_gain
    # Differences in the last digits of the sums are no gain.
    for n in np.flatnonzero(gain > 1e-10 * np.maximum(before, 1.0)).tolist():
        leaf = leaves[n]
        leaf.gain = float(gain[n])
        leaf.feature, leaf.bin = divmod(int(best[n]), score.shape[2])
        leaf.left = tuple(upto[n, :, leaf.feature, leaf.bin].tolist())
