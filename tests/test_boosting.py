"""Boosted trees against a plain version that tries every split of every leaf, on tables made for the tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from smogcast.plans import boosting
from smogcast.plans.boosting import BoostedTrees, choose_cuts, predict_rows
from smogcast.plans.tree_growth import TreeSettings, grow, histograms


def made_up_rows(n=400, seed=4):
    draw = np.random.default_rng(seed)
    # Few different values, so that every value has its own bin and splits can be compared exactly.
    x = draw.integers(0, 12, (n, 4)).astype(float)
    y = 2.0 * x[:, 0] + np.where(x[:, 1] > 5, x[:, 2], 0.0) + draw.normal(size=n)
    return x, y


def plain_tree(x, gradient, rows, depth, s):
    """A nested (feature, threshold, left, right) or a leaf's value, by the textbook formula with its penalties."""

    def soft(g):
        return np.sign(g) * max(abs(g) - s.l1, 0.0)

    def score(part):
        return soft(gradient[part].sum()) ** 2 / (len(part) + s.l2)

    best = (0.0, None)
    for f in range(x.shape[1]) if depth < s.max_depth else ():
        for value in np.unique(x[rows, f])[:-1]:
            left, right = rows[x[rows, f] <= value], rows[x[rows, f] > value]
            if min(len(left), len(right)) >= s.min_rows:
                gain = 0.5 * (score(left) + score(right) - score(rows)) - s.min_gain
                if gain > best[0] + 1e-9:
                    best = (gain, (f, value, left, right))
    if best[1] is None:
        return -soft(gradient[rows].sum()) / (len(rows) + s.l2)
    f, value, left, right = best[1]
    return f, value, plain_tree(x, gradient, left, depth + 1, s), plain_tree(x, gradient, right, depth + 1, s)


def walk(tree, row):
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def leaf_depths(tree, node=0, depth=0):
    if tree.left[node] < 0:
        return [depth]
    return leaf_depths(tree, tree.left[node], depth + 1) + leaf_depths(tree, tree.right[node], depth + 1)


@pytest.mark.parametrize(
    "settings",
    [TreeSettings(4), TreeSettings(3, min_rows=15), TreeSettings(5, min_gain=6.0), TreeSettings(4, l1=3.0, l2=2.5)],
)
def test_trees_equal_a_plain_version(settings):
    x, y = made_up_rows()
    gradient = y.mean() - y
    tree = grow(x.astype(np.uint8), gradient, np.arange(len(x)), np.arange(4), 12, settings, lambda sums: sums)
    plain = plain_tree(x, gradient, np.arange(len(x)), 0, settings)
    assert tree.predict(x.astype(np.uint8)) == pytest.approx(np.array([walk(plain, row) for row in x]))


def test_penalties_and_shares_count():
    x, y = made_up_rows()
    bins, rows, columns = x.astype(np.uint8), np.arange(len(x)), np.arange(4)

    def leaves(**limits):
        return len(leaf_depths(grow(bins, -y, rows, columns, 12, TreeSettings(5, **limits), lambda sums: sums)))

    assert leaves(min_gain=50.0) < leaves() and leaves(min_rows=40) < leaves()
    only_two = grow(bins, -y, rows, np.array([1, 3]), 12, TreeSettings(4), lambda sums: sums)
    assert set(only_two.feature[only_two.left >= 0]) <= {1, 3}


def test_limited_leaves_grow_the_best_leaf_first():
    x, y = made_up_rows()
    bins, rows, columns = x.astype(np.uint8), np.arange(len(x)), np.arange(4)
    # One corner of the table has nearly all of the variance, so that the tree must be uneven.
    y = np.where(x[:, 0] == 11, 100 * x[:, 1] + 10 * x[:, 2], 0.01 * y)
    gradient = y.mean() - y
    tree = grow(bins, gradient, rows, columns, 12, TreeSettings(6, leaves=7), lambda sums: sums)
    depths = leaf_depths(tree)
    assert len(depths) == 7 and max(depths) - min(depths) >= 2
    full = grow(bins, gradient, rows, columns, 12, TreeSettings(6), lambda sums: sums)
    error = [np.mean((y - y.mean() - t.predict(bins)) ** 2) for t in (tree, full)]
    assert error[1] <= error[0] < 0.2 * y.var()


@pytest.mark.parametrize("leaves", [1, 2, 5, 9, 40])
def test_limited_leaves_split_in_the_order_of_gain(leaves):
    """Growing with a limit keeps the same splits as choosing them from the full tree."""
    x, y = made_up_rows(seed=9)
    bins, gradient, rows = x.astype(np.uint8), y.mean() - y, np.arange(len(x))

    def score(part):
        return gradient[part].sum() ** 2 / len(part)

    plain, kept = plain_tree(x, gradient, rows, 0, TreeSettings(6)), {}

    def gain(node, part):
        left = x[part, node[0]] <= node[1]
        return score(part[left]) + score(part[~left]) - score(part)

    waiting = [(plain, rows)]
    while len(kept) < leaves - 1:
        splits = [(gain(n, p), i) for i, (n, p) in enumerate(waiting) if isinstance(n, tuple)]
        if not splits:
            break
        node, part = waiting.pop(max(splits)[1])
        kept[id(node)] = node
        left = x[part, node[0]] <= node[1]
        waiting += [(node[2], part[left]), (node[3], part[~left])]
    expected = np.zeros(len(x))
    for _, part in waiting:
        expected[part] = -gradient[part].mean()
    tree = grow(bins, gradient, rows, np.arange(4), 12, TreeSettings(6, leaves=leaves), lambda sums: sums)
    assert tree.predict(bins) == pytest.approx(expected)


def test_parts_of_the_rows_add_up():
    """Histograms of two halves, added up, give the tree of all rows."""
    x, y = made_up_rows()
    bins, gradient, rows = x.astype(np.uint8), y.mean() - y, np.arange(len(x))
    seen, half = [], []
    whole = grow(bins, gradient, rows, np.arange(4), 12, TreeSettings(4), lambda sums: seen.append(sums) or sums)
    grow(bins, gradient, rows[::2], np.arange(4), 12, TreeSettings(4), lambda sums: half.append(sums) or seen[len(half) - 1])
    other = iter(half)
    again = grow(bins, gradient, rows[1::2], np.arange(4), 12, TreeSettings(4), lambda sums: sums + next(other))
    assert (again.feature == whole.feature).all() and again.value == pytest.approx(whole.value)


def test_histograms_of_many_rows_add_each_row_once():
    draw = np.random.default_rng(3)
    bins, gradient = draw.integers(0, 64, (30_000, 5)).astype(np.uint8), 200 * draw.normal(size=30_000)
    place, columns = draw.integers(0, 4, 30_000), np.array([0, 3, 4])
    parts = [np.flatnonzero(place == p) for p in (2, 0, 1)] + [np.arange(0)]
    additions, count = [], np.bincount
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(np, "bincount", lambda p, *rest: additions.append(len(p)) or count(p, *rest))
        sums = histograms(bins, gradient, parts, columns, 64)
    assert sum(additions) == len(columns) * sum(map(len, parts))
    for part, own in zip(parts, sums, strict=True):
        for k, column in enumerate(columns):
            assert np.array_equal(own[1, k], np.bincount(bins[part, column], minlength=64))
            assert own[0, k] == pytest.approx(np.bincount(bins[part, column], gradient[part], 64), abs=2e-3)


def test_cuts_hold_equally_many_rows():
    values = np.arange(1000.0)
    summary = np.stack([np.zeros(1000), values, np.ones(1000)], axis=1)
    (cuts,) = choose_cuts([summary[::2], summary[1::2]], 1, 10)
    assert np.bincount(np.searchsorted(cuts, values)).tolist() == pytest.approx([100] * 10, abs=1)
    assert choose_cuts([summary[:0]], 1)[0].size == 0


def test_fitted_model_is_saved_and_predicts_odd_rows(spark, scratch):
    x, y = made_up_rows()
    rows = [(Vectors.dense(a), float(b)) for a, b in zip(x, y, strict=True)]
    df = spark.createDataFrame(rows, ["f", "label"])
    estimator = BoostedTrees(featuresCol="f", numTrees=40, maxDepth=3, stepSize=0.3, subsample=0.8, colsample=0.75)
    model = estimator.fit(df)
    one_part, parts = model.arrays, estimator.fit(df.repartition(5)).arrays
    assert one_part["value"] == pytest.approx(parts["value"])  # neither the order nor the place of rows counts
    PipelineModel(stages=[model]).write().save(scratch + "/model")
    loaded = PipelineModel.load(scratch + "/model")
    odd = spark.createDataFrame([(r, 0.0) for r, _ in rows] + [(Vectors.dense([float("nan")] * 4), 0.0)], ["f", "label"])
    found = [r.prediction for r in loaded.transform(odd).collect()]
    assert found[:-1] == pytest.approx(predict_rows(one_part, x)) and np.isfinite(found[-1])
    assert np.mean((np.array(found[:-1]) - y) ** 2) < 0.2 * y.var()
    assert loaded.transform(odd.limit(0)).count() == 0


def test_tasks_train_together(spark):
    x, y = made_up_rows()
    df = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y, strict=True)], ["f", "label"])
    alone, together = (
        BoostedTrees(featuresCol="f", numTrees=2, maxDepth=2, rowsPerTask=n).fit(df).arrays for n in (1000, 200)
    )
    assert (alone["feature"] == together["feature"]).all() and alone["value"] == pytest.approx(together["value"])


def test_more_tasks_than_cores_and_many_trees_train_together(spark):
    """Rows that stay spread over the cluster give the trees of one task, however many parts they come in."""
    x, y = made_up_rows()
    df = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y, strict=True)], ["f", "label"])
    alone, together = (
        BoostedTrees(featuresCol="f", numTrees=18, maxDepth=3, numLeaves=5, subsample=0.8, colsample=0.75, rowsPerTask=n)
        .fit(df.repartition(30)).arrays for n in (1000, 20)
    )
    assert (alone["feature"] == together["feature"]).all() and alone["value"] == pytest.approx(together["value"])


def test_a_task_holds_a_bounded_block_of_a_spread_table(spark, monkeypatch):
    x, y = made_up_rows(1000)
    batches = pa.table({"x": x.tolist(), "y": y}).to_batches(max_chunksize=40)
    blocks = list(boosting.blocks_of(iter(batches), 100))
    assert [len(block[1]) for block in blocks] == [120] * 8 + [40]
    assert np.array_equal(np.concatenate([block[0] for block in blocks]), x)
    # Summaries of blocks describe all rows, as one summary of the table does.
    merged = boosting.merge_summaries([boosting._summary(block[0]) for block in blocks], 4)
    assert np.array_equal(merged, boosting._summary(x))

    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 50)
    monkeypatch.setattr(boosting, "ROWS_REMEMBERED", 100)
    df = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y, strict=True)], ["f", "label"]).repartition(2)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        one, spread = (BoostedTrees(featuresCol="f", numTrees=3, maxDepth=3, rowsPerTask=n).fit(df).arrays for n in (1000, 200))
    finally:
        df.sparkSession.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert np.array_equal(one["feature"], spread["feature"]) and np.allclose(one["value"], spread["value"])
