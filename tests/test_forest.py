"""Random forests: splits against the plain search, large leaves split before the rows are dealt out, saved models."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from smogcast.plans import forest
from smogcast.plans import models as M
from smogcast.plans.tree_growth import TreeSettings


def table(spark, n=900):
    random = np.random.default_rng(3)
    x = random.normal(size=(n, 9))
    y = 40 + 10 * x[:, 0] + 5 * x[:, 1] * x[:, 2] + random.normal(size=n)
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y, strict=True)], "x array<double>, label double")
    return rows.select(array_to_vector("x").alias("features"), "label").persist()


@pytest.mark.parametrize("limits", [TreeSettings(20), TreeSettings(4, min_rows=7), TreeSettings(9, min_split=30)])
def test_sorted_values_show_the_same_splits_as_histograms(limits):
    random = np.random.default_rng(5)
    bins = random.integers(0, 40, (700, 5)).astype(np.uint8)
    y = bins[:, 1] * 2.0 + random.normal(size=700) * 9
    times = random.integers(1, 4, 700).astype(np.uint8)
    wanted = forest.grow_tree(bins, y, times, 5, limits, [1])
    found = forest._grow_on_few_features(bins, y - y.mean(), times.astype(float), 5, limits, random)
    assert len(found.left) == len(wanted.left)
    same = {(a, b) for a, b in zip(found.leaves(bins), wanted.leaves(bins), strict=True)}
    assert len(same) == (wanted.left < 0).sum()


def test_a_deep_forest_takes_few_jobs_and_keeps_to_the_labels(spark):
    rows = table(spark)
    spec = M.ModelSpec("Forest", "forest", {"n_estimators": 30, "max_depth": 18, "max_features": "sqrt"})
    estimator, unhonoured = M.build_estimator(spec, M.label_stats(rows, "label"), "features", "label", "prediction")
    spark.sparkContext.setJobGroup("deep-forest", "deep forest")
    try:
        model = estimator.fit(rows)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not unhonoured
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("deep-forest")) <= 8
    seen = model.transform(rows).agg(F.corr("label", "prediction"), F.min("prediction"), F.max("prediction"), F.min("label"), F.max("label")).first()
    assert seen[0] > 0.9 and seen[3] <= seen[1] and seen[2] <= seen[4]


@pytest.mark.parametrize("few", [True, False])
def test_large_leaves_are_split_before_their_rows_meet(spark, few, scratch):
    rows = table(spark)
    fit = lambda limit: forest.Forest(numTrees=20, maxDepth=8, minRows=3, rootOfFeatures=few, rowsPerTask=limit, seed=1).fit(rows)
    whole, spread = fit(10_000), fit(150)
    spread.write().save(f"{scratch}/forest")
    loaded = forest.ForestModel.load(f"{scratch}/forest")
    both = rows
    for name, model in (("whole", whole), ("spread", spread), ("loaded", loaded)):
        both = model.copy().setPredictionCol(name).transform(both)
    found = both.toPandas()
    assert (found["loaded"] == found["spread"]).all()
    if few:
        assert np.corrcoef(found["spread"], found["label"])[0, 1] > 0.85
    else:
        # Splits of equal gain may fall to another feature.
        assert np.isclose(found["spread"], found["whole"], atol=1e-4).mean() > 0.95


def test_tables_of_one_row_and_equal_labels(spark):
    for n, label in ((1, 7.0), (50, 3.0)):
        rows = spark.range(n).select(array_to_vector(F.array(F.col("id").cast("double"), F.lit(float("nan")))).alias("features"), F.lit(label).alias("label"))
        model = forest.Forest(numTrees=5, rootOfFeatures=True).fit(rows)
        assert {r["prediction"] for r in model.transform(rows).collect()} == {label}
