"""Linear models against NumPy solutions of the same objectives, on a generated series with signal."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogcast.operators import splits
from smogcast.operators.features import supervised_features
from smogcast.plans import fits, models as M, training as tr
from tests.helpers import daily_df


def signal_table(spark, n=240, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for s, station in enumerate(["A", "B", "C"]):
        x1 = rng.normal(size=n)
        x2 = rng.normal(size=n)
        y = 3 * x1 - 2 * x2 + 0.5 * rng.normal(size=n) + 10 + s
        for i in range(n):
            rows.append((station, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(x1[i]), float(x2[i]), float(x1[i] + x2[i]), float(y[i])))
    return spark.createDataFrame(rows, "station string, date date, x1 double, x2 double, x3 double, target_next_day double")


def numpy_ridge(X, y, alpha):
    xm, ym = X.mean(0), y.mean()
    w = np.linalg.solve((X - xm).T @ (X - xm) + alpha * np.eye(X.shape[1]), (X - xm).T @ (y - ym))
    return w, ym - xm @ w


def test_ridge_and_ols_match_numpy(spark):
    df = signal_table(spark)
    rows = tr.split_rows(df, 0.2)
    train = rows.where("split = 'train'")
    pre = tr.plain_preprocessing(["x1", "x2", "x3"])
    pdf = train.toPandas()
    X, y = pdf[["x1", "x2", "x3"]].to_numpy(), pdf["target_next_day"].to_numpy()
    for spec, alpha in ((M.ModelSpec("r", "ridge", {"alpha": 1.0}), 1.0), (M.ModelSpec("o", "ols"), None)):
        fitted = tr.fit_bundle(spec, pre, train)
        got = fitted.bundle.transform(rows).orderBy("station", "date").toPandas()
        Xa = got[["x1", "x2", "x3"]].to_numpy()
        if alpha is None:
            w = np.linalg.lstsq(np.c_[X, np.ones(len(X))], y, rcond=None)[0]
            want = np.c_[Xa, np.ones(len(Xa))] @ w
        else:
            w, b = numpy_ridge(X, y, alpha)
            want = Xa @ w + b
        assert np.abs(got["prediction"].to_numpy() - want).max() < 1e-5


def test_regression_metrics_hand_case(spark):
    df = spark.createDataFrame([("test", 1.0, 1.0), ("test", 2.0, 2.0), ("test", 3.0, 5.0)], "split string, label double, prediction double")
    r = tr.regression_metrics(df).first()
    assert r["rmse"] == pytest.approx(1.154701, abs=1e-6) and r["mae"] == pytest.approx(0.666667, abs=1e-6)
    assert r["r2"] == pytest.approx(-1.0)
    const = spark.createDataFrame([("t", 2.0, 1.0), ("t", 2.0, 3.0)], "split string, label double, prediction double")
    assert tr.regression_metrics(const).first()["r2"] is None


def test_weighted_vote(spark):
    stage = tr.weighted_vote_stage(["a", "b", "c"], [2, 1.5, 1])
    df = spark.createDataFrame([(10.0, 20.0, 30.0)], "a double, b double, c double")
    assert stage.transform(df).first()["prediction"] == pytest.approx(17.777778, abs=1e-6)


def test_top_three_weights():
    assert fits.top_three([(0, 0.1), (1, 0.5), (2, 0.5), (3, None)]) == ([1, 2, 0], [2.0, 1.5, 1.0])
    assert fits.top_three([(0, 0.1), (1, None), (2, 0.3)]) == ([2, 0], [1.0, 1.0])
    assert fits.top_three([(0, 0.1)]) == ([], [])


def test_grid_draws_are_distinct_and_on_grid():
    pts = fits.draw_points(M.DEPTHWISE_GRID, 20)
    assert len({tuple(sorted(p.items())) for p in pts}) == 20
    for p in pts:
        for k, v in p.items():
            assert v in M.DEPTHWISE_GRID[k]


def test_leafwise_depth_follows_leaf_limit():
    est, unhonoured = M.build_estimator(
        M.ModelSpec("l", "leafwise", {"max_depth": 10, "num_leaves": 50}), M.LabelStats(100, 1.0), "f", "y", "p"
    )
    assert (est.getOrDefault("maxDepth"), est.getOrDefault("numLeaves"), unhonoured) == (6, 50, {})


def test_boosting_beats_the_mean_on_training_rows(spark):
    df = signal_table(spark, n=120)
    rows = tr.split_rows(df, 0.2)
    train = rows.where("split = 'train'")
    spec = M.ModelSpec("g", "depthwise", {"n_estimators": 10, "max_depth": 3, "learning_rate": 0.3})
    fitted = tr.fit_bundle(spec, tr.plain_preprocessing(["x1", "x2", "x3"]), train)
    pred = fitted.bundle.transform(train).select("target_next_day", "prediction")
    m = pred.agg(F.sqrt(F.avg((F.col("prediction") - F.col("target_next_day")) ** 2)).alias("rmse"), F.stddev_pop("target_next_day").alias("sd")).first()
    assert m["rmse"] < m["sd"]


def test_random_search_ranks_settings_by_their_held_out_folds(spark):
    table = supervised_features(daily_df(spark, "A", dt.date(2024, 1, 1), [50.0 + n % 9 * 10 for n in range(120)]))
    pre = tr.plain_preprocessing(["aqi", "aqi_lag_1"])
    found, best = fits.random_search(spark, table, "depthwise", {"n_estimators": [1, 30], "max_depth": [3]}, pre, points=2, folds=2)
    rows = {r["params"]["n_estimators"]: r for r in found.collect()}
    assert best["n_estimators"] == 30 and rows[30.0]["is_best"] and not rows[1.0]["is_best"]
    folded = splits.contiguous_folds(table, 2).persist()
    r2 = []
    for fold in range(2):
        model = tr.fit_bundle(M.ModelSpec("m", "depthwise", best), pre, folded.where(folded.fold != fold))
        held = [(r["target_next_day"], r["prediction"]) for r in model.bundle.transform(folded.where(folded.fold == fold)).collect()]
        mean = sum(y for y, _ in held) / len(held)
        r2.append(1 - sum((y - p) ** 2 for y, p in held) / sum((y - mean) ** 2 for y, _ in held))
    assert rows[30.0]["mean_cv_r2"] == pytest.approx(sum(r2) / 2)


def test_training_tables_have_no_more_partitions_than_cores():
    from smogcast.plans.fits import training_partitions

    assert [training_partitions(n, 12) for n in (0, 250_000, 7_000_000)] == [1, 3, 12]
