import numpy as np
import pytest
from pyspark.sql import functions as F

from smogcast.operators import quantiles, splits, stats


def test_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    out = [r[0] for r in stats.median_impute(df, ["x"]).collect()]
    assert out[-1] == 2.5


def test_robust_scale_values_and_zero_range(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    s = stats.fit_robust_scaling(df, ["x"])
    got = [r[0] for r in s.apply(df).collect()]
    assert got == pytest.approx([-0.5, -0.166667, 0.166667, 2.5], abs=1e-6)
    z = spark.createDataFrame([(v,) for v in [0.0, 0.0, 0.0, 0.0, 0.0, 7.0]], "x double")
    sz = stats.fit_robust_scaling(z, ["x"])
    assert [r[0] for r in sz.apply(z).collect()] == [0.0, 0.0, 0.0, 0.0, 0.0, 7.0]


def test_approximate_quantiles_stay_within_rank_error(spark):
    df = spark.range(20000).select((F.col("id") * 7 % 20000).cast("double").alias("x"))
    exact = stats.fit_robust_scaling(df, ["x"])
    approx = stats.fit_robust_scaling(df, ["x"], approximate=True)
    assert abs(approx.centre["x"] - exact.centre["x"]) <= 0.001 * 20000


def test_f_regression_scores(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0), (4.0, 4.0, 5.0)], "x double, y double, c double")
    rows = {r["feature"]: r for r in stats.f_regression_scores(df, ["x", "c"], label="y").collect()}
    assert rows["x"]["r2"] == pytest.approx(0.64)
    assert rows["x"]["f_score"] == pytest.approx(3.555556, abs=1e-6)
    assert rows["c"]["f_score"] == 0.0 and rows["x"]["position"] == 1


def test_select_k_best_breaks_ties_to_later_position(spark):
    scores = spark.createDataFrame(
        [("a", 1, 0.5, 10.0), ("b", 2, 0.5, 10.0 + 1e-12), ("c", 3, 0.1, 1.0)], "feature string, position int, r2 double, f_score double"
    )
    best = stats.select_k_best(scores, 1).collect()
    assert [r["feature"] for r in best] == ["b"]


def test_contiguous_fold_sizes(spark):
    df = spark.range(322).select(F.lit("A").alias("station"), F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("date"))
    sizes = sorted((r["fold"], r["count"]) for r in splits.contiguous_folds(df, 5).groupBy("fold").count().collect())
    assert [c for _, c in sizes] == [65, 65, 64, 64, 64]


def test_chronological_split_per_station(spark):
    df = spark.range(10).select(F.lit("A").alias("station"), F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("date"))
    rows = splits.chronological_split(df, 0.2).orderBy("date").collect()
    assert [r["split"] for r in rows] == ["train"] * 8 + ["test"] * 2


def test_exact_quantiles_equal_numpy_in_every_group(spark):
    random = np.random.default_rng(3)
    groups = {
        "one": [4.0], "two": [1.0, 8.0], "same": [2.0] * 50, "few": [1.0, 1.0, 2.0, 5.0, 9.0, 9.0],
        "many": random.normal(size=4001).round(3).tolist(), "skewed": [0.0] * 900 + random.random(301).tolist(),
    }
    rows = [(name, v) for name, values in groups.items() for v in [*values, None]] + [("none", None)]
    found = quantiles.exact_quantiles(spark.createDataFrame(rows, "name string, value double"), ["name"], [0.0, 0.25, 0.5, 0.75, 1.0])
    got = {r["name"]: r["quantiles"] for r in found.collect()}
    assert got.keys() == groups.keys()
    for name, values in groups.items():
        assert got[name] == pytest.approx(np.quantile(values, [0.0, 0.25, 0.5, 0.75, 1.0]), abs=1e-12)


def test_sensor_report_does_not_deal_out_readings_by_station(spark):
    from smogcast.operators.sensor_quality import sensor_quality_report
    from tests.helpers import reading, readings_df

    readings = readings_df(spark, [reading("A", f"2024-01-01 {h:02d}:00:00", float(h)) for h in range(24)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = sensor_quality_report(readings)
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert report.count() == 12
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin [station" in plan
