import datetime as dt

import pytest
from pyspark.sql import functions as F

from smogcast.operators.features import supervised_features
from smogcast.schema import FEATURES, TARGET
from tests.helpers import daily_df

RAMP = [10.0 * i for i in range(1, 11)]  # daily AQI 10..100 on 2024-01-01..10


def test_ramp_training_rows(spark):
    daily = daily_df(spark, "A", dt.date(2024, 1, 1), RAMP)
    rows = {r["date"]: r for r in supervised_features(daily).collect()}
    assert sorted(rows) == [dt.date(2024, 1, 8), dt.date(2024, 1, 9)]
    r = rows[dt.date(2024, 1, 8)]
    assert (r["aqi"], r["aqi_lag_1"], r["aqi_lag_7"]) == (80, 70, 10)
    assert r["aqi_roll_mean_3"] == pytest.approx(60) and r["aqi_roll_std_3"] == pytest.approx(10)
    assert r["aqi_roll_mean_7"] == pytest.approx(40) and r["aqi_roll_std_7"] == pytest.approx(21.602469)
    assert (r["aqi_diff_1"], r["aqi_diff_7"]) == (10, 70)
    assert (r["day_of_week"], r["day_of_year"], r[TARGET]) == (0, 8, 90)
    assert rows[dt.date(2024, 1, 9)][TARGET] == 100


def test_missing_day_is_skipped_not_filled(spark):
    values = RAMP[:4] + RAMP[5:]
    daily = daily_df(spark, "A", dt.date(2024, 1, 1), RAMP).where(F.col("date") != dt.date(2024, 1, 5))
    rows = supervised_features(daily).orderBy("date").collect()
    assert len(rows) == len(values) - 8
    assert rows[0]["date"] == dt.date(2024, 1, 9) and rows[0]["aqi_lag_1"] == 80


def test_stations_never_mix_and_order_does_not_matter(spark):
    a = daily_df(spark, "A", dt.date(2024, 1, 1), RAMP)
    b = daily_df(spark, "B", dt.date(2024, 3, 1), [v * 2 for v in RAMP + RAMP])
    both = a.unionByName(b).repartition(7).orderBy(F.rand(3))
    alone = supervised_features(a).collect()
    mixed = supervised_features(both).where(F.col("station") == "A").collect()
    key = lambda r: r["date"]
    assert sorted(alone, key=key) == sorted(mixed, key=key)


def test_feature_plan_is_one_window_without_python(spark):
    daily = daily_df(spark, "A", dt.date(2024, 1, 1), RAMP)
    plan = supervised_features(daily).select(*FEATURES)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert plan.count("Window [") + plan.count("Window(") <= 2
