import math

import pytest
from pyspark.sql import functions as F

from smogcast.functions.aqi import pm25_to_aqi, truncate_pm25

CASES = [
    (0.0, 0.0), (6.0, 25.0), (12.0, 50.0), (12.1, 51.0), (35.4, 100.0), (35.5, 101.0), (55.4, 150.0),
    (55.5, 151.0), (115.3, 181.876712), (150.4, 200.0), (150.5, 201.0), (500.4, 500.0),
    (12.05, 500.0), (35.45, 500.0), (-1.0, 500.0), (600.0, 500.0), (None, None), (float("nan"), None),
]


def test_band_edges_gaps_and_missing(spark):
    df = spark.createDataFrame([(x,) for x, _ in CASES], "x double")
    got = [r[0] for r in df.select(pm25_to_aqi(F.col("x"))).collect()]
    for (x, want), g in zip(CASES, got):
        if want is None:
            assert g is None, x
        else:
            assert g == pytest.approx(want, abs=1e-6), x


def test_truncation_cuts_decimal_text_and_nulls_negatives(spark):
    cases = [(12.1, 12.1), (12.05, 12.0), (35.46, 35.4), (12.3, 12.3), (-0.2, None), (float("nan"), None), (999.9, 999.9)]
    df = spark.createDataFrame([(x,) for x, _ in cases], "x double")
    got = [r[0] for r in df.select(truncate_pm25(F.col("x"))).collect()]
    for (x, want), g in zip(cases, got):
        assert (g is None and want is None) or g == pytest.approx(want), x
    aqi = [r[0] for r in df.select(pm25_to_aqi(truncate_pm25(F.col("x")))).collect()]
    assert aqi[1] == pytest.approx(50.0)
    assert aqi[6] == 500.0


def test_daily_aqi_is_mean_of_hourly_aqi(spark):
    from tests.helpers import readings_df, reading
    from smogcast.operators.daily import daily_history

    df = readings_df(spark, [reading("A", "2024-01-01 00:00:00", 6.0), reading("A", "2024-01-01 01:00:00", 35.4)])
    row = daily_history(df).first()
    assert row["aqi_mean"] == pytest.approx(62.5)
    assert math.isclose(row["pm2_5_mean"], 20.7)
