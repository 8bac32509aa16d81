"""Small builders of test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from smogcast.schema import DAILY_MEANS

READING_SCHEMA = (
    "station string, device_id bigint, pm2_5 double, pm10 double, ozone double, carbon_monoxide double, "
    "nitrogen_dioxide double, sulphur_dioxide double, timestamp string, temperature_2m double, "
    "relative_humidity_2m double, pressure_msl double, wind_speed_10m double, wind_direction_10m double, "
    "precipitation double, source_file string, received_at timestamp, qc_flags string"
)


def reading(station, ts, pm25, received=None, **weather):
    vals = dict(
        pm10=weather.get("pm10", 20.0), ozone=weather.get("ozone", 30.0), carbon_monoxide=300.0,
        nitrogen_dioxide=10.0, sulphur_dioxide=5.0, temperature_2m=weather.get("temperature_2m", 10.0),
        relative_humidity_2m=60.0, pressure_msl=1015.0, wind_speed_10m=3.0, wind_direction_10m=180.0,
        precipitation=0.0,
    )
    received = received or dt.datetime(2024, 1, 1)
    return (
        station, 1, pm25, vals["pm10"], vals["ozone"], vals["carbon_monoxide"], vals["nitrogen_dioxide"],
        vals["sulphur_dioxide"], ts, vals["temperature_2m"], vals["relative_humidity_2m"], vals["pressure_msl"],
        vals["wind_speed_10m"], vals["wind_direction_10m"], vals["precipitation"], "landing/x.csv", received, None,
    )


def readings_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, READING_SCHEMA)


def daily_df(spark: SparkSession, station: str, start: dt.date, aqi_values, covariate=1.0):
    rows = []
    for i, a in enumerate(aqi_values):
        d = start + dt.timedelta(days=i)
        means = {c: covariate for c in DAILY_MEANS}
        means["aqi_mean"] = a
        rows.append((station, d, *[means[c] for c in DAILY_MEANS]))
    schema = "station string, date date, " + ", ".join(f"{c} double" for c in DAILY_MEANS)
    return spark.createDataFrame(rows, schema)
