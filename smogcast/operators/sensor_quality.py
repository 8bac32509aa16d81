"""Quality of every sensor: missing, negative and outlying values, and days without any."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.functions.aqi import nan_to_null
from smogcast.operators.quantiles import exact_quantiles
from smogcast.schema import KEY, MEASUREMENTS
from smogcast.sources.readings import VALID_READINGS_SQL, parse_reading_time

# Temperatures may be below zero; no other measurement may.
SIGNED = "temperature_2m"
OUTLIER_RANGES = 3
# Values this close to the limit count as on it.
LIMIT_SLACK = 1e-9

DEVICE = [KEY, "device_id"]


def sensor_quality_report(readings: DataFrame) -> DataFrame:
    """One row per device of a station and measurement, with the counts of what is wrong.

    ``readings`` counts all rows of the device and ``bad_timestamps`` those without a valid time. The
    other counts look at valid readings, with NaN as null: ``missing`` values, ``silent_days`` (readings
    but no value), ``negative`` values, and ``outliers``, more than three interquartile ranges outside
    the quartiles of the station's devices together. When the quartiles are equal, nothing is an outlier.
    """
    time = parse_reading_time("timestamp")
    devices = readings.groupBy(*DEVICE).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(time.isNull()).alias("bad_timestamps")
    )
    values = F.array(*[
        F.struct(F.lit(m).alias("measurement"), nan_to_null(F.col(m).cast("double")).alias("value"))
        for m in MEASUREMENTS
    ])
    valid = readings.where(time.isNotNull()).select(*DEVICE, F.to_date(time).alias("date"), values.alias("values"))
    low, high = F.col("quantiles")[0], F.col("quantiles")[1]
    reach = OUTLIER_RANGES * (high - low) + LIMIT_SLACK
    # One row for each station, with its at most twelve measurements.
    limits = (
        exact_quantiles(valid.select(KEY, F.inline("values")), [KEY, "measurement"], [0.25, 0.75])
        .where(low < high)
        .groupBy(KEY)
        .agg(F.map_from_entries(F.collect_list(F.struct(
            "measurement", F.struct((low - reach).alias("low"), (high + reach).alias("high"))
        ))).alias("limits"))
    )
    value, limit = F.col("value"), F.try_element_at("limits", F.col("measurement"))
    days = (
        # Readings stay where they are: dealt out by station, a busy one would fill a single task.
        valid.join(F.broadcast(limits), KEY, "left")
        .select(*DEVICE, "date", "limits", F.inline("values"))
        .groupBy(*DEVICE, "measurement", "date")
        .agg(
            F.count_if(value.isNull()).alias("missing"),
            F.count("value").alias("present"),
            F.count_if((value < 0) & (F.col("measurement") != SIGNED)).alias("negative"),
            F.count_if((value < limit["low"]) | (value > limit["high"])).alias("outliers"),
        )
    )
    counts = days.groupBy(*DEVICE, "measurement").agg(
        F.sum("missing").alias("missing"),
        F.count_if(F.col("present") == 0).alias("silent_days"),
        F.sum("negative").alias("negative"),
        F.sum("outliers").alias("outliers"),
    )
    found = ["missing", "silent_days", "negative", "outliers"]
    measured = devices.withColumn("measurement", F.explode(F.array(*[F.lit(m) for m in MEASUREMENTS])))
    return measured.join(counts, [*DEVICE, "measurement"], "left").select(
        *DEVICE, "measurement", "readings", "bad_timestamps", *[F.coalesce(c, F.lit(0)).alias(c) for c in found]
    )


_NAMES = ", ".join(f"'{m}'" for m in MEASUREMENTS)
_VALUES = ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE CAST({m} AS DOUBLE) END" for m in MEASUREMENTS)

# DuckDB statement for the quality of every device and measurement.
SENSOR_QUALITY_SQL = f"""
WITH valid AS ({VALID_READINGS_SQL}),
entries AS (
  SELECT station, device_id, CAST("timestamp" AS DATE) AS date, unnest([{_NAMES}]) AS measurement,
         unnest([{_VALUES}]) AS value
  FROM valid),
quartiles AS (
  SELECT station, measurement, quantile_cont(value, 0.25) AS low, quantile_cont(value, 0.75) AS high
  FROM entries GROUP BY ALL),
days AS (
  SELECT station, device_id, measurement, date, count(*) - count(value) AS missing, count(value) AS present,
         count(*) FILTER (value < 0 AND measurement <> '{SIGNED}') AS negative,
         count(*) FILTER (low < high AND (value < low - 3 * (high - low) - 1e-9
                                          OR value > high + 3 * (high - low) + 1e-9)) AS outliers
  FROM entries JOIN quartiles USING (station, measurement) GROUP BY ALL),
counts AS (
  SELECT station, device_id, measurement, sum(missing) AS missing, count(*) FILTER (present = 0) AS silent_days,
         sum(negative) AS negative, sum(outliers) AS outliers
  FROM days GROUP BY ALL),
devices AS (
  SELECT r.station, r.device_id, r.n AS readings, r.n - coalesce(v.n, 0) AS bad_timestamps
  FROM (SELECT station, device_id, count(*) AS n FROM readings GROUP BY ALL) r
  LEFT JOIN (SELECT station, device_id, count(*) AS n FROM valid GROUP BY ALL) v USING (station, device_id))
SELECT d.station, d.device_id, m.measurement, readings, bad_timestamps,
       CAST(coalesce(missing, 0) AS BIGINT) AS missing, CAST(coalesce(silent_days, 0) AS BIGINT) AS silent_days,
       CAST(coalesce(negative, 0) AS BIGINT) AS negative, CAST(coalesce(outliers, 0) AS BIGINT) AS outliers
FROM devices d CROSS JOIN (SELECT unnest([{_NAMES}]) AS measurement) m
LEFT JOIN counts c ON c.station = d.station AND c.device_id = d.device_id AND c.measurement = m.measurement
"""
