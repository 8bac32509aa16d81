"""Hourly readings: loading, schema checks and timestamp cleaning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.schema import MEASUREMENTS

# Reading hours must be written exactly like 2024-05-03 13:00:00.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

REQUIRED_COLUMNS = ("timestamp", "pm2_5")

CLEAN_COLUMNS = (
    ["station", "device_id"]
    + MEASUREMENTS
    + ["timestamp", "source_file", "received_at", "qc_flags"]
)


class MissingColumnsError(ValueError):
    """A table lacks a column the operation cannot run without."""


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")


def load_readings(spark: SparkSession, path: str) -> DataFrame:
    """The raw readings table (Parquet) as it arrived."""
    return spark.read.parquet(path)


def parse_reading_time(text) -> F.Column:
    """Timestamp (no zone) of text written exactly as ``yyyy-MM-dd HH:mm:ss``, else null.

    The pattern check rejects ISO ``T`` forms and day-first dates that a plain
    cast would accept; the cast then rejects impossible times such as month 13
    or 30 February.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def clean_timestamps(readings: DataFrame) -> DataFrame:
    """Keep readings whose timestamp text parses; the time becomes a zone-less timestamp.

    Repeated rows and resends are kept as often as they occur, and NaN
    measurements are left as they are.
    """
    require_columns(readings, REQUIRED_COLUMNS)
    parsed = readings.withColumn("timestamp", parse_reading_time("timestamp"))
    cols = [c for c in CLEAN_COLUMNS if c in parsed.columns]
    return parsed.where(F.col("timestamp").isNotNull()).select(*cols)


# DuckDB statement for the readings that clean_timestamps keeps.
VALID_READINGS_SQL = """
SELECT * REPLACE (CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS "timestamp")
FROM readings
WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

CLEAN_TIMESTAMPS_SQL = (
    "SELECT "
    + ", ".join(f'"{c}"' for c in CLEAN_COLUMNS)
    + " FROM ("
    + VALID_READINGS_SQL
    + ") v"
)
