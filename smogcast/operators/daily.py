"""Per-reading AQI and per-station daily means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.functions.aqi import PM25_BANDS, OUT_OF_BAND_AQI, nan_to_null, pm25_to_aqi, truncate_pm25
from smogcast.schema import DAILY_COLUMNS, DAILY_SOURCES, KEY
from smogcast.sources.readings import VALID_READINGS_SQL, clean_timestamps

AQI_COLUMNS = ["station", "device_id", "timestamp", "received_at", "pm2_5", "aqi"]


def enrich_with_aqi(clean: DataFrame, truncate: bool = False) -> DataFrame:
    """Attach ``aqi`` computed from ``pm2_5``.

    With ``truncate`` the concentration is first cut to one decimal and
    negatives are nulled, so that no value falls between two bands; the cut
    value replaces ``pm2_5``.
    """
    if truncate:
        clean = clean.withColumn("pm2_5", truncate_pm25(F.col("pm2_5")))
    return clean.withColumn("aqi", pm25_to_aqi(F.col("pm2_5")))


def reading_aqi(readings: DataFrame, truncate: bool = False) -> DataFrame:
    """Valid readings with their AQI, in the reporting layout."""
    enriched = enrich_with_aqi(clean_timestamps(readings), truncate=truncate)
    return enriched.select(*AQI_COLUMNS)


def daily_partial_aggregates(enriched: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Sums and non-null counts per station-day, the mergeable form of daily means.

    Keeping sums and counts instead of means lets late readings be added to a
    stored day exactly, by adding their own sums and counts.
    """
    values = {"aqi": nan_to_null(F.col("aqi"))}
    for c in DAILY_SOURCES:
        values[c] = nan_to_null(F.col(c).cast("double")) if c in enriched.columns else F.lit(None).cast("double")
    aggs = []
    for name, v in values.items():
        aggs.append(F.sum(v).alias(f"{name}_sum"))
        aggs.append(F.count(v).alias(f"{name}_n"))
    return enriched.groupBy(*keys, F.to_date("timestamp").alias("date")).agg(*aggs)


def means_from_partials(partials: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Daily means from sums and counts; a column with no values gives null."""
    out = [*keys, "date"]
    for name in ["aqi"] + DAILY_SOURCES:
        out.append(
            F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_sum") / F.col(f"{name}_n")).alias(f"{name}_mean")
        )
    return partials.select(*out)


def daily_means(enriched: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Null-skipping daily means of AQI and the 11 averaged measurements.

    NaN counts as missing. Only days with at least one reading appear; the
    mean AQI is the mean of hourly AQIs, not the AQI of the mean concentration.
    One partial plus one final hash aggregate, so a busy station spreads over
    its days instead of landing in one task.
    """
    values = [F.avg(nan_to_null(F.col("aqi"))).alias("aqi_mean")]
    for c in DAILY_SOURCES:
        src = nan_to_null(F.col(c).cast("double")) if c in enriched.columns else F.lit(None).cast("double")
        values.append(F.avg(src).alias(f"{c}_mean"))
    return enriched.groupBy(*keys, F.to_date("timestamp").alias("date")).agg(*values)


def daily_history(readings: DataFrame) -> DataFrame:
    """Readings table to the per-station daily history (the ``daily_means`` layout)."""
    return daily_means(enrich_with_aqi(clean_timestamps(readings))).select(*DAILY_COLUMNS)


def _aqi_case_sql(x: str) -> str:
    parts = [f"CASE WHEN {x} IS NULL THEN NULL"]
    for c_low, c_high, i_low, i_high in PM25_BANDS:
        slope = (i_high - i_low) / (c_high - c_low)
        parts.append(
            f"WHEN {x} >= {c_low!r}e0 AND {x} <= {c_high!r}e0 "
            f"THEN {slope!r}e0 * ({x} - {c_low!r}e0) + {float(i_low)!r}e0"
        )
    parts.append(f"ELSE {OUT_OF_BAND_AQI!r}e0 END")
    return " ".join(parts).replace("e0e0", "e0")


def _nan_null_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# DuckDB statement for per-reading AQI of valid readings.
ENRICH_WITH_AQI_SQL = f"""
SELECT station, device_id, "timestamp", received_at, pm2_5,
       {_aqi_case_sql(_nan_null_sql('pm2_5'))} AS aqi
FROM ({VALID_READINGS_SQL}) v
"""

_TRUNC_SQL = (
    "CASE WHEN pm2_5 IS NULL OR isnan(pm2_5) OR pm2_5 < 0 THEN NULL "
    "ELSE CAST(floor(CAST(pm2_5 AS DECIMAL(24,8)) * 10) / 10 AS DOUBLE) END"
)

# DuckDB statement for AQI after cutting PM2.5 to one decimal.
ENRICH_WITH_AQI_TRUNCATED_SQL = f"""
SELECT station, device_id, "timestamp", received_at, pm2_5,
       {_aqi_case_sql('pm2_5')} AS aqi
FROM (SELECT * REPLACE ({_TRUNC_SQL} AS pm2_5) FROM ({VALID_READINGS_SQL}) v0) v
"""

# DuckDB statement for the per-station daily means.
DAILY_MEANS_SQL = (
    "SELECT station, CAST(\"timestamp\" AS DATE) AS date, "
    + f"avg({_aqi_case_sql(_nan_null_sql('pm2_5'))}) AS aqi_mean, "
    + ", ".join(f"avg({_nan_null_sql(c)}) AS {c}_mean" for c in DAILY_SOURCES)
    + f" FROM ({VALID_READINGS_SQL}) v GROUP BY station, CAST(\"timestamp\" AS DATE)"
)
