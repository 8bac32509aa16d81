"""Stored daily history that late and backfilled readings keep correcting.

The stored table keeps, per station-day, the sum and non-null count of AQI
and of each averaged measurement, by month. Sums and counts merge exactly,
so adding late readings to a day gives the same means as recomputing it from
every reading. An update rewrites only the months that late rows touch and
appears as one new version (``plans.versions``), so a stopped update leaves
the history as it was.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.operators.daily import daily_partial_aggregates, enrich_with_aqi, means_from_partials
from smogcast.plans.versions import VersionedTable
from smogcast.schema import DAILY_COLUMNS, DAILY_SOURCES, KEY
from smogcast.sources.readings import clean_timestamps
from smogcast.workspace import materialize

KEYS = (KEY, "date")
VALUE_NAMES = ["aqi"] + DAILY_SOURCES
PARTIAL_COLUMNS = [f"{n}_{s}" for n in VALUE_NAMES for s in ("sum", "n")]


HISTORY_SCHEMA = ", ".join(
    ["station string", "date date"] + [f"{c} {'bigint' if c.endswith('_n') else 'double'}" for c in PARTIAL_COLUMNS]
)


def sum_partials(rows: DataFrame) -> DataFrame:
    """One row per station-day, with the sums and counts of all its rows added."""
    return rows.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in PARTIAL_COLUMNS])


def stored_history(spark: SparkSession, path: str) -> VersionedTable:
    """The stored partial aggregates, empty when nothing is stored yet."""
    return VersionedTable(spark, path, HISTORY_SCHEMA, sum_partials)


def months_of(rows: DataFrame) -> list[str]:
    return [r[0] for r in rows.select(F.date_format("date", "yyyy-MM")).distinct().collect()]


def partials_of(readings: DataFrame) -> DataFrame:
    return daily_partial_aggregates(enrich_with_aqi(clean_timestamps(readings)))


def add_partials(stored: DataFrame, late: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Station-days of both sides with sums and counts added."""
    s = stored.select(*keys, *[F.col(c).alias(f"s_{c}") for c in PARTIAL_COLUMNS])
    t = late.select(*keys, *[F.col(c).alias(f"t_{c}") for c in PARTIAL_COLUMNS])
    j = s.join(t, list(keys), "full_outer")
    return j.select(
        *keys,
        *[
            (F.coalesce(F.col(f"s_{c}"), F.lit(0)) + F.coalesce(F.col(f"t_{c}"), F.lit(0))).alias(c)
            if c.endswith("_n")
            else F.when(
                F.col(f"s_{c}").isNull() & F.col(f"t_{c}").isNull(), F.lit(None).cast("double")
            ).otherwise(F.coalesce(F.col(f"s_{c}"), F.lit(0.0)) + F.coalesce(F.col(f"t_{c}"), F.lit(0.0))).alias(c)
            for c in PARTIAL_COLUMNS
        ],
    )


def replace_days(history: VersionedTable, rows: DataFrame) -> int:
    """Replace the given station-days, which hold complete new values, and return the new version."""
    rows = materialize(rows.select(*KEYS, *PARTIAL_COLUMNS))
    kept = history.read(months=months_of(rows)).join(rows.select(*KEYS), list(KEYS), "left_anti")
    return history.update(kept.unionByName(rows))


def merge_late_readings(history: VersionedTable, late_readings: DataFrame) -> tuple[int, DataFrame]:
    """Add late readings to the stored history; returns the new version and the station-days they changed."""
    late = materialize(partials_of(late_readings))
    stored = history.read(months=months_of(late))
    return history.update(add_partials(stored, late)), late.select(*KEYS)


def history_means(history: VersionedTable, version: int | None = None) -> DataFrame:
    """The newest or the named version of the stored history in the daily-means layout."""
    return means_from_partials(history.read(version)).select(*DAILY_COLUMNS)


def history_versions(spark: SparkSession, readings: DataFrame, cutoffs: Sequence[str], path: str) -> DataFrame:
    """Update the history at each cut-off and once more at the end, then read all of these states back.

    An update brings in the readings received since the one before it. ``version`` counts the updates from 1.
    """
    history = stored_history(spark, path)
    borders = [None, *cutoffs, None]
    versions = []
    for start, end in zip(borders[:-1], borders[1:]):
        arrived = readings
        if start is not None:
            arrived = arrived.where(F.col("received_at") >= F.to_timestamp(F.lit(start)))
        if end is not None:
            arrived = arrived.where(F.col("received_at") < F.to_timestamp(F.lit(end)))
        if start is None:
            versions.append(history.update(partials_of(arrived), whole=True))
        else:
            versions.append(merge_late_readings(history, arrived)[0])
    states = [history_means(history, v).select(F.lit(n).alias("version"), "*") for n, v in enumerate(versions, 1)]
    return reduce(DataFrame.unionByName, states)


def build_then_merge(
    spark: SparkSession, readings: DataFrame, cutoff: str, output_dir: str
) -> DataFrame:
    """Build the history from rows received before ``cutoff``, then upsert the later ones.

    Returns every stored station-day with its means and ``changed``: whether
    a valid reading received at or after the cut-off touched it.
    """
    history = stored_history(spark, os.path.join(output_dir, "history"))
    cut = F.to_timestamp(F.lit(cutoff))
    history.update(partials_of(readings.where(F.col("received_at") < cut)), whole=True)
    _, changed = merge_late_readings(history, readings.where(F.col("received_at") >= cut))
    flagged = changed.withColumn("changed", F.lit(True))
    return (
        history_means(history)
        .join(flagged, list(KEYS), "left")
        .withColumn("changed", F.coalesce(F.col("changed"), F.lit(False)))
    )


def _merge_sql():
    from smogcast.operators.daily import DAILY_MEANS_SQL, ENRICH_WITH_AQI_SQL

    return f"""
SELECT d.*, k.station IS NOT NULL AS changed
FROM ({DAILY_MEANS_SQL}) d
LEFT JOIN (SELECT DISTINCT station, CAST("timestamp" AS DATE) AS date
           FROM ({ENRICH_WITH_AQI_SQL}) e WHERE received_at >= TIMESTAMP '2025-07-01 00:00:00') k
  ON d.station = k.station AND d.date = k.date
"""


# DuckDB statement for the merged history with the 2025-07-01 cut-off and its change flags.
MERGE_LATE_READINGS_SQL = _merge_sql()


def _versions_sql(cutoffs: Sequence[str]) -> str:
    from smogcast.operators.daily import DAILY_MEANS_SQL

    states = [f"SELECT * FROM readings WHERE received_at < TIMESTAMP '{c}'" for c in cutoffs] + ["SELECT * FROM readings"]
    # Each state's own readings take the place of the table in the statement for the daily means.
    return "\nUNION ALL\n".join(
        f"SELECT {n} AS version, d.* FROM (WITH readings AS ({state}) SELECT * FROM ({DAILY_MEANS_SQL}) m) d"
        for n, state in enumerate(states, 1)
    )


VERSION_CUTOFFS = ("2025-01-01 00:00:00", "2025-04-01 00:00:00", "2025-07-01 00:00:00")

# DuckDB statement for the four states of the history.
HISTORY_VERSIONS_SQL = _versions_sql(VERSION_CUTOFFS)
