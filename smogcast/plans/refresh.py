"""A stored feature table that follows late readings without being built anew.

A late reading changes its day's means. Those enter the features of that day, of the station's next seven days and the
label of the day before, so only these rows are computed again. Of them, only rows whose values differ are written,
together with the rest of their month, and the update appears as one new version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.functions.maps import feature_map
from smogcast.operators.daily import daily_partial_aggregates, enrich_with_aqi
from smogcast.operators.features import all_day_features, series_window, supervised_features
from smogcast.plans import history
from smogcast.plans.versions import VersionedTable
from smogcast.schema import FEATURE_TABLE_COLUMNS, FEATURES, KEY, MAX_LAG, TARGET
from smogcast.sources.readings import clean_timestamps
from smogcast.workspace import materialize

KEYS = [KEY, "date"]
VALUES = [*FEATURES, TARGET]
SAME_WITHIN = 1e-6


def stored_features(spark: SparkSession, store: str) -> VersionedTable:
    schema = ", ".join(["station string", "date date", *[f"{c} double" for c in VALUES]])
    return VersionedTable(spark, os.path.join(store, "features"), schema)


def _stored_form(rows: DataFrame) -> DataFrame:
    return rows.select(*KEYS, *[F.col(c).cast("double").alias(c) for c in VALUES])


def build(spark: SparkSession, readings: DataFrame, store: str) -> None:
    """Store the daily history and the feature table of these readings, replacing what was stored."""
    days = history.stored_history(spark, os.path.join(store, "history"))
    days.update(history.partials_of(readings), whole=True)
    stored_features(spark, store).update(_stored_form(supervised_features(history.history_means(days))), whole=True)


def refresh_features(spark: SparkSession, readings: DataFrame, late: DataFrame, store: str) -> DataFrame:
    """Bring the stored history and features up to date with ``late`` readings, which are among ``readings``.

    The days of late readings are computed from all of their readings, so a repeated call changes nothing. Returns the
    rows stored before or after, with their values after the update and ``change``: added, removed, updated or unchanged.
    """
    days = history.stored_history(spark, os.path.join(store, "history"))
    table = stored_features(spark, store)
    touched = materialize(clean_timestamps(late).select(KEY, F.to_date("timestamp").alias("date")).distinct())
    in_touched_days = clean_timestamps(readings).withColumn("date", F.to_date("timestamp")).join(touched, KEYS, "left_semi")
    history.replace_days(days, daily_partial_aggregates(enrich_with_aqi(in_touched_days.drop("date"))))

    changes = materialize(_changes(history.history_means(days), touched, table))
    differing = changes.where("change <> 'unchanged'")
    months = history.months_of(differing)
    if months:
        kept = table.read(months=months).join(differing.select(*KEYS), KEYS, "left_anti")
        fresh = differing.where("change <> 'removed'").select(*KEYS, *VALUES)
        table.update(kept.unionByName(fresh), emptied=months)
    after = table.read().join(differing.select(*KEYS, "change"), KEYS, "left").select(
        *KEYS, feature_map(FEATURES).alias("features"), TARGET, F.coalesce("change", F.lit("unchanged")).alias("change")
    )
    removed = differing.where("change = 'removed'").select(
        *KEYS, F.lit(None).cast("map<string,double>").alias("features"), F.lit(None).cast("double").alias(TARGET), "change"
    )
    return after.unionByName(removed)


def _changes(daily: DataFrame, touched: DataFrame, table: VersionedTable) -> DataFrame:
    """The rows whose windows hold a touched day, with their new values and how they differ from the stored ones."""
    series = daily.join(touched.select(KEY).distinct(), KEY, "left_semi")
    flags = series.select(*KEYS).join(touched.withColumn("touched", F.lit(1)), KEYS, "left")
    affected = flags.select(*KEYS, F.max("touched").over(series_window().rowsBetween(-MAX_LAG, 1)).alias("affected"))
    affected = materialize(affected.where("affected = 1").select(*KEYS))
    complete = _stored_form(all_day_features(series).select(*FEATURE_TABLE_COLUMNS)).dropna(how="any", subset=VALUES)
    new = complete.join(affected, KEYS, "left_semi").withColumn("is_new", F.lit(True))
    old = table.read(months=history.months_of(affected)).join(affected, KEYS, "left_semi")
    old = old.select(*KEYS, F.array(*VALUES).alias("stored"))
    differences = F.zip_with(F.array(*VALUES), "stored", lambda a, b: F.abs(a - b) > SAME_WITHIN)
    change = (
        F.when(F.col("stored").isNull(), "added").when(F.col("is_new").isNull(), "removed")
        .when(F.exists(differences, lambda differs: differs), "updated").otherwise("unchanged")
    )
    return new.join(old, KEYS, "full_outer").select(*KEYS, *VALUES, change.alias("change"))
