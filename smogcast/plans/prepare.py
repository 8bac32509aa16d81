"""Feature preparation job: readings to daily history and the supervised feature table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.functions.maps import feature_map
from smogcast.operators.daily import daily_history
from smogcast.operators.features import FEATURE_TABLE_SQL, _map_sql, supervised_features
from smogcast.schema import DAILY_COLUMNS, FEATURE_TABLE_COLUMNS, FEATURES, KEY, TARGET
from smogcast.sources.landing import read_folder
from smogcast.sources.readings import REQUIRED_COLUMNS, require_columns

HISTORY_TABLE = "daily_history"
FEATURE_TABLE = "features"


def feature_table(readings: DataFrame) -> DataFrame:
    """Readings to the 65-column feature table (station, date, 62 features, label)."""
    require_columns(readings, REQUIRED_COLUMNS)
    return supervised_features(daily_history(readings)).select(*FEATURE_TABLE_COLUMNS)


def as_feature_rows(features: DataFrame) -> DataFrame:
    """The wide feature table as (station, date, features map, target_next_day)."""
    return features.select(KEY, "date", feature_map(FEATURES).alias("features"), TARGET)


def prepare_data(spark: SparkSession, readings: DataFrame, output_dir: str) -> DataFrame:
    """Build and overwrite the daily history and feature tables under ``output_dir``.

    The history is written first and the feature table is computed from the
    written history, so the hourly readings are scanned and aggregated once.
    Returns the stored feature table read back, as feature maps.
    """
    require_columns(readings, REQUIRED_COLUMNS)
    history_path = os.path.join(output_dir, HISTORY_TABLE)
    features_path = os.path.join(output_dir, FEATURE_TABLE)
    daily_history(readings).write.mode("overwrite").parquet(history_path)
    history = spark.read.parquet(history_path)
    supervised_features(history).select(*FEATURE_TABLE_COLUMNS).write.mode("overwrite").parquet(
        features_path
    )
    return as_feature_rows(spark.read.parquet(features_path))


def prepare_from_folder(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Build both tables from a folder of CSV files; returns the stored daily history."""
    prepare_data(spark, read_folder(spark, folder), output_dir)
    return read_history(spark, output_dir)


def read_history(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(output_dir, HISTORY_TABLE)).select(*DAILY_COLUMNS)


def read_features(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(output_dir, FEATURE_TABLE)).select(*FEATURE_TABLE_COLUMNS)


# DuckDB statement for the feature rows as maps.
PREPARE_DATA_SQL = (
    f"SELECT station, date, {_map_sql(FEATURES)} AS features, {TARGET} FROM ({FEATURE_TABLE_SQL}) t"
)
