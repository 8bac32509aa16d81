"""Table sizes and per-station eligibility for forecasting and training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.operators.daily import DAILY_MEANS_SQL
from smogcast.operators.features import FEATURE_TABLE_SQL
from smogcast.schema import DAILY_COLUMNS, FEATURE_TABLE_COLUMNS, KEY, MAX_LAG

MIN_TRAINING_ROWS = 90


def dataset_counts(spark: SparkSession, daily: DataFrame, features: DataFrame) -> DataFrame:
    """Row and column counts of the daily history and the feature table, in one job."""
    d = daily.select(F.lit("daily_history").alias("table_name"), F.count(F.lit(1)).alias("rows"))
    f = features.select(F.lit("features").alias("table_name"), F.count(F.lit(1)).alias("rows"))
    widths = {"daily_history": len(DAILY_COLUMNS), "features": len(FEATURE_TABLE_COLUMNS)}
    width = F.when(F.col("table_name") == "daily_history", widths["daily_history"]).otherwise(
        widths["features"]
    )
    return d.unionByName(f).select("table_name", "rows", width.cast("int").alias("columns"))


def series_eligibility(
    daily: DataFrame,
    features: DataFrame,
    stations: DataFrame,
    test_fraction: float = 0.2,
    max_lag: int = MAX_LAG,
    min_training_rows: int = MIN_TRAINING_ROWS,
) -> DataFrame:
    """Per station with readings: usable days, feature rows, and whether it can forecast and train alone."""
    per_day = daily.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("daily_rows"), F.count("aqi_mean").alias("aqi_days")
    )
    per_feature = features.groupBy(KEY).agg(F.count(F.lit(1)).alias("feature_rows"))
    registered = stations.select(KEY).distinct().withColumn("registered", F.lit(True))
    joined = per_day.join(per_feature, KEY, "left").join(registered, KEY, "left")
    feature_rows = F.coalesce(F.col("feature_rows"), F.lit(0)).cast("long")
    train_rows = F.floor(feature_rows.cast("double") * F.lit(1.0 - test_fraction)).cast("long")
    return joined.select(
        KEY,
        F.col("daily_rows").cast("long").alias("daily_rows"),
        F.col("aqi_days").cast("long").alias("aqi_days"),
        feature_rows.alias("feature_rows"),
        train_rows.alias("train_rows"),
        (F.col("aqi_days") >= max_lag).alias("can_forecast"),
        (train_rows >= min_training_rows).alias("can_train"),
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
    )


# DuckDB statement for the two table sizes.
DATASET_COUNTS_SQL = f"""
SELECT 'daily_history' AS table_name, (SELECT count(*) FROM ({DAILY_MEANS_SQL}) d) AS "rows", 14 AS "columns"
UNION ALL
SELECT 'features', (SELECT count(*) FROM ({FEATURE_TABLE_SQL}) f), 65
"""

# DuckDB statement for per-station eligibility.
SERIES_ELIGIBILITY_SQL = f"""
SELECT d.station, d.daily_rows, d.aqi_days, coalesce(f.n, 0) AS feature_rows,
       CAST(floor(coalesce(f.n, 0) * 0.8e0) AS BIGINT) AS train_rows,
       d.aqi_days >= 7 AS can_forecast,
       floor(coalesce(f.n, 0) * 0.8e0) >= 90 AS can_train,
       s.station IS NOT NULL AS registered
FROM (SELECT station, count(*) AS daily_rows, count(aqi_mean) AS aqi_days FROM ({DAILY_MEANS_SQL}) x GROUP BY station) d
LEFT JOIN (SELECT station, count(*) AS n FROM ({FEATURE_TABLE_SQL}) y GROUP BY station) f ON d.station = f.station
LEFT JOIN (SELECT DISTINCT station FROM stations) s ON d.station = s.station
"""
