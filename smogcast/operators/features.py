"""Supervised next-day feature table: lags, rolling statistics, calendar and covariates.

All offsets count rows of a station's daily history, not calendar days: a
missing day is skipped, so "lag 1" is the previous day present. Every column
is computed in one projection over a single ``Window.partitionBy(station)
.orderBy(date)``, which plans as one exchange and one Window node. A station's
daily history is bounded by the number of days it reports, so the window's
per-task state stays small however many readings a station sends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcast.functions.calendar import calendar_columns
from smogcast.operators.daily import DAILY_MEANS_SQL
from smogcast.schema import (
    COVARIATE_LAGS,
    COVARIATES,
    FEATURES,
    INTERACTION_PAIRS,
    KEY,
    MAX_LAG,
    ROLLING_WINDOWS,
    TARGET,
)


def series_window(keys: Sequence[str] = (KEY,), order: str = "date"):
    return Window.partitionBy(*keys).orderBy(order)


def feature_columns(
    keys: Sequence[str] = (KEY,),
    max_lag: int = MAX_LAG,
    rolling_windows: Sequence[int] = ROLLING_WINDOWS,
) -> dict[str, Column]:
    """Expressions for the training features and the label over a daily history."""
    w = series_window(keys)
    aqi = F.col("aqi_mean")
    cols: dict[str, Column] = {"aqi": aqi}
    for c in COVARIATES:
        cols[c] = F.col(c)
    for k in range(1, max_lag + 1):
        cols[f"aqi_lag_{k}"] = F.lag(aqi, k).over(w)
    for n in rolling_windows or ROLLING_WINDOWS:
        frame = w.rowsBetween(-n, -1)
        cols[f"aqi_roll_mean_{n}"] = F.avg(aqi).over(frame)
        cols[f"aqi_roll_std_{n}"] = F.coalesce(F.stddev_samp(aqi).over(frame), F.lit(0.0))
    cols["aqi_diff_1"] = aqi - F.lag(aqi, 1).over(w)
    cols["aqi_diff_7"] = aqi - F.lag(aqi, 7).over(w)
    cols.update(calendar_columns(F.col("date")))
    for c in COVARIATES:
        for k in range(1, COVARIATE_LAGS + 1):
            cols[f"{c}_lag_{k}"] = F.lag(F.col(c), k).over(w)
        cols[f"{c}_roll_mean_3"] = F.avg(F.col(c)).over(w.rowsBetween(-3, -1))
        cols[f"{c}_current"] = F.col(c)
    cols[TARGET] = F.lead(aqi, 1).over(w)
    return cols


def all_day_features(
    daily: DataFrame,
    keys: Sequence[str] = (KEY,),
    max_lag: int = MAX_LAG,
    rolling_windows: Sequence[int] = ROLLING_WINDOWS,
) -> DataFrame:
    """Every daily row with its features and label, before incomplete rows are dropped."""
    cols = feature_columns(keys, max_lag, rolling_windows)
    return daily.select(*keys, "date", *[c.alias(n) for n, c in cols.items()])


def supervised_features(
    daily: DataFrame,
    keys: Sequence[str] = (KEY,),
    max_lag: int = MAX_LAG,
    rolling_windows: Sequence[int] = ROLLING_WINDOWS,
) -> DataFrame:
    """The feature table: one row per station-day with all features and a known label.

    There are 62 features with the default lags and windows. Rows with any missing value are dropped:
    a station's first ``max_lag`` days (at least seven), its last day (no next day yet) and the days
    near a day without a value.
    """
    rows = all_day_features(daily, keys, max_lag, rolling_windows)
    return rows.dropna(how="any", subset=[c for c in rows.columns if c not in keys])


def latest_training_form_rows(daily: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Each station's last day in training form, for predicting the unknown next day.

    The row is kept when its date and all 62 features are present; its label
    is always null.
    """
    w = series_window(keys)
    ranked = all_day_features(daily, keys).withColumn(
        "_is_last", F.lead(F.lit(1), 1).over(w).isNull()
    )
    return (
        ranked.where("_is_last")
        .dropna(how="any", subset=["date"] + FEATURES)
        .withColumn(TARGET, F.lit(None).cast("double"))
        .drop("_is_last")
    )


def interaction_columns(prefix: str | None = None) -> dict[str, Column]:
    def c(n):
        return F.col(f"{prefix}.{n}") if prefix else F.col(n)

    return {f"{a}_x_{b}": c(a) * c(b) for a, b in INTERACTION_PAIRS}


def add_interactions(features: DataFrame) -> DataFrame:
    """Append the six products of current AQI and its first lags, on unscaled values."""
    return features.withColumns(interaction_columns())


def _feature_sql_columns() -> list[str]:
    w = "OVER (PARTITION BY station ORDER BY date"
    cols = ["aqi_mean AS aqi"] + [f"{c}" for c in COVARIATES]
    cols += [f"lag(aqi_mean, {k}) {w}) AS aqi_lag_{k}" for k in range(1, MAX_LAG + 1)]
    for n in ROLLING_WINDOWS:
        frame = f"{w} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        cols.append(f"avg(aqi_mean) {frame} AS aqi_roll_mean_{n}")
        cols.append(f"coalesce(stddev_samp(aqi_mean) {frame}, 0.0e0) AS aqi_roll_std_{n}")
    cols.append(f"aqi_mean - lag(aqi_mean, 1) {w}) AS aqi_diff_1")
    cols.append(f"aqi_mean - lag(aqi_mean, 7) {w}) AS aqi_diff_7")
    cols += [
        "CAST(isodow(date) - 1 AS INTEGER) AS day_of_week",
        "CAST(month(date) AS INTEGER) AS month",
        "CAST(dayofyear(date) AS INTEGER) AS day_of_year",
        "CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend",
        "sin(2 * pi() * dayofyear(date) / 365.25e0) AS day_of_year_sin",
        "cos(2 * pi() * dayofyear(date) / 365.25e0) AS day_of_year_cos",
    ]
    for c in COVARIATES:
        cols += [f"lag({c}, {k}) {w}) AS {c}_lag_{k}" for k in range(1, COVARIATE_LAGS + 1)]
        cols.append(f"avg({c}) {w} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS {c}_roll_mean_3")
        cols.append(f"{c} AS {c}_current")
    cols.append(f"lead(aqi_mean, 1) {w}) AS {TARGET}")
    return cols


def _feature_table_sql(daily_sql: str) -> str:
    return (
        "SELECT * FROM (SELECT station, date, "
        + ", ".join(_feature_sql_columns())
        + f" FROM ({daily_sql}) d) f WHERE date IS NOT NULL AND "
        + " AND ".join(f"{n} IS NOT NULL" for n in FEATURES + [TARGET])
    )


def _map_sql(names: Sequence[str], prefix: str = "") -> str:
    keys = ", ".join(f"'{n}'" for n in names)
    vals = ", ".join(f"CAST({prefix}{n} AS DOUBLE)" for n in names)
    return f"MAP([{keys}], [{vals}])"


def _all_day_sql(daily_sql: str) -> str:
    return "SELECT station, date, " + ", ".join(_feature_sql_columns()) + f" FROM ({daily_sql}) d"


# DuckDB statement for the wide feature table (station, date, 62 features, label).
FEATURE_TABLE_SQL = _feature_table_sql(DAILY_MEANS_SQL)

# DuckDB statement for every daily row with its features, before incomplete rows are dropped.
ALL_DAY_FEATURES_SQL = _all_day_sql(DAILY_MEANS_SQL)

# DuckDB statement for the six interaction products per feature row.
INTERACTION_FEATURES_SQL = (
    "SELECT station, date, "
    + ", ".join(f"{a} * {b} AS {a}_x_{b}" for a, b in INTERACTION_PAIRS)
    + f" FROM ({FEATURE_TABLE_SQL}) t"
)

# DuckDB statement for each station's last day in training form.
LATEST_TRAINING_FORM_ROWS_SQL = (
    f"SELECT station, date, {_map_sql(FEATURES)} AS features, CAST(NULL AS DOUBLE) AS {TARGET} "
    f"FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY date DESC) AS rn "
    f"FROM ({ALL_DAY_FEATURES_SQL}) a) t WHERE rn = 1 AND date IS NOT NULL AND "
    + " AND ".join(f"{n} IS NOT NULL" for n in FEATURES)
)


def calendar_sql(date_expr: str) -> list[str]:
    """DuckDB expressions of the six calendar features of a date expression."""
    return [
        f"CAST(isodow({date_expr}) - 1 AS INTEGER) AS day_of_week",
        f"CAST(month({date_expr}) AS INTEGER) AS month",
        f"CAST(dayofyear({date_expr}) AS INTEGER) AS day_of_year",
        f"CAST(CASE WHEN isodow({date_expr}) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend",
        f"sin(2 * pi() * dayofyear({date_expr}) / 365.25e0) AS day_of_year_sin",
        f"cos(2 * pi() * dayofyear({date_expr}) / 365.25e0) AS day_of_year_cos",
    ]
