"""Column names shared across the library, in the order the tables carry them."""

from __future__ import annotations

KEY = "station"

# Pollutant concentrations, then weather columns, as exported by the stations.
POLLUTANTS = [
    "pm2_5",
    "pm10",
    "ozone",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
]
WEATHER = [
    "temperature_2m",
    "relative_humidity_2m",
    "pressure_msl",
    "wind_speed_10m",
    "wind_direction_10m",
    "precipitation",
]
MEASUREMENTS = POLLUTANTS + WEATHER

# Columns averaged per day (wind direction is not: a mean of angles is meaningless).
DAILY_SOURCES = [
    "pm2_5",
    "pm10",
    "ozone",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "temperature_2m",
    "relative_humidity_2m",
    "pressure_msl",
    "wind_speed_10m",
    "precipitation",
]
DAILY_MEANS = ["aqi_mean"] + [f"{c}_mean" for c in DAILY_SOURCES]
DAILY_COLUMNS = [KEY, "date"] + DAILY_MEANS

# Daily means that enter the feature table as covariates, in feature order.
COVARIATES = [
    "temperature_2m_mean",
    "relative_humidity_2m_mean",
    "pressure_msl_mean",
    "wind_speed_10m_mean",
    "precipitation_mean",
    "pm10_mean",
    "ozone_mean",
]

MAX_LAG = 7
ROLLING_WINDOWS = (3, 7)
COVARIATE_LAGS = 3

AQI_LAGS = [f"aqi_lag_{k}" for k in range(1, MAX_LAG + 1)]
AQI_ROLLING = [
    name
    for n in ROLLING_WINDOWS
    for name in (f"aqi_roll_mean_{n}", f"aqi_roll_std_{n}")
]
AQI_DIFFS = ["aqi_diff_1", "aqi_diff_7"]
CALENDAR = ["day_of_week", "month", "day_of_year", "is_weekend"]
HARMONICS = ["day_of_year_sin", "day_of_year_cos"]
CALENDAR_ALL = CALENDAR + HARMONICS


def covariate_feature_names(c: str) -> list[str]:
    """The five lag/rolling/current features derived from one covariate mean."""
    return [f"{c}_lag_1", f"{c}_lag_2", f"{c}_lag_3", f"{c}_roll_mean_3", f"{c}_current"]


COVARIATE_FEATURES = [n for c in COVARIATES for n in covariate_feature_names(c)]

# The 62 training features, in table order.
FEATURES = (
    ["aqi"]
    + COVARIATES
    + AQI_LAGS
    + AQI_ROLLING
    + AQI_DIFFS
    + CALENDAR_ALL
    + COVARIATE_FEATURES
)
TARGET = "target_next_day"
FEATURE_TABLE_COLUMNS = [KEY, "date"] + FEATURES + [TARGET]

# Pairwise products of current AQI and its first lags: (left, right) in order.
INTERACTION_PAIRS = [
    ("aqi", "aqi_lag_1"),
    ("aqi", "aqi_lag_2"),
    ("aqi_lag_1", "aqi_lag_2"),
    ("aqi_lag_1", "aqi_lag_3"),
    ("aqi_lag_2", "aqi_lag_3"),
    ("aqi_lag_2", "aqi_lag_4"),
]
INTERACTIONS = [f"{a}_x_{b}" for a, b in INTERACTION_PAIRS]
FEATURES_WITH_INTERACTIONS = FEATURES + INTERACTIONS

# Serving rows: the 62 features and the six interactions.
SERVING_FEATURES = FEATURES_WITH_INTERACTIONS
