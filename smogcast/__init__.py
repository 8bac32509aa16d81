"""smogcast: air-quality index features, models and forecasts on Apache Spark.

Raw hourly pollutant and weather readings from any number of stations become
per-reading AQI values, per-station daily histories and supervised next-day
feature tables; those feed MLlib regressors, ensembles and tuning, and the
fitted bundles produce recursive multi-day forecasts for every station.

Every operator is a function from DataFrame to DataFrame that keeps the
station key in its grouping, so stations are processed in parallel and never
mix.
"""

__version__ = "0.1.0"
