"""Views over the model-run registry: metric report, leaderboards, ensemble members, bundle choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ensemble weights by member rank when three members qualify, and when only two do.
TOP_WEIGHTS = [2.0, 1.5, 1.0]
PAIR_WEIGHTS = [1.0, 1.0]

# Recipe whose models are ranked by lowest test RMSE; all others by highest test R2.
RMSE_RECIPES = ("basic",)


def _name_key(c):
    return F.lower(F.trim(c))


def bundle_lookup(runs: DataFrame) -> DataFrame:
    """Lookup from requested model name to one run, plus the default choice for unnamed requests.

    A name resolves to its latest run (greatest ``trained_at``, then
    ``run_id``). The default is the latest run named ``default``, else the
    latest ``randomforest``, else the smallest name (then smallest run id).
    Metadata validity does not matter here.
    """
    keyed = runs.select("run_id", "model_name", "artifact_path", "trained_at", _name_key(F.col("model_name")).alias("key"))
    order = F.struct("trained_at", "run_id")
    named = keyed.groupBy("key").agg(
        F.max_by(F.struct("run_id", "model_name", "artifact_path"), order).alias("r")
    ).select(F.lit(False).alias("is_default"), "key", "r")
    priority = F.when(F.col("key") == "default", 0).when(F.col("key") == "randomforest", 1).otherwise(2)
    w = Window.orderBy(
        priority,
        F.when(priority < 2, -F.unix_micros(F.col("trained_at").cast("timestamp"))),
        F.when(priority < 2, -F.col("run_id")),
        F.col("key"),
        F.col("run_id"),
    )
    default = (
        keyed.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(
            F.lit(True).alias("is_default"),
            F.lit(None).cast("string").alias("key"),
            F.struct("run_id", "model_name", "artifact_path").alias("r"),
        )
    )
    return named.unionByName(default)


def select_model_bundle(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per distinct request id: the run its model name resolves to, or not found."""
    distinct = requests.groupBy("request_id").agg(F.first("model_name", ignorenulls=False).alias("requested_model"))
    req = distinct.select(
        "request_id",
        "requested_model",
        F.col("requested_model").isNull().alias("is_default"),
        _name_key(F.col("requested_model")).alias("key"),
    )
    lookup = bundle_lookup(runs)
    joined = req.join(
        lookup,
        (req["is_default"] == lookup["is_default"]) & req["key"].eqNullSafe(lookup["key"]),
        "left",
    )
    return joined.select(
        "request_id",
        "requested_model",
        F.col("r").isNotNull().alias("found"),
        F.col("r.run_id").alias("run_id"),
        F.col("r.model_name").alias("model_name"),
        F.col("r.artifact_path").alias("artifact_path"),
    )


def _registry_sql():
    valid = "json_valid(metadata) AND metadata IS NOT NULL"

    def metric(path):
        return (
            f"CASE WHEN isnan(TRY_CAST(json_extract_string(metadata, '{path}') AS DOUBLE)) THEN NULL "
            f"ELSE TRY_CAST(json_extract_string(metadata, '{path}') AS DOUBLE) END"
        )

    report = " UNION ALL ".join(
        f"SELECT run_id, model_name, '{m.upper()}' AS metric, round({metric('$.metrics.test_' + m)}, 4) AS value "
        f"FROM model_runs WHERE {valid} AND {metric('$.metrics.test_' + m)} IS NOT NULL"
        for m in ("rmse", "mae", "r2")
    )
    latest = (
        "SELECT * FROM (SELECT recipe, lower(model_name) AS model_name, run_id, trained_at, metadata, "
        "row_number() OVER (PARTITION BY recipe, lower(model_name) ORDER BY trained_at DESC, run_id DESC) AS rn "
        f"FROM model_runs WHERE {valid}) l WHERE rn = 1"
    )
    board = (
        "SELECT recipe, model_name, run_id, v AS metric_value, CAST(rk AS INTEGER) AS rank, rk = 1 AS is_best FROM ("
        "SELECT *, row_number() OVER (PARTITION BY recipe ORDER BY v IS NULL, "
        "CASE WHEN recipe = 'basic' THEN v ELSE -v END, trained_at, run_id) AS rk FROM ("
        f"SELECT *, CASE WHEN recipe = 'basic' THEN {metric('$.metrics.test_rmse')} ELSE {metric('$.metrics.test_r2')} END AS v "
        f"FROM ({latest}) a) b) c"
    )
    members = (
        "SELECT recipe, CAST(rk AS INTEGER) AS rank, model_name, run_id, "
        "CASE WHEN cnt = 2 THEN 1.0e0 WHEN rk = 1 THEN 2.0e0 WHEN rk = 2 THEN 1.5e0 ELSE 1.0e0 END AS weight FROM ("
        "SELECT *, row_number() OVER (PARTITION BY recipe ORDER BY r2 DESC, trained_at, run_id) AS rk, "
        "count(*) OVER (PARTITION BY recipe) AS cnt FROM ("
        f"SELECT *, {metric('$.metrics.test_r2')} AS r2 FROM ({latest}) a "
        "WHERE recipe IN ('fast', 'final') AND model_name NOT LIKE '%ensemble%') b WHERE r2 IS NOT NULL) c "
        "WHERE rk <= 3 AND cnt >= 2"
    )
    bundle = """
WITH req AS (SELECT DISTINCT request_id, model_name AS requested_model FROM forecast_requests),
keyed AS (SELECT run_id, model_name, artifact_path, trained_at, lower(trim(model_name)) AS k FROM model_runs),
named AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY trained_at DESC, run_id DESC) AS rn FROM keyed) x WHERE rn = 1),
dflt AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY
            CASE WHEN k = 'default' THEN 0 WHEN k = 'randomforest' THEN 1 ELSE 2 END,
            CASE WHEN k IN ('default', 'randomforest') THEN epoch_us(trained_at) END DESC,
            CASE WHEN k IN ('default', 'randomforest') THEN run_id END DESC, k, run_id) AS rn FROM keyed) y WHERE rn = 1)
SELECT q.request_id, q.requested_model, coalesce(n.run_id, d.run_id) IS NOT NULL AS found,
       coalesce(n.run_id, d.run_id) AS run_id, coalesce(n.model_name, d.model_name) AS model_name,
       coalesce(n.artifact_path, d.artifact_path) AS artifact_path
FROM req q
LEFT JOIN named n ON q.requested_model IS NOT NULL AND n.k = lower(trim(q.requested_model))
LEFT JOIN dflt d ON q.requested_model IS NULL
"""
    return report, board, members, bundle


# DuckDB statements for the metric report, leaderboard, ensemble members and bundle choice.
MODEL_REPORT_SQL, MODEL_LEADERBOARD_SQL, TOP_MEMBERS_SQL, SELECT_MODEL_BUNDLE_SQL = _registry_sql()
