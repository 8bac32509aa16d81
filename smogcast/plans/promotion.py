"""Model versions, and the one of them that serves.

Every version is a store of its own, so no training overwrites an earlier one. Which version serves is the newest
document of a commit log: it changes at once, and an interrupted job leaves the version before in service.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.plans import recipes
from smogcast.plans import training as tr
from smogcast.plans.versions import CommitLog
from smogcast.schema import TARGET

MODEL = "RandomForest"


def train_version(spark: SparkSession, features: DataFrame, store: str) -> str:
    """Train and save the basic recipe's forest as a new version; returns the version's name."""
    version = uuid.uuid4().hex
    recipes.train_models(spark, features, recipes.BASIC, {MODEL.lower()}, f"{store}/versions/{version}")
    return version


def load_version(spark: SparkSession, store: str, version: str) -> tuple[PipelineModel, dict]:
    return tr.load_bundle(spark, tr.bundle_path(f"{store}/versions/{version}", "basic", MODEL))


def served_version(spark: SparkSession, store: str) -> str | None:
    """The name of the version in service, or None before the first one."""
    return CommitLog(spark, f"{store}/serving").read().get("version")


def serve(spark: SparkSession, store: str, version: str) -> None:
    log = CommitLog(spark, f"{store}/serving")
    log.commit(max(log.numbers(), default=0) + 1, {"version": version})


def promote_if_better(spark: SparkSession, store: str, retrained: str, rows: DataFrame) -> DataFrame:
    """Score the version in service and a retrained one on the same rows, and serve the better one.

    ``rows`` are feature rows with their labels. The version in service stays unless the other's RMSE is lower, so also
    when there are no rows. Returns one row per version.
    """
    versions = {"current": served_version(spark, store), "retrained": retrained}
    bundles = {name: load_version(spark, store, version) for name, version in versions.items()}
    scored = None
    for name, (bundle, _) in bundles.items():
        part = bundle.transform(rows).select(F.lit(name).alias("version"), F.col(TARGET).alias("label"), "prediction")
        scored = part if scored is None else scored.unionByName(part)
    metrics = {r["version"]: r.asDict() for r in tr.regression_metrics(scored, group=("version",)).collect()}
    winner = "retrained" if metrics and metrics["retrained"]["rmse"] < metrics["current"]["rmse"] else "current"
    if winner == "retrained":
        serve(spark, store, retrained)
    found = []
    for name, (_, metadata) in bundles.items():
        own = metrics.get(name, {})
        errors = [own.get(m) for m in ("rmse", "mae", "r2")]
        found.append((name, metadata["training_samples"], own.get("rows", 0), *errors, name == winner))
    return spark.createDataFrame(
        found, "version string, training_samples bigint, scored_rows bigint, rmse double, mae double, r2 double, promoted boolean"
    )
