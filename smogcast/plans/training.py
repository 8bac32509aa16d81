"""Training building blocks: split, fitted preprocessing, fitting, scoring and model bundles.

A bundle is a ``PipelineModel`` whose stages are all standard MLlib stages:
``SQLTransformer`` stages for median imputation, interaction products and
robust scaling (their fitted numbers are written into the statements), a
``VectorAssembler`` over the selected features, and the fitted regressor(s).
It takes raw feature columns and adds ``prediction``, so serving applies the
same imputation, scaling and selection as training. Metadata (feature names,
metrics, row counts, seed, settings MLlib could not honour) is stored as one
JSON document next to the pipeline.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.operators import splits, stats
from smogcast.plans.models import SEED, LabelStats, ModelSpec, build_estimator, label_stats
from smogcast.schema import INTERACTION_PAIRS, KEY, TARGET
from smogcast.workspace import exists

IMPUTED = "imp__"
SCALED = "scl__"
VECTOR = "features_vec"
MIN_TRAINING_ROWS = 90


class TooFewTrainingRowsError(ValueError):
    """The training split is too small to fit a model."""


@dataclass
class Preprocessing:
    """Fitted preprocessing: stages, the candidate inputs and the selected model features."""

    stages: list
    inputs: list[str]
    candidates: list[str]
    selected: list[str]
    uses_scaling: bool
    uses_selection: bool

    @property
    def vector_inputs(self) -> list[str]:
        prefix = SCALED if self.uses_scaling else IMPUTED
        return [prefix + c for c in self.selected]


def split_rows(features: DataFrame, test_fraction: float, keys: Sequence[str] = (KEY,)) -> DataFrame:
    return splits.chronological_split(features, test_fraction, keys)


def _q(c: str) -> str:
    return f"`{c}`"


def fit_preprocessing(
    train: DataFrame,
    inputs: Sequence[str],
    interactions: bool = False,
    scaling: bool = False,
    k: int | None = None,
    label: str = TARGET,
) -> Preprocessing:
    """Fit imputation, interactions, scaling and selection on the training rows only."""
    inputs = list(inputs)
    medians = stats.fit_medians(train, inputs)
    impute_exprs = ", ".join(
        f"coalesce(CAST({_q(c)} AS DOUBLE), CAST({medians[c]!r} AS DOUBLE)) AS {_q(IMPUTED + c)}"
        if medians[c] is not None
        else f"CAST({_q(c)} AS DOUBLE) AS {_q(IMPUTED + c)}"
        for c in inputs
    )
    stages = [SQLTransformer(statement=f"SELECT *, {impute_exprs} FROM __THIS__")]
    candidates = list(inputs)
    if interactions:
        pairs = [(a, b) for a, b in INTERACTION_PAIRS if a in inputs and b in inputs]
        exprs = ", ".join(
            f"{_q(IMPUTED + a)} * {_q(IMPUTED + b)} AS {_q(IMPUTED + a + '_x_' + b)}" for a, b in pairs
        )
        if exprs:
            stages.append(SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__"))
        candidates += [f"{a}_x_{b}" for a, b in pairs]
    staged = PipelineModel(stages=list(stages)).transform(train)
    imputed_names = [IMPUTED + c for c in candidates]
    if scaling:
        scaling_fit = stats.fit_robust_scaling(staged, imputed_names)
        exprs = ", ".join(
            f"({_q(IMPUTED + c)} - CAST({scaling_fit.centre[IMPUTED + c]!r} AS DOUBLE)) / "
            f"CAST({scaling_fit.divisor[IMPUTED + c]!r} AS DOUBLE) AS {_q(SCALED + c)}"
            for c in candidates
        )
        stages.append(SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__"))
    selected = list(candidates)
    if k is not None and k < len(candidates):
        scores = stats.f_regression_scores(staged, imputed_names, label)
        chosen = set(stats.selected_features(scores, k))
        selected = [c for c in candidates if IMPUTED + c in chosen]
    pre = Preprocessing(stages, inputs, candidates, selected, scaling, k is not None and k < len(candidates))
    pre.stages.append(VectorAssembler(inputCols=pre.vector_inputs, outputCol=VECTOR, handleInvalid="keep"))
    return pre


def plain_preprocessing(inputs: Sequence[str]) -> Preprocessing:
    """No imputation, scaling or selection: the raw columns straight into the vector."""
    inputs = list(inputs)
    exprs = ", ".join(f"CAST({_q(c)} AS DOUBLE) AS {_q(IMPUTED + c)}" for c in inputs)
    pre = Preprocessing(
        [SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")], inputs, inputs, inputs, False, False
    )
    pre.stages.append(VectorAssembler(inputCols=pre.vector_inputs, outputCol=VECTOR, handleInvalid="keep"))
    return pre


@dataclass
class FittedModel:
    name: str
    spec: ModelSpec | None
    bundle: PipelineModel
    unhonoured: dict = field(default_factory=dict)


def fit_member(spec: ModelSpec, assembled_train: DataFrame, stats_: LabelStats, prediction: str, label: str = TARGET):
    est, unhonoured = build_estimator(spec, stats_, VECTOR, label, prediction)
    return est.fit(assembled_train), unhonoured


def fit_bundle(spec: ModelSpec, pre: Preprocessing, train: DataFrame, label: str = TARGET) -> FittedModel:
    """Fit one regressor on preprocessed training rows and wrap it with its preprocessing."""
    prep_model = PipelineModel(stages=list(pre.stages))
    assembled = prep_model.transform(train).select(VECTOR, label).persist()
    try:
        model, unhonoured = fit_member(spec, assembled, label_stats(assembled, label), "prediction", label)
    finally:
        assembled.unpersist()
    return FittedModel(spec.name, spec, PipelineModel(stages=list(pre.stages) + [model]), unhonoured)


def weighted_vote_stage(columns: Sequence[str], weights: Sequence[float], output: str = "prediction") -> SQLTransformer:
    total = float(sum(weights))
    expr = " + ".join(f"{_q(c)} * CAST({float(w)!r} AS DOUBLE)" for c, w in zip(columns, weights))
    return SQLTransformer(statement=f"SELECT *, ({expr}) / CAST({total!r} AS DOUBLE) AS {_q(output)} FROM __THIS__")


def combine_bundles(
    name: str, fitted: Sequence[FittedModel], weights: Sequence[float], pre: Preprocessing
) -> FittedModel:
    """A weighted-mean bundle over already fitted single-model bundles sharing ``pre``."""
    stages, cols = list(pre.stages), []
    for f in fitted:
        model = f.bundle.stages[-1].copy()
        col = f"pred__{f.name}"
        model.setPredictionCol(col)
        stages.append(model)
        cols.append(col)
    stages.append(weighted_vote_stage(cols, weights))
    unhonoured = {f"{f.name}.{k}": v for f in fitted for k, v in f.unhonoured.items()}
    return FittedModel(name, None, PipelineModel(stages=stages), unhonoured)


def predict(model: FittedModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    return model.bundle.transform(rows).select(*keep, "prediction")


def regression_metrics(predictions: DataFrame, label: str = "label", group: Sequence[str] = ("split",)) -> DataFrame:
    """RMSE, MAE and R2 per group; R2 uses each group's own label mean and is null when SST is 0."""
    e = F.col("prediction") - F.col(label)
    n = F.count(F.lit(1))
    sst = F.var_pop(F.col(label)) * n
    sse = F.sum(e * e)
    return predictions.groupBy(*group).agg(
        n.alias("rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.when(sst > 0, F.lit(1.0) - sse / sst).alias("r2"),
    )


def metrics_dict(metrics: DataFrame, splits_: Sequence[str] = ("train", "test")) -> dict:
    out = {}
    rows = {r["split"]: r for r in metrics.collect()}
    for s in splits_:
        r = rows.get(s)
        for m in ("rmse", "mae", "r2"):
            out[f"{s}_{m}"] = None if r is None or r[m] is None else float(r[m])
    return out


def bundle_path(store: str, recipe: str, name: str) -> str:
    """Where a recipe's model is saved: ``<store>/models/<recipe>/<lower-cased name>_model``."""
    return os.path.join(store, "models", recipe, f"{name.lower()}_model")


def artifact_location(store: str, artifact_path: str) -> str:
    return os.path.join(store, artifact_path)


def save_bundle(spark: SparkSession, model: FittedModel, path: str, metadata: dict) -> None:
    model.bundle.write().overwrite().save(os.path.join(path, "pipeline"))
    doc = json.dumps(_clean_json(metadata), allow_nan=True)
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "metadata")
    )


def load_bundle(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """Load a saved bundle; fails when no training job saved one at ``path``."""
    pipeline = PipelineModel.load(os.path.join(path, "pipeline"))
    doc = spark.read.text(os.path.join(path, "metadata")).first()["value"]
    return pipeline, json.loads(doc)


def bundle_exists(spark: SparkSession, path: str) -> bool:
    """Whether a training job saved a bundle at ``path``; its metadata is written last."""
    return exists(spark, os.path.join(path, "metadata", "_SUCCESS"))


def _clean_json(x):
    if isinstance(x, float) and (math.isnan(x) or math.isinf(x)):
        return None
    if isinstance(x, dict):
        return {k: _clean_json(v) for k, v in x.items()}
    if isinstance(x, (list, tuple)):
        return [_clean_json(v) for v in x]
    return x


def require_training_rows(n: int, minimum: int = MIN_TRAINING_ROWS) -> None:
    if n < minimum:
        raise TooFewTrainingRowsError(f"only {n} training rows; at least {minimum} are needed")


def seed_metadata() -> dict:
    return {"random_seed": SEED}
