"""Regressors for next-day AQI on MLlib, with the recipes' settings mapped onto MLlib's.

Penalised linear models take their penalty in scikit-learn's terms and are
converted per fit, because MLlib scales the objective differently:

* ridge ``SSE + alpha * |w|^2``: ``regParam = alpha * sy / n``, no L1;
* lasso ``SSE / 2n + alpha * |w|_1``: ``regParam = alpha``, all L1;
* elastic net ``SSE / 2n + alpha * r * |w|_1 + alpha * (1 - r) * |w|^2 / 2``:
  ``regParam = alpha * (r + (1 - r) * sy)``, ``elasticNetParam = alpha * r / regParam``;

with ``n`` the training rows and ``sy`` the label's population deviation.
Linear models fit an unpenalised intercept on unstandardised features.

Boosted trees (``plans.boosting``) play the recipes' XGBoost (depth-wise, with its
default L2 penalty of 1) and LightGBM (leaf-limited) roles, and forests are the library's own too (``plans.forest``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.plans.boosting import BoostedTrees
from smogcast.plans.forest import Forest

SEED = 42

# Ridge penalty used in place of zero for ordinary least squares: the features are
# exactly collinear, and a vanishing ridge picks the minimum-norm-like solution
# whose predictions equal the least-squares ones.
OLS_RIDGE = 1e-8

# Leaves of a leaf-limited tree whose settings name no number, as in LightGBM.
DEFAULT_LEAVES = 31


@dataclass
class ModelSpec:
    """A named regressor and its settings in the recipes' own terms."""

    name: str
    kind: str
    params: dict = field(default_factory=dict)


@dataclass
class LabelStats:
    n: int
    sy: float


def label_stats(train: DataFrame, label: str) -> LabelStats:
    row = train.agg(F.count(F.col(label)).alias("n"), F.stddev_pop(F.col(label)).alias("sy")).first()
    return LabelStats(int(row["n"]), float(row["sy"] or 0.0))


def _linear(reg: float, enet: float, features: str, label: str, prediction: str, max_iter: int = 1000):
    return LinearRegression(
        featuresCol=features,
        labelCol=label,
        predictionCol=prediction,
        regParam=reg,
        elasticNetParam=enet,
        standardization=False,
        fitIntercept=True,
        solver="normal",
        maxIter=max_iter,
        tol=1e-10,
    )


def build_estimator(spec: ModelSpec, stats: LabelStats, features: str, label: str, prediction: str):
    """The MLlib estimator for ``spec`` and the settings it could not honour."""
    p = dict(spec.params)
    unhonoured: dict[str, object] = {}
    kind = spec.kind
    if kind == "ols":
        return _linear(OLS_RIDGE, 0.0, features, label, prediction), unhonoured
    if kind == "ridge":
        alpha = float(p.get("alpha", 1.0))
        reg = alpha * stats.sy / max(stats.n, 1)
        return _linear(reg, 0.0, features, label, prediction), unhonoured
    if kind == "lasso":
        alpha = float(p.get("alpha", 0.01))
        return _linear(alpha, 1.0, features, label, prediction, int(p.get("max_iter", 10000))), unhonoured
    if kind == "elastic_net":
        alpha = float(p.get("alpha", 0.1))
        r = float(p.get("l1_ratio", 0.3))
        reg = alpha * (r + (1 - r) * stats.sy)
        enet = alpha * r / reg if reg > 0 else 0.0
        return _linear(reg, enet, features, label, prediction, int(p.get("max_iter", 10000))), unhonoured
    if kind == "forest":
        est = Forest(
            featuresCol=features,
            labelCol=label,
            predictionCol=prediction,
            seed=SEED,
            numTrees=int(p.get("n_estimators", 100)),
            maxDepth=int(p.get("max_depth", 10)),
            minRows=int(p.get("min_samples_leaf", 1)),
            minSplit=int(p.get("min_samples_split", 2)),
            rootOfFeatures=p.get("max_features", "all") == "sqrt",
        )
        return est, unhonoured
    if kind in ("gbt", "depthwise", "leafwise"):
        depth = int(p.get("max_depth", 6))
        if kind == "leafwise" and p.get("num_leaves"):
            depth = min(depth, math.ceil(math.log2(int(p["num_leaves"]))))
        leaves = int(p.get("num_leaves", DEFAULT_LEAVES)) if kind == "leafwise" else 0
        est = BoostedTrees(
            featuresCol=features,
            labelCol=label,
            predictionCol=prediction,
            seed=SEED,
            numTrees=int(p.get("n_estimators", 100)),
            maxDepth=depth,
            numLeaves=leaves,
            stepSize=float(p.get("learning_rate", 0.1)),
            minRows=float(p.get("min_child_weight", p.get("min_child_samples", 1))),
            minGain=float(p.get("gamma", 0.0)),
            l1=float(p.get("reg_alpha", 0.0)),
            l2=float(p.get("reg_lambda", 1.0 if kind == "depthwise" else 0.0)),
            subsample=float(p.get("subsample", 1.0)),
            colsample=float(p.get("colsample_bytree", 1.0)),
        )
        return est, unhonoured
    raise ValueError(f"unknown model kind: {kind}")


# The recipes' models and settings.
BASIC_MODELS = [
    ModelSpec("LinearRegression", "ols"),
    ModelSpec("Ridge", "ridge", {"alpha": 1.0}),
    ModelSpec("RandomForest", "forest", {"n_estimators": 100, "max_depth": 10, "min_samples_split": 5, "max_features": "all"}),
    ModelSpec("XGBoost", "depthwise", {"n_estimators": 100, "max_depth": 6, "learning_rate": 0.1}),
    ModelSpec("LightGBM", "leafwise", {"n_estimators": 100, "max_depth": 6, "learning_rate": 0.1}),
]

IMPROVED_MODELS = [
    ModelSpec("Ridge", "ridge", {"alpha": 0.01}),
    ModelSpec("Lasso", "lasso", {"alpha": 0.01, "max_iter": 10000}),
    ModelSpec("ElasticNet", "elastic_net", {"alpha": 0.01, "l1_ratio": 0.3, "max_iter": 10000}),
    ModelSpec("RandomForest", "forest", {"n_estimators": 300, "max_depth": 20, "max_features": "sqrt"}),
    ModelSpec("GradientBoosting", "gbt", {"n_estimators": 300, "max_depth": 8, "learning_rate": 0.03, "subsample": 0.9}),
    ModelSpec(
        "XGBoost",
        "depthwise",
        {"n_estimators": 500, "max_depth": 8, "learning_rate": 0.03, "min_child_weight": 1, "subsample": 0.9,
         "colsample_bytree": 0.9, "gamma": 0.1, "reg_alpha": 0.1, "reg_lambda": 1},
    ),
    ModelSpec(
        "LightGBM",
        "leafwise",
        {"n_estimators": 500, "max_depth": 10, "learning_rate": 0.03, "min_child_samples": 1, "subsample": 0.9,
         "colsample_bytree": 0.9, "reg_alpha": 0.1, "reg_lambda": 1},
    ),
]

VOTING_MEMBERS = [
    ModelSpec("Ridge", "ridge", {"alpha": 0.01}),
    ModelSpec("Lasso", "lasso", {"alpha": 0.01, "max_iter": 10000}),
    ModelSpec("RandomForest", "forest", {"n_estimators": 200, "max_depth": 15, "max_features": "sqrt"}),
]
VOTING_WEIGHTS = [1.0, 1.0, 2.0]
STACKING_META_ALPHA = 0.1

FAST_MODELS = [
    ModelSpec("Ridge_Fast", "ridge", {"alpha": 0.1}),
    ModelSpec("ElasticNet_Fast", "elastic_net", {"alpha": 0.1, "l1_ratio": 0.3}),
    ModelSpec(
        "XGBoost_Fast",
        "depthwise",
        {"n_estimators": 300, "max_depth": 8, "learning_rate": 0.05, "min_child_weight": 3, "subsample": 0.85,
         "colsample_bytree": 0.85, "gamma": 0.1, "reg_alpha": 0.1, "reg_lambda": 1.5},
    ),
    ModelSpec(
        "LightGBM_Fast",
        "leafwise",
        {"n_estimators": 300, "max_depth": 10, "learning_rate": 0.05, "num_leaves": 50, "min_child_samples": 5,
         "subsample": 0.85, "colsample_bytree": 0.85, "reg_alpha": 0.1, "reg_lambda": 1.5},
    ),
]

FINAL_MODELS = [
    ModelSpec("Ridge_Final", "ridge", {"alpha": 0.1}),
    ModelSpec("ElasticNet_Final", "elastic_net", {"alpha": 0.1, "l1_ratio": 0.3}),
    ModelSpec(
        "RandomForest_Final",
        "forest",
        {"n_estimators": 300, "max_depth": 12, "min_samples_split": 5, "min_samples_leaf": 2, "max_features": "sqrt"},
    ),
    ModelSpec(
        "XGBoost_Final",
        "depthwise",
        {"n_estimators": 500, "max_depth": 8, "learning_rate": 0.02, "min_child_weight": 3, "subsample": 0.85,
         "colsample_bytree": 0.85, "gamma": 0.1, "reg_alpha": 0.1, "reg_lambda": 1.5},
    ),
    ModelSpec(
        "LightGBM_Final",
        "leafwise",
        {"n_estimators": 500, "max_depth": 10, "learning_rate": 0.02, "num_leaves": 50, "min_child_samples": 5,
         "subsample": 0.85, "colsample_bytree": 0.85, "reg_alpha": 0.1, "reg_lambda": 1.5},
    ),
]

# Random-search grids (512 points each) of the tuned recipe.
DEPTHWISE_GRID = {
    "n_estimators": [400, 600],
    "max_depth": [8, 10],
    "learning_rate": [0.02, 0.04],
    "min_child_weight": [1, 3],
    "subsample": [0.85, 0.95],
    "colsample_bytree": [0.85, 0.95],
    "gamma": [0, 0.1],
    "reg_alpha": [0, 0.1],
    "reg_lambda": [1, 1.5],
}
LEAFWISE_GRID = {
    "n_estimators": [400, 600],
    "max_depth": [10, 12],
    "learning_rate": [0.02, 0.04],
    "num_leaves": [50, 70],
    "min_child_samples": [1, 5],
    "subsample": [0.85, 0.95],
    "colsample_bytree": [0.85, 0.95],
    "reg_alpha": [0, 0.1],
    "reg_lambda": [1, 1.5],
}
SEARCH_POINTS = 20
SEARCH_FOLDS = 3
