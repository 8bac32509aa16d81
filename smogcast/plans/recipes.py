"""The five training recipes: preprocess, split, fit, score, rank and save.

A recipe fixes the test share, the preprocessing (imputation, interactions,
robust scaling, k-best selection, all fitted on training rows only), the
models and the ranking metric. Models of one recipe are fitted concurrently
on one persisted training table; scoring every model on train and test rows
is a single aggregate over the union of their predictions. Bundles are saved
under ``<store>/models/<recipe>/<lower-cased name>_model`` with their
metadata, and the comparison report under ``<store>/models/<recipe>/comparison``.

Scores of the best model and of ranked ensemble members are chosen on test
rows, as the recipes define, so they are optimistic estimates.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.operators import augment, splits, stats
from smogcast.plans import fits
from smogcast.plans import models as M
from smogcast.plans import training as tr
from smogcast.schema import FEATURES, KEY, TARGET

RESULT_COLUMNS = [
    "model_name", "train_rmse", "test_rmse", "train_mae", "test_mae", "train_r2", "test_r2",
    "training_samples", "test_samples", "is_best",
]
CV_COLUMNS = ["cv_r2_mean", "cv_r2_std", "cv_rmse_mean", "cv_rmse_std"]


@dataclass(frozen=True)
class Recipe:
    name: str
    test_fraction: float
    exclude_aqi: bool
    interactions: bool
    scaling: bool
    select: bool
    best_by: str  # "rmse" (lowest) or "r2" (highest)
    skip_failures: bool
    min_training_rows: int | None = None


BASIC = Recipe("basic", 0.2, True, False, False, False, "rmse", False, tr.MIN_TRAINING_ROWS)
IMPROVED = Recipe("improved", 0.15, False, True, True, True, "r2", True, tr.MIN_TRAINING_ROWS)
FAST = Recipe("fast", 0.10, False, True, True, True, "r2", False)
FINAL = Recipe("final", 0.10, False, True, True, True, "r2", False)
TUNED = Recipe("tuned", 0.15, False, True, True, True, "r2", False)
RECIPES = {r.name: r for r in (BASIC, IMPROVED, FAST, FINAL, TUNED)}


def _inputs(recipe: Recipe) -> list[str]:
    return [c for c in FEATURES if not (recipe.exclude_aqi and c == "aqi")]


def _k(recipe: Recipe, pre_candidates: int) -> int | None:
    return stats.k_for_recipe(pre_candidates, recipe.name) if recipe.select else None


def _safe(task, skip: bool):
    def run():
        try:
            return task()
        except Exception:
            if skip:
                return None
            raise

    return run


def score_models(models_: list[tr.FittedModel], train: DataFrame, test: DataFrame) -> dict[str, dict]:
    """Train and test RMSE, MAE and R2 of every model, from one aggregate over all predictions."""
    parts = []
    for m in models_:
        for split_name, rows in (("train", train), ("test", test)):
            parts.append(
                m.bundle.transform(rows).select(
                    F.lit(m.name).alias("model_name"), F.lit(split_name).alias("split"),
                    F.col(TARGET).alias("label"), "prediction",
                )
            )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    metrics = tr.regression_metrics(union, group=("model_name", "split")).collect()
    out: dict[str, dict] = {m.name: {} for m in models_}
    for r in metrics:
        for k in ("rmse", "mae", "r2"):
            out[r["model_name"]][f"{r['split']}_{k}"] = r[k]
    return out


def _best(names: list[str], metrics: dict[str, dict], by: str) -> str | None:
    def key(i_name):
        i, name = i_name
        v = metrics[name].get(f"test_{by}")
        if v is None:
            return (1, 0.0, i)
        return (0, v if by == "rmse" else -v, i)

    ranked = sorted(enumerate(names), key=key)
    return ranked[0][1] if ranked else None


MODELS = {"basic": M.BASIC_MODELS, "improved": M.IMPROVED_MODELS, "fast": M.FAST_MODELS, "final": M.FINAL_MODELS}


def _prepared(features: DataFrame, recipe: Recipe) -> tuple[fits.SplitRows, DataFrame, int, tr.Preprocessing]:
    """The recipe's split rows, its training rows and their number, and the preprocessing fitted on them."""
    data = fits.SplitRows(features, recipe.test_fraction)
    if recipe.min_training_rows is not None:
        tr.require_training_rows(data.n_train, recipe.min_training_rows)
    train = data.train
    if recipe.name == "fast":
        blended = augment.mixup_augment(data.train.drop("position", "split"), 1.5)
        train = blended.select(KEY, "date", *FEATURES, TARGET).persist()
    n_train = train.count() if recipe.name == "fast" else data.n_train
    inputs = _inputs(recipe)
    p = len(inputs) + (6 if recipe.interactions else 0)
    if recipe.name == "basic":
        return data, train, n_train, tr.fit_preprocessing(train, inputs)
    return data, train, n_train, tr.fit_preprocessing(
        train, inputs, recipe.interactions, recipe.scaling, _k(recipe, p)
    )


def train_models(
    spark: SparkSession, features: DataFrame, recipe: Recipe, names: set[str], store: str,
    tuned: dict[str, dict] | None = None,
) -> None:
    """Fit and save single models of a recipe, by their lower-case names, without its other models.

    ``tuned`` holds the settings that an earlier search chose for the tuned recipe's models, so that
    no search runs again; that recipe's ensemble averages its two models. Other ensembles choose
    their members by comparing them, so they need the whole recipe.
    """
    data, train, n_train, pre = _prepared(features, recipe)
    if recipe.name == "tuned":
        specs = [
            M.ModelSpec("XGBoost_Tuned", "depthwise", tuned["xgboost_tuned"]),
            M.ModelSpec("LightGBM_Tuned", "leafwise", tuned["lightgbm_tuned"]),
        ]
    else:
        specs = MODELS[recipe.name]
    whole = "ensemble_tuned" in names
    fitted = fits.run_parallel([
        lambda s=s: tr.fit_bundle(s, pre, train) for s in specs if whole or s.name.lower() in names
    ])
    if whole:
        fitted.append(tr.combine_bundles("Ensemble_Tuned", fitted[:2], [1.0, 1.0], pre))
    missing = names - {f.name.lower() for f in fitted}
    if missing:
        raise ValueError(f"the recipe {recipe.name} has no single model named {', '.join(sorted(missing))}")
    metrics = score_models(fitted, train, data.test)
    for f in fitted:
        _save(spark, store, recipe, f, pre, metrics[f.name], n_train, data.n_test)


def _save(spark, store, recipe: Recipe, f: tr.FittedModel, pre: tr.Preprocessing, metrics: dict, n_train, n_test) -> None:
    tr.save_bundle(spark, f, tr.bundle_path(store, recipe.name, f.name), {
        "model_name": f.name,
        "recipe": recipe.name,
        "feature_names": list(pre.selected),
        "input_features": list(pre.inputs),
        "metrics": metrics,
        "training_samples": int(n_train),
        "test_samples": int(n_test),
        "random_seed": M.SEED,
        "uses_scaling": pre.uses_scaling,
        "uses_feature_selection": pre.uses_selection,
        "unhonoured_settings": f.unhonoured,
    })


def _added_model(name: str, stage: Estimator | Transformer, pre: tr.Preprocessing, train: DataFrame) -> tr.FittedModel:
    """A caller's own regressor behind the recipe's preprocessing; an estimator is fitted first."""
    if isinstance(stage, Estimator):
        stage = stage.fit(PipelineModel(stages=list(pre.stages)).transform(train))
    return tr.FittedModel(name, None, PipelineModel(stages=[*pre.stages, stage]))


def train_recipe(
    spark: SparkSession, features: DataFrame, recipe: Recipe, store: str, threads: int = fits.FIT_THREADS,
    added: Mapping[str, Estimator | Transformer] | None = None,
) -> DataFrame:
    """Run one recipe over the pooled feature table and return its comparison table.

    ``added`` holds further regressors by name. Each reads the assembled column ``training.VECTOR`` or
    the feature columns, learns from ``schema.TARGET`` if it is an estimator, and writes ``prediction``. It is scored,
    ranked and saved like the recipe's models, but joins no ensemble.
    """
    data, train, n_train, pre = _prepared(features, recipe)
    cv: dict[str, dict] = {}
    best_params: dict[str, dict] = {}
    specs = MODELS.get(recipe.name, [])

    tasks = [_safe(lambda s=s: tr.fit_bundle(s, pre, train), recipe.skip_failures) for s in specs]
    if recipe.name == "improved":
        # Both ensembles use the same members, fitted once on all training rows.
        tasks.append(_safe(lambda: fits.out_of_fold_predictions(train, M.VOTING_MEMBERS, pre, 5), True))
        tasks += [_safe(lambda s=s: tr.fit_bundle(s, pre, train), True) for s in M.VOTING_MEMBERS]
    done = fits.run_parallel(tasks, threads)
    fitted = [f for f in done[: len(specs)] if f is not None]
    if recipe.name == "improved":
        held_out, *members = done[len(specs) :]
        if None not in members:
            fitted.append(tr.combine_bundles("VotingEnsemble", members, M.VOTING_WEIGHTS, pre))
            stacked = _safe(lambda: stacking_bundle(pre, members, held_out), True)() if held_out is not None else None
            fitted += [stacked] if stacked is not None else []

    if recipe.name == "final":
        cv = cross_validate_models(specs, pre, train, threads)
    if recipe.name == "tuned":
        for name, kind, grid in (("XGBoost_Tuned", "depthwise", M.DEPTHWISE_GRID), ("LightGBM_Tuned", "leafwise", M.LEAFWISE_GRID)):
            _, best = fits.random_search(spark, train, kind, grid, pre)
            best_params[name] = {k: float(v) for k, v in best.items()}
            fitted.append(tr.fit_bundle(M.ModelSpec(name, kind, best), pre, train))

    metrics = score_models(fitted, train, data.test)
    ensemble_name = {"fast": "Ensemble_Fast", "final": "Ensemble_Final", "tuned": "Ensemble_Tuned"}.get(recipe.name)
    if ensemble_name:
        if recipe.name == "tuned":
            members, weights = fitted[:2], [1.0, 1.0]
        else:
            chosen, weights = fits.top_three([(i, metrics[f.name].get("test_r2")) for i, f in enumerate(fitted)])
            members = [fitted[i] for i in chosen]
        if members:
            ens = tr.combine_bundles(ensemble_name, members, weights, pre)
            ens_metrics = score_models([ens], train, data.test)[ensemble_name]
            if recipe.name != "tuned":
                ens_metrics = {k: v for k, v in ens_metrics.items() if k.startswith("test_")}
            metrics[ensemble_name] = ens_metrics
            fitted.append(ens)

    if added:
        own_models = [_added_model(name, stage, pre, train) for name, stage in added.items()]
        metrics.update(score_models(own_models, train, data.test))
        fitted += own_models

    for name, own in metrics.items():
        own.update(cv.get(name, {}))
        if name in best_params:
            own["best_params"] = best_params[name]
    names = [f.name for f in fitted]
    best = _best(names, metrics, recipe.best_by)
    rows = []
    for f in fitted:
        m = metrics[f.name]
        row = {
            "model_name": f.name,
            **{k: m.get(k) for k in ("train_rmse", "test_rmse", "train_mae", "test_mae", "train_r2", "test_r2")},
            "training_samples": int(n_train),
            "test_samples": int(data.n_test),
            "is_best": f.name == best,
        }
        if recipe.name == "final":
            row.update({c: cv.get(f.name, {}).get(c) for c in CV_COLUMNS})
        if recipe.name == "tuned":
            row["best_params"] = best_params.get(f.name)
        rows.append(row)
        _save(spark, store, recipe, f, pre, m, n_train, data.n_test)
    write_comparison(spark, store, recipe, best, metrics, pre, n_train, data.n_test)
    return result_frame(spark, rows, recipe)


def stacking_bundle(pre: tr.Preprocessing, members: list[tr.FittedModel], held_out: DataFrame) -> tr.FittedModel:
    """Ridge (alpha 0.1) over the members, fitted on their predictions for rows that they had not seen."""
    from pyspark.ml.feature import VectorAssembler

    cols = [f"oof__{m.name}" for m in members]
    meta_in = VectorAssembler(inputCols=cols, outputCol="meta_vec").transform(held_out).select("meta_vec", TARGET).persist()
    est, _ = M.build_estimator(M.ModelSpec("meta", "ridge", {"alpha": M.STACKING_META_ALPHA}), M.label_stats(meta_in, TARGET), "meta_vec", TARGET, "prediction")
    meta = est.fit(meta_in)
    meta_in.unpersist()
    stages = list(pre.stages)
    for m, column in zip(members, cols, strict=True):
        model = m.bundle.stages[-1].copy()
        model.setPredictionCol(column)
        stages.append(model)
    stages += [VectorAssembler(inputCols=cols, outputCol="meta_vec"), meta]
    return tr.FittedModel("StackingEnsemble", None, PipelineModel(stages=stages))


def cross_validate_models(specs, pre: tr.Preprocessing, train: DataFrame, threads: int, k: int = 5) -> dict[str, dict]:
    """Mean and population deviation of fold R2 and RMSE per model over k contiguous folds."""
    folded = splits.contiguous_folds(train, k).persist()
    tasks = [
        (lambda s=s, f=f: (s.name, f, tr.fit_bundle(s, pre, folded.where(F.col("fold") != f))))
        for s in specs for f in range(k)
    ]
    results = fits.run_parallel(tasks, threads)
    parts = []
    for name, f, m in results:
        parts.append(
            m.bundle.transform(folded.where(F.col("fold") == f)).select(
                F.lit(name).alias("model_name"), F.lit(f).alias("fold"), F.col(TARGET).alias("label"), "prediction"
            )
        )
    if not parts:
        return {}
    union = parts[0]
    for p_ in parts[1:]:
        union = union.unionByName(p_)
    per_fold = tr.regression_metrics(union, group=("model_name", "fold"))
    summary = per_fold.groupBy("model_name").agg(
        F.avg("r2").alias("cv_r2_mean"), F.stddev_pop("r2").alias("cv_r2_std"),
        F.avg("rmse").alias("cv_rmse_mean"), F.stddev_pop("rmse").alias("cv_rmse_std"),
    ).collect()
    folded.unpersist()
    return {r["model_name"]: {c: r[c] for c in CV_COLUMNS} for r in summary}


def write_comparison(spark, store, recipe, best, metrics, pre, n_train, n_test) -> None:
    doc = {
        "best_model": best,
        "models": metrics,
        "feature_names": list(pre.selected),
        "training_samples": int(n_train),
        "test_samples": int(n_test),
    }
    spark.createDataFrame([(json.dumps(tr._clean_json(doc)),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(os.path.join(store, "models", recipe.name, "comparison"))


def result_frame(spark: SparkSession, rows: list[dict], recipe: Recipe) -> DataFrame:
    schema = (
        "model_name string, train_rmse double, test_rmse double, train_mae double, test_mae double, "
        "train_r2 double, test_r2 double, training_samples bigint, test_samples bigint, is_best boolean"
    )
    cols = list(RESULT_COLUMNS)
    if recipe.name == "final":
        schema += ", cv_r2_mean double, cv_r2_std double, cv_rmse_mean double, cv_rmse_std double"
        cols += CV_COLUMNS
    if recipe.name == "tuned":
        schema += ", best_params map<string,double>"
        cols += ["best_params"]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, schema)
