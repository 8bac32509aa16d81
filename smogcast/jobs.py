"""Runnable jobs over a folder of Parquet tables, one function per query.

Each job takes a session and the folder holding the input tables
(``readings.parquet``, ``stations.parquet``, ``csv_drops.parquet``,
``forecast_requests.parquet``, ``model_runs.parquet``) and returns the
result DataFrame. Jobs that store tables or models write under
``workspace.dataset_root``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast import workspace
from smogcast.operators import augment, counts, neighbours, registry, sensor_quality, serving, splits, stats
from smogcast.operators import daily as daily_ops
from smogcast.operators import features as feat
from smogcast.plans import models
from smogcast.plans import prepare as prep
from smogcast.schema import FEATURES
from smogcast.sources import landing
from smogcast.sources import readings as rsrc


def _readings(spark: SparkSession, tables: str) -> DataFrame:
    return rsrc.load_readings(spark, workspace.table_path(tables, "readings"))


def _out(spark: SparkSession, tables: str, *parts: str) -> str:
    return os.path.join(workspace.dataset_root(spark, tables), *parts)


def clean_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    return rsrc.clean_timestamps(_readings(spark, tables))


def enrich_with_aqi(spark: SparkSession, tables: str) -> DataFrame:
    return daily_ops.reading_aqi(_readings(spark, tables))


def enrich_with_aqi_truncated(spark: SparkSession, tables: str) -> DataFrame:
    return daily_ops.reading_aqi(_readings(spark, tables), truncate=True)


def daily_means(spark: SparkSession, tables: str) -> DataFrame:
    return daily_ops.daily_history(_readings(spark, tables))


def prepare_data(spark: SparkSession, tables: str) -> DataFrame:
    return prep.prepare_data(spark, _readings(spark, tables), _out(spark, tables, "prepared"))


def _daily(spark: SparkSession, tables: str) -> DataFrame:
    return daily_ops.daily_history(_readings(spark, tables))


def _features(spark: SparkSession, tables: str) -> DataFrame:
    return prep.feature_table(_readings(spark, tables))


def interaction_features(spark: SparkSession, tables: str) -> DataFrame:
    from smogcast.schema import INTERACTIONS

    return feat.add_interactions(_features(spark, tables)).select("station", "date", *INTERACTIONS)


def latest_training_form_rows(spark: SparkSession, tables: str) -> DataFrame:
    rows = feat.latest_training_form_rows(_daily(spark, tables))
    return prep.as_feature_rows(rows)


def series_extent(spark: SparkSession, tables: str) -> DataFrame:
    return serving.series_extent(_features(spark, tables))


def history_tail(spark: SparkSession, tables: str) -> DataFrame:
    return serving.history_tail(_features(spark, tables))


def latest_covariates(spark: SparkSession, tables: str) -> DataFrame:
    return serving.latest_covariates(_daily(spark, tables))


def next_step_features(spark: SparkSession, tables: str) -> DataFrame:
    return serving.next_step_features(_features(spark, tables))


def _serving_state(spark: SparkSession, tables: str) -> DataFrame:
    daily = _daily(spark, tables)
    return serving.serving_state(feat.supervised_features(daily), daily)


def future_features(spark: SparkSession, tables: str) -> DataFrame:
    return serving.future_features(_serving_state(spark, tables))


def fallback_features(spark: SparkSession, tables: str) -> DataFrame:
    return serving.future_features(_serving_state(spark, tables), fallback=True)


def chronological_split(spark: SparkSession, tables: str) -> DataFrame:
    return splits.chronological_split(_features(spark, tables), 0.2).select(
        "station", "date", "position", "split"
    )


def contiguous_folds(spark: SparkSession, tables: str) -> DataFrame:
    return splits.contiguous_folds(_features(spark, tables), 5).select("station", "date", "fold")


def dataset_counts(spark: SparkSession, tables: str) -> DataFrame:
    daily = _daily(spark, tables)
    return counts.dataset_counts(spark, daily, feat.supervised_features(daily))


def series_eligibility(spark: SparkSession, tables: str) -> DataFrame:
    daily = _daily(spark, tables)
    stations = spark.read.parquet(workspace.table_path(tables, "stations"))
    return counts.series_eligibility(daily, feat.supervised_features(daily), stations)


def median_impute(spark: SparkSession, tables: str) -> DataFrame:
    from smogcast.schema import DAILY_MEANS

    return stats.median_impute(_daily(spark, tables), DAILY_MEANS)


def _scaled_features(spark: SparkSession, tables: str, approximate: bool) -> DataFrame:
    from smogcast.functions.maps import feature_map
    from smogcast.schema import FEATURES

    features = _features(spark, tables)
    scaling = stats.fit_robust_scaling(features, FEATURES, approximate=approximate)
    return scaling.apply(features).select("station", "date", feature_map(FEATURES).alias("features"))


def robust_scale(spark: SparkSession, tables: str) -> DataFrame:
    return _scaled_features(spark, tables, approximate=False)


def robust_scale_approx(spark: SparkSession, tables: str) -> DataFrame:
    return _scaled_features(spark, tables, approximate=True)


def f_regression_scores(spark: SparkSession, tables: str) -> DataFrame:
    from smogcast.schema import FEATURES_WITH_INTERACTIONS

    rows = feat.add_interactions(_features(spark, tables))
    return stats.f_regression_scores(rows, FEATURES_WITH_INTERACTIONS)


def select_k_best(spark: SparkSession, tables: str) -> DataFrame:
    from smogcast.schema import FEATURES_WITH_INTERACTIONS

    k = stats.k_for_recipe(len(FEATURES_WITH_INTERACTIONS), "improved")
    return stats.select_k_best(f_regression_scores(spark, tables), k)


def _runs(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(workspace.table_path(tables, "model_runs"))


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(workspace.table_path(tables, "forecast_requests"))


def model_report(spark: SparkSession, tables: str) -> DataFrame:
    return registry.model_report(_runs(spark, tables))


def model_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    return registry.model_leaderboard(_runs(spark, tables))


def top_members(spark: SparkSession, tables: str) -> DataFrame:
    return registry.top_members(_runs(spark, tables))


def select_model_bundle(spark: SparkSession, tables: str) -> DataFrame:
    return registry.select_model_bundle(_requests(spark, tables), _runs(spark, tables))


def _drops(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(workspace.table_path(tables, "csv_drops"))


def read_measurements(spark: SparkSession, tables: str) -> DataFrame:
    files = _drops(spark, tables)
    landing.require_files(files)
    return landing.read_measurements(files)


def quarantined_lines(spark: SparkSession, tables: str) -> DataFrame:
    return landing.quarantined_lines(_drops(spark, tables))


def land_measurement_files(spark: SparkSession, tables: str) -> DataFrame:
    return landing.land_measurement_files(spark, _drops(spark, tables), _out(spark, tables, "landing"))


# Received-at cut-off separating the initial history build from the late rows merged in.
LATE_CUTOFF = "2025-07-01 00:00:00"


def merge_late_readings(spark: SparkSession, tables: str) -> DataFrame:
    from smogcast.plans import history

    return history.build_then_merge(spark, _readings(spark, tables), LATE_CUTOFF, _out(spark, tables, "merge_late"))


def history_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Four states of the stored daily history, as successive updates left them."""
    from smogcast.plans import history

    return history.history_versions(
        spark, _readings(spark, tables), history.VERSION_CUTOFFS, _out(spark, tables, "history_versions")
    )


def refresh_features(spark: SparkSession, tables: str) -> DataFrame:
    """Features built from the readings known at the cut-off, then brought up to date with the later ones."""
    from smogcast.plans import refresh

    readings, store = _readings(spark, tables), _out(spark, tables, "refresh")
    is_late = F.col("received_at") >= F.lit(LATE_CUTOFF).cast("timestamp")
    refresh.build(spark, readings.where(~is_late), store)
    return refresh.refresh_features(spark, readings, readings.where(is_late), store)


def stream_daily_history(spark: SparkSession, tables: str) -> DataFrame:
    from smogcast.streaming import daily_history as stream

    return stream.stream_daily_history(
        spark, workspace.table_path(tables, "readings"), _out(spark, tables, "stream_history")
    )


def _prepared_root(spark: SparkSession, tables: str) -> str:
    """Prepared tables for the current readings, built once per input version and then reused.

    Jobs that need the feature table share one stored copy instead of each
    recomputing it or overwriting files another job's DataFrame still reads.
    """
    readings_path = workspace.table_path(tables, "readings")
    root = _out(spark, tables, "cache", workspace.fingerprint(spark, readings_path))
    if not workspace.exists(spark, os.path.join(root, prep.FEATURE_TABLE, "_SUCCESS")):
        prep.prepare_data(spark, _readings(spark, tables), root)
    return root


def _stored_features(spark: SparkSession, tables: str) -> DataFrame:
    return prep.read_features(spark, _prepared_root(spark, tables))


def _stored_history(spark: SparkSession, tables: str) -> DataFrame:
    return prep.read_history(spark, _prepared_root(spark, tables))


def _fit_query(spark: SparkSession, tables: str, spec, min_rows=None, save: str | None = None) -> DataFrame:
    from smogcast.plans import fits
    from smogcast.plans import training as tr

    fitted, preds, data = fits.fit_single(_stored_features(spark, tables), spec, 0.2, min_rows)
    if save:
        metrics = tr.metrics_dict(tr.regression_metrics(preds))
        tr.save_bundle(
            spark,
            fitted,
            tr.bundle_path(_out(spark, tables), "fits", save),
            {
                "model_name": spec.name,
                "feature_names": list(FEATURES),
                "metrics": metrics,
                "training_samples": data.n_train,
                "test_samples": data.n_test,
                "random_seed": 42,
                "params": spec.params,
                "unhonoured_settings": fitted.unhonoured,
            },
        )
    return preds.select(*fits.PREDICTION_COLUMNS)


def fit_ols(spark: SparkSession, tables: str) -> DataFrame:
    return _fit_query(spark, tables, models.ModelSpec("LinearRegression", "ols"), min_rows=90)


def fit_ridge(spark: SparkSession, tables: str) -> DataFrame:
    return _fit_query(spark, tables, models.ModelSpec("Ridge", "ridge", {"alpha": 1.0}))


def fit_lasso(spark: SparkSession, tables: str) -> DataFrame:
    return _fit_query(spark, tables, models.ModelSpec("Lasso", "lasso", {"alpha": 0.01, "max_iter": 10000}))


def fit_elastic_net(spark: SparkSession, tables: str) -> DataFrame:
    return _fit_query(spark, tables, models.ModelSpec("ElasticNet", "elastic_net", {"alpha": 0.1, "l1_ratio": 0.3}))


def fit_random_forest(spark: SparkSession, tables: str) -> DataFrame:
    return _fit_query(spark, tables, models.BASIC_MODELS[2])


def fit_gradient_boosting(spark: SparkSession, tables: str) -> DataFrame:
    return _fit_query(spark, tables, models.IMPROVED_MODELS[4])


def fit_boosted_depthwise(spark: SparkSession, tables: str) -> DataFrame:
    return _fit_query(spark, tables, models.BASIC_MODELS[3], save="XGBoost")


def fit_boosted_leafwise(spark: SparkSession, tables: str) -> DataFrame:
    return _fit_query(spark, tables, models.BASIC_MODELS[4], save="LightGBM")


def voting_ensemble(spark: SparkSession, tables: str) -> DataFrame:
    from smogcast.plans import fits

    return fits.voting_ensemble(_stored_features(spark, tables), 0.2)


def stacking_ensemble(spark: SparkSession, tables: str) -> DataFrame:
    from smogcast.plans import fits

    return fits.stacking_ensemble(_stored_features(spark, tables), 0.2).select(*fits.PREDICTION_COLUMNS)


def ranked_ensemble(spark: SparkSession, tables: str) -> DataFrame:
    from smogcast.plans import fits

    return fits.ranked_ensemble(_stored_features(spark, tables), models.FAST_MODELS, 0.2)


def cross_validate(spark: SparkSession, tables: str) -> DataFrame:
    from smogcast.plans import fits

    spec = models.ModelSpec("Ridge", "ridge", {"alpha": 0.1})
    return fits.cross_validate(_stored_features(spark, tables), spec, 0.2, 5)


def regression_metrics(spark: SparkSession, tables: str) -> DataFrame:
    from smogcast.plans import training as tr

    preds = fit_ridge(spark, tables)
    return tr.regression_metrics(preds).select("split", F.col("rows").cast("long").alias("rows"), "rmse", "mae", "r2")


def random_search(spark: SparkSession, tables: str) -> DataFrame:
    from smogcast.plans import fits
    from smogcast.plans import training as tr

    data = fits.SplitRows(_stored_features(spark, tables), 0.2)
    pre = tr.plain_preprocessing(FEATURES)
    table, best = fits.random_search(spark, data.train, "depthwise", models.DEPTHWISE_GRID, pre)
    refit = tr.fit_bundle(models.ModelSpec("XGBoost_Search", "depthwise", best), pre, data.train)
    preds = fits.predictions_of(refit, data.rows)
    tr.save_bundle(
        spark,
        refit,
        tr.bundle_path(_out(spark, tables), "search", "XGBoost_Search"),
        {
            "model_name": "XGBoost_Search",
            "feature_names": list(FEATURES),
            "metrics": dict(tr.metrics_dict(tr.regression_metrics(preds)), best_params={k: float(v) for k, v in best.items()}),
            "training_samples": data.n_train,
            "test_samples": data.n_test,
            "random_seed": 42,
            "unhonoured_settings": refit.unhonoured,
        },
    )
    return table


AUGMENT_COLUMNS = ["station", "seq", "is_synthetic", "source_date_1", "source_date_2", "alpha"]


def _as_augmented_rows(rows: DataFrame) -> DataFrame:
    from smogcast.functions.maps import feature_map
    from smogcast.schema import TARGET

    return rows.select(*AUGMENT_COLUMNS, feature_map(FEATURES).alias("features"), TARGET)


def mixup_augment(spark: SparkSession, tables: str) -> DataFrame:
    return _as_augmented_rows(augment.mixup_augment(_features(spark, tables), 1.5))


def noise_augment(spark: SparkSession, tables: str) -> DataFrame:
    numbered = augment.number_rows(_features(spark, tables))
    return _as_augmented_rows(augment.noise_augment(numbered, 0.5))


def _scaled_wide(features: DataFrame) -> DataFrame:
    scaling = stats.fit_robust_scaling(features, FEATURES)
    return scaling.apply(features)


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    features = _stored_features(spark, tables)
    return neighbours.nearest_neighbours(_scaled_wide(features), FEATURES)


def _smote_rows(spark: SparkSession, tables: str) -> DataFrame:
    features = _stored_features(spark, tables)
    # Both the number of a row's neighbours and the drawn one are looked up: search once.
    nn = workspace.materialize(neighbours.nearest_neighbours(_scaled_wide(features), FEATURES))
    return augment.smote_augment(features, nn, 1.5)


def smote_augment(spark: SparkSession, tables: str) -> DataFrame:
    return _as_augmented_rows(_smote_rows(spark, tables))


def augment_training_data(spark: SparkSession, tables: str) -> DataFrame:
    """Neighbour blends, then noisy copies at 0.3, re-dated and written; returns the written table."""
    from smogcast.functions.maps import feature_map
    from smogcast.schema import TARGET

    smote = _smote_rows(spark, tables)
    noisy = augment.noise_augment(smote, 0.3, purpose="noise")
    dated = augment.redate(noisy)
    path = _out(spark, tables, "augmented")
    dated.select("station", "seq", "is_synthetic", *FEATURES, TARGET, "date").write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select("station", "seq", "date", "is_synthetic", feature_map(FEATURES).alias("features"), TARGET)


def _train(spark: SparkSession, tables: str, name: str) -> DataFrame:
    from smogcast.plans import recipes

    return recipes.train_recipe(spark, _stored_features(spark, tables), recipes.RECIPES[name], _out(spark, tables))


def train_basic(spark: SparkSession, tables: str) -> DataFrame:
    return _train(spark, tables, "basic")


def train_improved(spark: SparkSession, tables: str) -> DataFrame:
    return _train(spark, tables, "improved")


def train_fast(spark: SparkSession, tables: str) -> DataFrame:
    return _train(spark, tables, "fast")


def train_final(spark: SparkSession, tables: str) -> DataFrame:
    return _train(spark, tables, "final")


def train_tuned(spark: SparkSession, tables: str) -> DataFrame:
    return _train(spark, tables, "tuned")


def build_and_train(spark: SparkSession, tables: str) -> DataFrame:
    """Write the daily history and feature tables, then train and save the basic recipe on them."""
    from smogcast.plans import recipes

    prepare_data(spark, tables)
    features = prep.read_features(spark, _out(spark, tables, "prepared"))
    return recipes.train_recipe(spark, features, recipes.BASIC, _out(spark, tables))


def _store(spark: SparkSession, tables: str) -> str:
    return _out(spark, tables)


def _ensure_bundles(spark: SparkSession, tables: str, artifacts: list[str]) -> dict[str, str]:
    """Locations of saved bundles by artifact path; those not saved yet are trained first, and no others.

    An artifact path reads ``models/<recipe>/<model>_model``. A model that cannot be trained is an error.
    """
    from smogcast.plans import recipes, training as tr

    store = _store(spark, tables)
    paths = {a: tr.artifact_location(store, a) for a in artifacts}
    missing: dict[str, set[str]] = {}
    for artifact, path in paths.items():
        if not tr.bundle_exists(spark, path):
            recipe, model = artifact.split("/")[-2:]
            missing.setdefault(recipe, set()).add(model.removesuffix("_model"))
    features = _stored_features(spark, tables) if missing else None
    for recipe, names in missing.items():
        if recipe != "tuned" and any("ensemble" in n for n in names):
            _train(spark, tables, recipe)
        else:
            tuned = _tuned_settings(spark, tables) if recipe == "tuned" else None
            recipes.train_models(spark, features, recipes.RECIPES[recipe], names, store, tuned)
    for artifact, path in paths.items():
        if not tr.bundle_exists(spark, path):
            raise FileNotFoundError(f"training saved no bundle at {artifact}")
    return paths


def _tuned_settings(spark: SparkSession, tables: str) -> dict[str, dict]:
    """The latest settings that a search chose for each tuned model, from the registry of runs."""
    from smogcast.sources.model_runs import latest_valid_runs

    runs = latest_valid_runs(_runs(spark, tables)).where("recipe = 'tuned' and meta.metrics.best_params is not null")
    rows = runs.select(F.lower("model_name").alias("name"), "meta.metrics.best_params").collect()
    return {r["name"]: dict(r["best_params"]) for r in rows}


def _run_names(spark: SparkSession, tables: str, run_id: int) -> tuple[str, list[str]]:
    """Recipe and recorded feature names of one run (a short list of names)."""
    from smogcast.sources.model_runs import parse_metadata

    row = parse_metadata(_runs(spark, tables)).where(F.col("run_id") == run_id).select(
        "recipe", F.when(F.col("valid"), F.col("meta.feature_names")).alias("names")
    ).first()
    return row["recipe"], list(row["names"] or [])


def _state(spark: SparkSession, tables: str, features: DataFrame) -> DataFrame:
    return serving.serving_state(features, _stored_history(spark, tables))


def forecast_next_days(
    spark: SparkSession, tables: str, artifact: str = "models/basic/randomforest_model", days: int = 3
) -> DataFrame:
    """Forecast every station ``days`` days ahead with a saved model, which is trained first if it is missing."""
    from smogcast.plans import forecast, training as tr

    features = _stored_features(spark, tables)
    path = _ensure_bundles(spark, tables, [artifact])[artifact]
    bundle, meta = tr.load_bundle(spark, path)
    return forecast.forecast_next_days(_state(spark, tables, features), bundle, meta["model_name"], days)


def forecast_summary(spark: SparkSession, tables: str) -> DataFrame:
    from smogcast.plans import forecast

    return forecast.forecast_summary(forecast_next_days(spark, tables)).select(
        "station", "current_aqi", "max_aqi", "mean_aqi", "label"
    )


def feature_window(spark: SparkSession, tables: str) -> DataFrame:
    from smogcast.plans import forecast

    features = _stored_features(spark, tables)
    return forecast.feature_window(_requests(spark, tables), features, _state(spark, tables, features))


def _latest_names(spark: SparkSession, tables: str, model_name: str) -> list[str]:
    from smogcast.sources.model_runs import latest_valid_runs

    runs = latest_valid_runs(_runs(spark, tables)).where(F.col("model_name") == model_name)
    row = runs.orderBy(F.col("trained_at").desc(), F.col("run_id").desc()).select("meta.feature_names").first()
    return list(row[0] or []) if row else []


def align_features(spark: SparkSession, tables: str) -> DataFrame:
    from smogcast.plans import forecast

    features = feat.add_interactions(_stored_features(spark, tables))
    daily = _stored_history(spark, tables)
    return forecast.align_features(features, daily, _latest_names(spark, tables, "ensemble_fast"))


def batch_predict(spark: SparkSession, tables: str) -> DataFrame:
    """Score every stored feature row with the bundle chosen for the name 'RandomForest'."""
    from smogcast.plans import forecast, training as tr

    lookup = registry.bundle_lookup(_runs(spark, tables)).where(F.col("key") == "randomforest").first()
    if lookup is None:
        raise FileNotFoundError("no saved run is named RandomForest")
    run = lookup["r"]
    _, names = _run_names(spark, tables, run["run_id"])
    path = _ensure_bundles(spark, tables, [run["artifact_path"]])[run["artifact_path"]]
    bundle, meta = tr.load_bundle(spark, path)
    features = feat.add_interactions(_stored_features(spark, tables))
    daily = _stored_history(spark, tables)
    scored = forecast.score_aligned(features, daily, bundle, names, meta.get("input_features", FEATURES))
    return scored.select("station", "date", F.col("prediction").alias("AQI_Predicted"))


def serve_forecast_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Score each distinct request's feature window with its requested bundle, loaded once per bundle."""
    from pyspark.sql import Window

    from smogcast.functions.maps import explode_feature_map
    from smogcast.plans import forecast, training as tr
    from smogcast.schema import SERVING_FEATURES

    requests = _requests(spark, tables)
    features = _stored_features(spark, tables)
    # Each requested model scores its part of the window: build it once.
    window = workspace.materialize(forecast.feature_window(requests, features, _state(spark, tables, features)))
    chosen = registry.select_model_bundle(requests, _runs(spark, tables)).where("found")
    artifacts = chosen.select("run_id", "model_name", "artifact_path").distinct().collect()
    daily = _stored_history(spark, tables)
    paths = _ensure_bundles(spark, tables, [a["artifact_path"] for a in artifacts])
    parts = []
    for a in artifacts:
        _, names = _run_names(spark, tables, a["run_id"])
        bundle, meta = tr.load_bundle(spark, paths[a["artifact_path"]])
        ids = chosen.where(F.col("run_id") == a["run_id"]).select("request_id")
        rows = explode_feature_map(window.join(ids, "request_id", "left_semi"), SERVING_FEATURES)
        scored = forecast.score_aligned(
            rows, daily, bundle, names, meta.get("input_features", FEATURES),
            keep=("request_id", "station", "date", "is_future"),
        )
        parts.append(scored.withColumn("model_name", F.lit(a["model_name"])))
    if not parts:
        return spark.createDataFrame(
            [],
            "request_id bigint, station string, date date, is_future boolean, model_name string, prediction double, "
            "label string, current_aqi double, max_aqi double, mean_aqi double",
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("request_id")
    return out.select(
        "request_id", "station", "date", "is_future", "model_name", "prediction",
        forecast.aqi_label(F.col("prediction")).alias("label"),
        F.min_by("prediction", "date").over(w).alias("current_aqi"),
        F.max("prediction").over(w).alias("max_aqi"),
        F.avg("prediction").over(w).alias("mean_aqi"),
    )


def similar_days_across_stations(spark: SparkSession, tables: str) -> DataFrame:
    features = _stored_features(spark, tables)
    return neighbours.similar_days_across_stations(_scaled_wide(features), FEATURES)


def sensor_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    return sensor_quality.sensor_quality_report(_readings(spark, tables))


def hazard_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Spells of predicted hazardous air on the test days; written, replacing those of an earlier run."""
    from smogcast.plans import evaluation

    path = _out(spark, tables, "hazard_alerts")
    test = fit_random_forest(spark, tables).where("split = 'test'")
    evaluation.hazard_episodes(test).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def train_with_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """The basic recipe with a model that repeats today's AQI; ``skill`` is what a model gains on it."""
    from smogcast.plans import evaluation, recipes

    name = "Persistence"
    scores = recipes.train_recipe(
        spark, _stored_features(spark, tables), recipes.BASIC, _out(spark, tables, "with_baseline"),
        added={name: evaluation.persistence()},
    )
    baseline = scores.where(F.col("model_name") == name).first()["test_rmse"]
    return scores.withColumn("skill", 1 - F.try_divide("test_rmse", F.lit(baseline)))


def compare_feature_settings(spark: SparkSession, tables: str) -> DataFrame:
    from smogcast.plans import evaluation

    return evaluation.compare_feature_settings(
        spark, _stored_history(spark, tables), lags=(3, 7, 14), windows=((3, 7), (3, 7, 14))
    )


def compare_model_forecasts(
    spark: SparkSession, tables: str, names: list[str] | None = None, days: int = 7
) -> DataFrame:
    """Forecasts of the basic recipe's models, all or those named in any case, side by side."""
    from smogcast.plans import evaluation, training as tr

    saved = {m.name.lower(): m.name for m in models.BASIC_MODELS}
    asked = [n.lower() for n in names] if names else list(saved)
    unknown = sorted(set(asked) - set(saved))
    if unknown:
        raise ValueError(f"no model is named {', '.join(unknown)}; there are {', '.join(saved.values())}")
    paths = _ensure_bundles(spark, tables, [f"models/basic/{n}_model" for n in asked])
    bundles = {saved[n]: tr.load_bundle(spark, path)[0] for n, path in zip(asked, paths.values(), strict=True)}
    state = workspace.materialize(_state(spark, tables, _stored_features(spark, tables)))
    return evaluation.compare_forecasts(state, bundles, days)


def forecast_accuracy_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Errors of three-day forecasts replayed from every test day, with only what was known on that day."""
    from smogcast.plans import evaluation, forecast, training as tr

    artifact = "models/basic/randomforest_model"
    bundle, meta = tr.load_bundle(spark, _ensure_bundles(spark, tables, [artifact])[artifact])
    daily = _stored_history(spark, tables)
    states = workspace.materialize(evaluation.states_in_the_past(_stored_features(spark, tables), daily))
    return evaluation.forecast_errors(forecast.forecast_next_days(states, bundle, meta["model_name"]), daily)


def forecast_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Three-day forecasts for cities: all readings of a city's registered stations form one series."""
    from smogcast.plans import forecast, recipes, training as tr

    stations = spark.read.parquet(workspace.table_path(tables, "stations"))
    # A trimmed code holds no line break at its end, so the first one parts code and city.
    city = F.concat(F.upper(F.trim("country_code")), F.lit("\n"), F.lower(F.trim("city")))
    readings = (
        _readings(spark, tables).join(stations.select("station", city.alias("_city")), "station")
        .withColumn("station", F.col("_city")).drop("_city")
    )
    store = _out(spark, tables, "cities")
    prep.prepare_data(spark, readings, store)
    features, daily = prep.read_features(spark, store), prep.read_history(spark, store)
    recipes.train_models(spark, features, recipes.BASIC, {"randomforest"}, store)
    bundle, meta = tr.load_bundle(spark, tr.bundle_path(store, "basic", "RandomForest"))
    predicted = forecast.forecast_next_days(serving.serving_state(features, daily), bundle, meta["model_name"])
    latest = features.groupBy("station").agg(F.max_by("aqi", "date").alias("latest_aqi"))
    part = F.split("station", "\n", 2)
    return predicted.join(latest, "station").select(
        part[0].alias("country_code"), part[1].alias("city"), "step", "date", "latest_aqi", "prediction"
    )


def walk_forward_validation(spark: SparkSession, tables: str) -> DataFrame:
    """The basic recipe's models scored on five successive periods, each trained on earlier days only."""
    from smogcast.plans import evaluation

    inputs = [c for c in FEATURES if c != "aqi"]
    return evaluation.walk_forward_validation(
        _stored_features(spark, tables), _stored_history(spark, tables), models.BASIC_MODELS, inputs
    )


def explain_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """What each feature adds to each prediction of the ridge model; the features' importance is written."""
    from smogcast.plans import evaluation, fits

    fitted, _, data = fits.fit_single(_stored_features(spark, tables), models.BASIC_MODELS[1])
    explained = evaluation.explain_linear(fitted, data.rows, FEATURES)
    evaluation.feature_importance(explained, FEATURES).coalesce(1).write.mode("overwrite").parquet(
        _out(spark, tables, "feature_importance")
    )
    return explained


def retrain_and_promote(spark: SparkSession, tables: str) -> DataFrame:
    """A forest from the readings known at the cut-off serves until one from all readings beats it on later days."""
    from smogcast.plans import promotion, training as tr

    store = _out(spark, tables, "promotion")
    known = _readings(spark, tables).where(F.col("received_at") < F.lit(LATE_CUTOFF).cast("timestamp"))
    prep.prepare_data(spark, known, os.path.join(store, "known"))
    earlier = prep.read_features(spark, os.path.join(store, "known"))
    promotion.serve(spark, store, promotion.train_version(spark, earlier, store))
    features = _stored_features(spark, tables)
    retrained = promotion.train_version(spark, features, store)
    recent = tr.split_rows(features, 0.2).where(
        (F.col("split") == "test") & (F.col("date") >= F.lit(LATE_CUTOFF).cast("date"))
    )
    return promotion.promote_if_better(spark, store, retrained, recent)
