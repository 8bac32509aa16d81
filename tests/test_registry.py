import datetime as dt

from smogcast.operators import registry


def runs(spark):
    # Made-up registry rows: a NaN metric, a truncated document, a null document and a re-saved name.
    t = dt.datetime
    rows = [
        (1, "Ridge", "basic", t(2024, 1, 1), "models/basic/ridge_model", '{"model_name": "Ridge", "metrics": {"test_rmse": 10.123456, "test_mae": 8.0, "test_r2": 0.5}}'),
        (2, "RandomForest", "basic", t(2024, 1, 2), "models/basic/randomforest_model", '{"model_name": "RandomForest", "metrics": {"test_rmse": 9.0, "test_r2": NaN}}'),
        (3, "ridge", "basic", t(2024, 2, 1), "models/basic/ridge_model", '{"model_name": "ridge", "metrics": {"test_rmse": 12.0}}'),
        (4, "XGBoost", "basic", t(2024, 2, 2), "models/basic/xgboost_model", '{"model_name": "XGBoost", "metrics": {"test_rm'),
        (5, "A_Fast", "fast", t(2024, 1, 1), "models/fast/a", '{"metrics": {"test_r2": 0.7}}'),
        (6, "B_Fast", "fast", t(2024, 1, 1), "models/fast/b", '{"metrics": {"test_r2": 0.6}}'),
        (7, "Ensemble_Fast", "fast", t(2024, 1, 1), "models/fast/e", '{"metrics": {"test_r2": 0.9}}'),
        (8, "C_Fast", "fast", t(2024, 1, 1), "models/fast/c", None),
    ]
    return spark.createDataFrame(rows, "run_id bigint, model_name string, recipe string, trained_at timestamp, artifact_path string, metadata string")


def test_bundle_choice_and_default(spark):
    req = spark.createDataFrame(
        [(1, " RIDGE "), (2, None), (3, "Prophet"), (1, " RIDGE ")], "request_id bigint, model_name string"
    )
    got = {r["request_id"]: r for r in registry.select_model_bundle(req, runs(spark)).collect()}
    assert got[1]["run_id"] == 3 and got[2]["run_id"] == 2 and got[3]["found"] is False
    assert len(got) == 3
