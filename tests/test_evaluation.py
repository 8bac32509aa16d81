import datetime as dt

import pytest

from smogcast import jobs
from smogcast.operators import features
from smogcast.plans.models import ModelSpec
from smogcast.plans.training import fit_bundle, plain_preprocessing
from smogcast.schema import FEATURE_TABLE_COLUMNS
from tests.helpers import daily_df

START = dt.date(2024, 1, 1)


def test_features_follow_the_lag_and_window_settings(spark):
    daily = daily_df(spark, "A", START, [float(n) for n in range(20)])
    assert features.supervised_features(daily).columns == FEATURE_TABLE_COLUMNS
    row = features.supervised_features(daily, max_lag=14, rolling_windows=(5,)).orderBy("date").first()
    assert (row["date"], row["aqi_lag_14"], row["aqi_roll_mean_5"]) == (START + dt.timedelta(14), 0.0, 11.0)
    assert "aqi_roll_mean_3" not in row


def test_unknown_models_are_refused(spark, scratch):
    with pytest.raises(ValueError, match="RandomForest"):
        jobs.compare_model_forecasts(spark, scratch, ["randomforest", "oracle"])
