"""Which of two saved model versions serves."""

import datetime as dt

import pytest

from smogcast.operators.features import supervised_features
from smogcast.plans import promotion
from smogcast.plans.training import TooFewTrainingRowsError
from tests.helpers import daily_df


def test_only_a_better_version_is_promoted(spark, scratch):
    start = dt.date(2024, 1, 1)
    flat = supervised_features(daily_df(spark, "A", start, [50.0] * 150))
    rising = supervised_features(daily_df(spark, "A", start, [50.0 + n % 40 for n in range(150)]))
    with pytest.raises(TooFewTrainingRowsError):
        promotion.train_version(spark, rising.limit(50), scratch)
    assert promotion.served_version(spark, scratch) is None
    poor, good = promotion.train_version(spark, flat, scratch), promotion.train_version(spark, rising, scratch)
    promotion.serve(spark, scratch, poor)
    none = promotion.promote_if_better(spark, scratch, good, rising.limit(0)).collect()
    assert [(r["version"], r["scored_rows"], r["rmse"], r["promoted"]) for r in none] == [
        ("current", 0, None, True), ("retrained", 0, None, False),
    ]
    assert promotion.served_version(spark, scratch) == poor
    found = {r["version"]: r for r in promotion.promote_if_better(spark, scratch, good, rising).collect()}
    assert found["retrained"]["promoted"] and not found["current"]["promoted"]
    assert promotion.served_version(spark, scratch) == good
    # The version that lost is still stored, and serving follows the pointer back to it.
    promotion.serve(spark, scratch, poor)
    bundle, _ = promotion.load_version(spark, scratch, promotion.served_version(spark, scratch))
    assert bundle.transform(rising).first()["prediction"] == pytest.approx(50.0)
