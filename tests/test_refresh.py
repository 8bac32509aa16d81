"""Refreshing stored features after late readings, held against a full build."""

import datetime as dt

from smogcast.plans import prepare, refresh
from tests.conftest import approx_rows
from tests.helpers import reading, readings_df

LATE = dt.datetime(2025, 8, 1)


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def made_up_readings(spark):
    rows = [reading(s, f"{day(n)} 00:00:00", 10.0 + 3 * n % 17) for s in ("A", "B") for n in range(75) if (s, n) != ("A", 30)]
    # Late: a missing day of A, another value on a known day of A, and an equal value, which changes no mean.
    rows.append(reading("A", f"{day(30)} 00:00:00", 50.0, received=LATE))
    rows.append(reading("A", f"{day(60)} 05:00:00", 90.0, received=LATE))
    rows.append(reading("B", f"{day(40)} 05:00:00", 10.0 + 3 * 40 % 17, received=LATE))
    return readings_df(spark, rows)


def test_refreshed_table_equals_a_full_build(spark, scratch):
    readings = made_up_readings(spark)
    late = readings.where(readings.received_at >= LATE)
    refresh.build(spark, readings.where(readings.received_at < LATE), scratch)
    table = refresh.stored_features(spark, scratch)
    found = refresh.refresh_features(spark, readings, late, scratch).collect()
    full = prepare.as_feature_rows(prepare.feature_table(readings))
    assert approx_rows(r[:4] for r in found) == approx_rows(full.collect())
    changes = {(r["station"], r["date"]): r["change"] for r in found if r["change"] != "unchanged"}
    updated = [*range(29, 38), *range(59, 68)]
    assert changes == {("A", day(n)): "added" if n == 30 else "updated" for n in updated}
    # The same readings again change nothing, and so add no version.
    assert refresh.refresh_features(spark, readings, late, scratch).where("change <> 'unchanged'").count() == 0
    assert len(table.versions()) == 2


def test_rows_that_lose_a_value_leave_and_other_months_stay(spark, scratch):
    rows = [reading("A", f"{day(n)} 00:00:00", 10.0 + n) for n in range(75)]
    # A late day without PM2.5 stands between known days, so that the rows around it are no longer complete.
    gap = [r for r in rows if r[8] != f"{day(50)} 00:00:00"]
    late = readings_df(spark, [reading("A", f"{day(50)} 00:00:00", None, received=LATE)])
    readings = readings_df(spark, gap)
    refresh.build(spark, readings, scratch)
    table = refresh.stored_features(spark, scratch)
    january = set(table.read(months=["2024-01"]).inputFiles())
    found = refresh.refresh_features(spark, readings.unionByName(late), late, scratch)
    full = prepare.as_feature_rows(prepare.feature_table(readings.unionByName(late)))
    assert approx_rows(r[:4] for r in found.where("change <> 'removed'").collect()) == approx_rows(full.collect())
    removed = found.where("change = 'removed'").collect()
    assert {r["date"] for r in removed} >= {day(49), day(51)} and {r["features"] for r in removed} == {None}
    assert set(table.read(months=["2024-01"]).inputFiles()) == january
