import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from smogcast.operators.daily import daily_history
from smogcast.operators.features import supervised_features
from smogcast.plans import history, versions
from smogcast.plans.versions import VersionedTable
from smogcast.streaming import daily_history as stream
from tests.conftest import approx_rows
from tests.helpers import reading, readings_df


def test_stream_equals_batch_and_survives_restart(spark, scratch):
    rows = []
    for d in range(6):
        for h in range(0, 24, 6):
            rows.append(reading("S", f"2024-01-0{d + 1} {h:02d}:00:00", 10.0 + d + h, received=dt.datetime(2024, 1, 1 + d, h)))
    rows.append(reading("S", "2024-01-01 03:00:00", 90.0, received=dt.datetime(2024, 3, 1)))  # arrives two months late
    rows.append(reading("S", "n/a", 90.0))
    df = readings_df(spark, rows)
    src = os.path.join(scratch, "source")
    # Three landing batches in arrival order.
    for i, part in enumerate([df.where(F.col("received_at") < "2024-01-03"), df.where((F.col("received_at") >= "2024-01-03") & (F.col("received_at") < "2024-02-01")), df.where(F.col("received_at") >= "2024-02-01")]):
        part.write.mode("append").parquet(src)
        out = stream.stream_daily_history(spark, src, os.path.join(scratch, "out"))
    assert approx_rows(out.collect()) == approx_rows(daily_history(df).collect())
    again = stream.stream_daily_history(spark, src, os.path.join(scratch, "out"))
    assert approx_rows(again.collect()) == approx_rows(daily_history(df).collect())


def test_a_failed_read_or_a_stopped_update_keeps_the_stored_days(spark, scratch, monkeypatch):
    days = [reading("S", f"2024-01-0{d + 1} 00:00:00", 20.0 + d, received=dt.datetime(2024, 1, 1 + d)) for d in range(5)]
    src, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    readings_df(spark, days).write.parquet(src)
    before = approx_rows(stream.stream_daily_history(spark, src, out).collect())
    readings_df(spark, [reading("S", "2024-01-02 05:00:00", 90.0)]).write.mode("append").parquet(src)

    def fail(*_):
        raise OSError("made up for this test")

    for broken in ("versions", "_commit"):  # reading the stored state, and the last step of an update
        with monkeypatch.context() as patched:
            patched.setattr(VersionedTable, broken, fail)
            with pytest.raises(Exception, match="made up"):
                stream.stream_daily_history(spark, src, out)
        stored = history.history_means(history.stored_history(spark, os.path.join(out, "versions")))
        assert approx_rows(stored.collect()) == before and len(before) == 5
    after = stream.stream_daily_history(spark, src, out)
    assert approx_rows(after.collect()) == approx_rows(daily_history(spark.read.parquet(src)).collect()) != before


def test_a_batch_of_the_stream_does_not_rewrite_the_stored_days(spark, scratch):
    src, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    days = 10
    for d in range(days):
        readings_df(spark, [reading("S", f"2024-01-{d + 1:02d} 00:00:00", 20.0 + d)]).coalesce(1).write.mode("append").parquet(src)
    result = stream.stream_daily_history(spark, src, out)
    assert approx_rows(result.collect()) == approx_rows(daily_history(spark.read.parquet(src)).collect())
    written = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(out, "versions", "data-*"))
    assert days <= written.count() <= 2 * days  # each day once, and the first eight once more when they are merged


def test_additions_count_once_and_a_new_source_starts_anew(spark, scratch, monkeypatch):
    monkeypatch.setattr(versions, "MERGED_AT_ONCE", 2)
    table = history.stored_history(spark, scratch)
    one = history.partials_of(readings_df(spark, [reading("S", "2024-01-01 00:00:00", 20.0)]))
    for number in (0, 1, 1, 2, 0):  # the second 1 and the last 0 are replays
        table.add(one, "a", number)
    assert [r["pm2_5_n"] for r in table.read().collect()] == [3]
    for number in range(3, 9):
        table.add(one, "a", number)
    assert [r["pm2_5_n"] for r in table.read().collect()] == [9]
    assert [r["pm2_5_n"] for r in table.read(3).collect()] == [3]
    table.add(one, "b", 0)
    assert [r["pm2_5_n"] for r in table.read().collect()] == [1]


def test_versions_keep_their_rows_and_untouched_months(spark, scratch):
    first = [reading("S", "2024-01-01 00:00:00", 20.0), reading("S", "2024-02-01 00:00:00", 30.0)]
    table = history.stored_history(spark, scratch)
    assert table.versions() == [] and table.read().count() == 0
    table.update(history.partials_of(readings_df(spark, first)), whole=True)
    history.merge_late_readings(table, readings_df(spark, [reading("S", "2024-02-01 05:00:00", 90.0)]))
    history.merge_late_readings(table, readings_df(spark, []))
    old, new, same = (table.read(v) for v in table.versions())
    assert approx_rows(old.collect()) != approx_rows(new.collect()) == approx_rows(same.collect())
    january = [set(table.read(v, ["2024-01"]).inputFiles()) for v in table.versions()]
    assert january[0] == january[1] == january[2]
    with pytest.raises(RuntimeError, match="another update"):
        table._commit(2, {})


def test_merge_late_readings_equals_full_rebuild(spark, scratch):
    rows = [reading("S", f"2024-01-0{d + 1} 00:00:00", 20.0 + d, received=dt.datetime(2024, 1, 1 + d)) for d in range(5)]
    rows.append(reading("S", "2024-01-02 05:00:00", 80.0, received=dt.datetime(2025, 8, 1)))
    rows.append(reading("T", "2024-01-09 05:00:00", 80.0, received=dt.datetime(2025, 8, 1)))
    df = readings_df(spark, rows)
    merged = history.build_then_merge(spark, df, "2025-07-01 00:00:00", scratch)
    changed = {(r["station"], r["date"]) for r in merged.where("changed").collect()}
    assert changed == {("S", dt.date(2024, 1, 2)), ("T", dt.date(2024, 1, 9))}
    assert approx_rows(merged.drop("changed").collect()) == approx_rows(daily_history(df).collect())
