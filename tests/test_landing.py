import datetime as dt

import pytest

HEADER = "station,pm2_5,pm10,ozone,carbon_monoxide,nitrogen_dioxide,sulphur_dioxide,timestamp,temperature_2m,relative_humidity_2m,pressure_msl,wind_speed_10m,wind_direction_10m,precipitation"


def files(spark, rows):
    return spark.createDataFrame(
        [(p, dt.datetime(2024, 1, 2), len(c), c) for p, c in rows],
        "path string, modified_at timestamp, size_bytes bigint, content string",
    )


def messy(spark):
    # Made-up landing files: reordered columns, CRLF, a semicolon file, bad timestamps, ignored names.
    return files(spark, [
        ("landing/a.csv", HEADER + "\nS1,10.0,20,30,300,10,5,2024-01-01 00:00:00,5,60,1015,3,180,0\nS1,NaN,,30,300,10,5,2024-01-01 01:00:00,5,60,1015,3,180,0\nS1,10.0,20,30,300,10,5,2024-01-01 00:00:00,5,60,1015,3,180,0\n"),
        ("landing/b.csv", "timestamp,extra,pm2_5,station\r\n2024-01-01 02:00:00,9,12.5,S2\r\nn/a,9,13,S2\r\n2024-02-30 00:00:00,9,14,S2"),
        ("landing/c.csv", "station;pm2_5;timestamp\nS3;1;2024-01-01 00:00:00\n"),
        ("landing/d.csv", HEADER + "\n"),
        ("landing/e.CSV", HEADER + "\nS9,1,1,1,1,1,1,2024-01-01 00:00:00,1,1,1,1,1,1\n"),
        ("landing/archive/f.csv", HEADER + "\nS9,1,1,1,1,1,1,2024-01-01 00:00:00,1,1,1,1,1,1\n"),
        ("landing/notes.md", "# notes\n"),
    ])


def test_timestamp_with_a_trailing_newline_is_rejected(spark):
    from smogcast.sources.readings import parse_reading_time

    rows = spark.createDataFrame([("2024-05-03 13:00:00",), ("2024-05-03 13:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_reading_time("t")).collect()] == [False, True]
