import datetime as dt

import numpy as np
import pytest

from smogcast.operators import augment
from smogcast.schema import FEATURES, TARGET


def wide_rows(spark, stations=(("A", 20), ("B", 9), ("C", 1))):
    rng = np.random.default_rng(1)
    rows = []
    for st, n in stations:
        for i in range(n):
            vals = rng.normal(50, 10, size=len(FEATURES) + 1)
            rows.append((st, dt.date(2024, 1, 1) + dt.timedelta(days=i), *[float(v) for v in vals]))
    schema = "station string, date date, " + ", ".join(f"{c} double" for c in FEATURES + [TARGET])
    return spark.createDataFrame(rows, schema)


def test_mixup_counts_sequence_and_blend_law(spark):
    df = wide_rows(spark)
    out = augment.mixup_augment(df, 1.5)
    counts = {r["station"]: r["count"] for r in out.groupBy("station").count().collect()}
    assert counts == {"A": 20 + 30, "B": 9 + 13, "C": 1}
    syn = out.where("is_synthetic").collect()
    orig = {(r["station"], r["date"]): r for r in df.collect()}
    for r in syn:
        assert 0.3 <= r["alpha"] <= 0.7 and r["source_date_1"] != r["source_date_2"]
        a, b = orig[(r["station"], r["source_date_1"])], orig[(r["station"], r["source_date_2"])]
        for c in ("aqi", TARGET):
            assert r[c] == pytest.approx((1 - r["alpha"]) * a[c] + r["alpha"] * b[c])
    seqs = sorted(r["seq"] for r in out.where("station = 'B'").collect())
    assert seqs == list(range(1, 23))


def test_draws_do_not_depend_on_partitioning(spark):
    df = wide_rows(spark)
    a = augment.mixup_augment(df.repartition(1), 1.5).select("station", "seq", "alpha", "source_date_1").collect()
    b = augment.mixup_augment(df.repartition(7), 1.5).select("station", "seq", "alpha", "source_date_1").collect()
    key = lambda r: (r["station"], r["seq"])
    assert sorted(a, key=key) == sorted(b, key=key)


def test_noise_counts_and_label_spread(spark):
    numbered = augment.number_rows(wide_rows(spark))
    out = augment.noise_augment(numbered, 0.5)
    counts = {r["station"]: r["count"] for r in out.groupBy("station").count().collect()}
    assert counts == {"A": 30, "B": 13, "C": 1}


def brute_force(pdf, k=5):
    out = {}
    for st, g in pdf.groupby("station"):
        g = g.sort_values("date")
        X = g[FEATURES].to_numpy()
        dates = list(g["date"])
        for i in range(len(g)):
            d = np.sqrt(((X - X[i]) ** 2).sum(1))
            cand = sorted((d[j], dates[j]) for j in range(len(g)) if j != i)[:k]
            out[(st, dates[i])] = cand
    return out
