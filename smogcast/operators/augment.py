"""Synthetic feature rows: mixup blends, neighbour (SMOTE-style) blends and noisy copies.

Every draw is a hash of (seed, station, row number, purpose), so results do
not depend on partitioning, retries or executor loss. Synthetic rows are
produced by exploding a per-station count into row numbers and joining the
drawn source rows back on (station, row number): the work is a few equi-joins
on a high-cardinality key, never a per-station loop, and a busy station only
contributes more rows spread over many join keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcast.functions.random import index_below, standard_normal, uniform
from smogcast.schema import FEATURES, KEY, TARGET
from smogcast.workspace import materialize

SEED = 42

META_COLUMNS = [KEY, "seq", "is_synthetic", "source_date_1", "source_date_2", "alpha"]


def number_rows(features: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Originals numbered 1..n per station in date order, with their source columns set."""
    w = Window.partitionBy(*keys).orderBy("date")
    return features.select(
        *keys,
        F.row_number().over(w).cast("int").alias("seq"),
        F.lit(False).alias("is_synthetic"),
        F.col("date").alias("source_date_1"),
        F.lit(None).cast("date").alias("source_date_2"),
        F.lit(None).cast("double").alias("alpha"),
        "date",
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
        F.col(TARGET).cast("double").alias(TARGET),
    )


def _spine(numbered: DataFrame, factor: float, min_rows: int, keys: Sequence[str]) -> DataFrame:
    """One row per synthetic row to create: (station, n, seq) with seq = n+1 .. n+int(factor*n)."""
    counts = numbered.groupBy(*keys).agg(F.max("seq").alias("n"))
    m = F.floor(F.col("n").cast("double") * F.lit(float(factor))).cast("int")
    return (
        counts.where((F.col("n") >= min_rows) & (m > 0))
        .select(*keys, "n", F.explode(F.sequence(F.lit(1), m)).alias("j"))
        .select(*keys, "n", (F.col("n") + F.col("j")).cast("int").alias("seq"))
    )


def _source(numbered: DataFrame, idx: str, prefix: str, keys: Sequence[str]) -> DataFrame:
    return numbered.select(
        *keys,
        F.col("seq").alias(idx),
        F.col("date").alias(f"{prefix}date"),
        *[F.col(c).alias(prefix + c) for c in FEATURES + [TARGET]],
    )


def row_std(cols: Sequence[Column]) -> Column:
    """Population deviation across the given values of one row.

    Built on an array so that each value appears once in the expression; a
    written-out sum of squares would repeat every value once per term.
    """
    arr = F.array(*cols)
    n = F.lit(float(len(cols)))
    mean = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / n
    return F.sqrt(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / n)


def mixup_augment(
    features: DataFrame,
    factor: float = 1.5,
    alpha_range: tuple[float, float] = (0.3, 0.7),
    seed: int = SEED,
    keys: Sequence[str] = (KEY,),
) -> DataFrame:
    """Originals plus int(factor*n) blends (1-a)*row1 + a*row2 of two distinct rows per station.

    Stations with fewer than two rows keep only their originals. The label is
    blended like the features.
    """
    numbered = materialize(number_rows(features, keys))
    spine = _spine(numbered, factor, 2, keys)
    u1 = uniform(seed, *keys, "seq", purpose="mixup:first")
    u2 = uniform(seed, *keys, "seq", purpose="mixup:second")
    ua = uniform(seed, *keys, "seq", purpose="mixup:alpha")
    i1 = index_below(u1, F.col("n")) + 1
    i2 = ((i1 - 1 + 1 + index_below(u2, F.col("n") - 1)) % F.col("n")) + 1
    lo, hi = alpha_range
    draws = spine.select(
        *keys, "seq", i1.alias("_i1"), i2.alias("_i2"), (F.lit(lo) + F.lit(hi - lo) * ua).alias("alpha")
    )
    a = _source(numbered, "_i1", "a__", keys)
    b = _source(numbered, "_i2", "b__", keys)
    joined = draws.join(a, [*keys, "_i1"]).join(b, [*keys, "_i2"])
    alpha = F.col("alpha")
    blend = {c: (F.lit(1.0) - alpha) * F.col("a__" + c) + alpha * F.col("b__" + c) for c in FEATURES + [TARGET]}
    synthetic = joined.select(
        *keys,
        "seq",
        F.lit(True).alias("is_synthetic"),
        F.col("a__date").alias("source_date_1"),
        F.col("b__date").alias("source_date_2"),
        "alpha",
        F.lit(None).cast("date").alias("date"),
        *[blend[c].alias(c) for c in FEATURES + [TARGET]],
    )
    return numbered.unionByName(synthetic)


def noise_augment(
    rows: DataFrame,
    factor: float = 0.5,
    feature_scale: float = 0.02,
    label_scale: float = 0.02,
    seed: int = SEED,
    purpose: str = "noise",
    keys: Sequence[str] = (KEY,),
) -> DataFrame:
    """Rows plus int(factor*n) noisy copies of uniformly drawn rows per station.

    Each feature gets N(0, feature_scale * s_row), s_row the population
    deviation across the copied row's features; the label gets
    N(0, label_scale * s_label), s_label the deviation of the station's labels.
    ``rows`` must carry ``seq`` numbered 1..n per station.
    """
    numbered = materialize(rows)
    label_sd = numbered.groupBy(*keys).agg(F.stddev_pop(TARGET).alias("_sy"), F.max("seq").alias("n"))
    m = F.floor(F.col("n").cast("double") * F.lit(float(factor))).cast("int")
    spine = (
        label_sd.where((F.col("n") >= 1) & (m > 0))
        .select(*keys, "n", "_sy", F.explode(F.sequence(F.lit(1), m)).alias("j"))
        .select(*keys, "n", "_sy", (F.col("n") + F.col("j")).cast("int").alias("seq"))
    )
    u1 = uniform(seed, *keys, "seq", purpose=f"{purpose}:row")
    draws = spine.select(*keys, "seq", "_sy", (index_below(u1, F.col("n")) + 1).alias("_i1"))
    a = _source(numbered, "_i1", "a__", keys)
    joined = draws.join(a, [*keys, "_i1"]).withColumn("_srow", row_std([F.col("a__" + c) for c in FEATURES]))
    s_row = F.col("_srow")
    noisy = {
        c: F.col("a__" + c) + standard_normal(seed, *keys, "seq", purpose=f"{purpose}:{c}") * F.lit(feature_scale) * s_row
        for c in FEATURES
    }
    noisy[TARGET] = F.col("a__" + TARGET) + standard_normal(seed, *keys, "seq", purpose=f"{purpose}:label") * F.lit(
        label_scale
    ) * F.coalesce(F.col("_sy"), F.lit(0.0))
    synthetic = joined.select(
        *keys,
        "seq",
        F.lit(True).alias("is_synthetic"),
        F.col("a__date").alias("source_date_1"),
        F.lit(None).cast("date").alias("source_date_2"),
        F.lit(None).cast("double").alias("alpha"),
        F.lit(None).cast("date").alias("date"),
        *[noisy[c].alias(c) for c in FEATURES + [TARGET]],
    )
    return numbered.unionByName(synthetic)


def smote_augment(
    features: DataFrame,
    neighbours: DataFrame,
    factor: float = 1.5,
    alpha_range: tuple[float, float] = (0.2, 0.8),
    noise_scale: float = 0.01,
    seed: int = SEED,
    keys: Sequence[str] = (KEY,),
) -> DataFrame:
    """Originals plus int(factor*n) blends of a drawn row and one of its nearest neighbours.

    Blends are on unscaled values; the label is the exact blend, and each
    feature then gets N(0, noise_scale * s_row) with s_row the population
    deviation across the blended row's features. ``neighbours`` is the
    output of ``nearest_neighbours`` (station, date, rank, neighbour_date).
    """
    numbered = materialize(number_rows(features, keys))
    spine = _spine(numbered, factor, 2, keys)
    u1 = uniform(seed, *keys, "seq", purpose="smote:row")
    un = uniform(seed, *keys, "seq", purpose="smote:neighbour")
    ua = uniform(seed, *keys, "seq", purpose="smote:alpha")
    lo, hi = alpha_range
    draws = spine.select(
        *keys,
        "seq",
        "n",
        (index_below(u1, F.col("n")) + 1).alias("_i1"),
        un.alias("_un"),
        (F.lit(lo) + F.lit(hi - lo) * ua).alias("alpha"),
    )
    a = _source(numbered, "_i1", "a__", keys)
    nb_count = neighbours.groupBy(*keys, "date").agg(F.max("rank").alias("_k"))
    with_row = draws.join(a, [*keys, "_i1"]).join(
        nb_count.withColumnRenamed("date", "a__date"), [*keys, "a__date"]
    )
    rank = (index_below(F.col("_un"), F.col("_k")) + 1).cast("int")
    picked = with_row.withColumn("_rank", rank).join(
        neighbours.select(*keys, F.col("date").alias("a__date"), F.col("rank").alias("_rank"), "neighbour_date"),
        [*keys, "a__date", "_rank"],
    )
    b = numbered.select(*keys, F.col("date").alias("neighbour_date"), *[F.col(c).alias("b__" + c) for c in FEATURES + [TARGET]])
    joined = picked.join(b, [*keys, "neighbour_date"])
    alpha = F.col("alpha")
    blend = {c: (F.lit(1.0) - alpha) * F.col("a__" + c) + alpha * F.col("b__" + c) for c in FEATURES + [TARGET]}
    staged = materialize(joined.select(
        *keys, "seq", "alpha", F.col("a__date").alias("source_date_1"), F.col("neighbour_date").alias("source_date_2"),
        *[blend[c].alias(c) for c in FEATURES + [TARGET]],
    ))
    staged = staged.withColumn("_srow", row_std([F.col(c) for c in FEATURES]))
    s_row = F.col("_srow")
    synthetic = staged.select(
        *keys,
        "seq",
        F.lit(True).alias("is_synthetic"),
        "source_date_1",
        "source_date_2",
        "alpha",
        F.lit(None).cast("date").alias("date"),
        *[
            (F.col(c) + standard_normal(seed, *keys, "seq", purpose=f"smote:{c}") * F.lit(noise_scale) * s_row).alias(c)
            for c in FEATURES
        ],
        F.col(TARGET),
    )
    return numbered.unionByName(synthetic)


def redate(rows: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Give every row the date first original date + (seq - 1) days of its station."""
    first = rows.where(~F.col("is_synthetic")).groupBy(*keys).agg(F.min("date").alias("_first"))
    return rows.join(first, list(keys)).withColumn(
        "date", F.date_add(F.col("_first"), (F.col("seq") - 1).cast("int"))
    ).drop("_first")
