"""Single models, ensembles, cross-validation and random search on the pooled feature table.

Rows are the feature rows of every station, split per station in date order;
models are fitted on the training rows and predict every row. Independent
fits (ensemble members, folds, search candidates) are submitted from a thread
pool so that their Spark jobs run side by side instead of queueing: each tree
level of a boosted model is its own small job, so on modest tables the
cluster would otherwise sit mostly idle.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.operators import splits
from smogcast.plans import models as M
from smogcast.plans import training as tr
from smogcast.schema import FEATURES, KEY, TARGET

FIT_THREADS = 8

PREDICTION_COLUMNS = [KEY, "date", "split", "label", "prediction"]


def run_parallel(tasks: Sequence[Callable[[], object]], threads: int = FIT_THREADS) -> list:
    """Run independent Spark fits concurrently; results keep the task order."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(threads, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def training_partitions(n_rows: int, cores: int, rows_per_partition: int = 100_000) -> int:
    """Partitions for a training table: one per ``rows_per_partition`` rows, but no more than ``cores``.

    Tree and linear fits make one pass per iteration or tree level; small
    tables in many partitions pay task overhead on every pass, and large
    tables need enough partitions to spread over the cluster.
    """
    return max(1, min(cores, -(-n_rows // rows_per_partition)))


class SplitRows:
    """Feature rows with their split, materialised once for repeated fits."""

    def __init__(self, features: DataFrame, test_fraction: float, keys: Sequence[str] = (KEY,)):
        rows = tr.split_rows(features, test_fraction, keys)
        n = features.count()
        self.rows = rows.repartition(training_partitions(n, features.sparkSession.sparkContext.defaultParallelism)).persist()
        self.train = self.rows.where(F.col("split") == "train")
        self.test = self.rows.where(F.col("split") == "test")
        counts = {r["split"]: r["count"] for r in self.rows.groupBy("split").count().collect()}
        self.n_train = int(counts.get("train", 0))
        self.n_test = int(counts.get("test", 0))

    def release(self) -> None:
        self.rows.unpersist()


def predictions_of(model: tr.FittedModel, rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    out = model.bundle.transform(rows)
    return out.select(KEY, "date", "split", F.col(TARGET).alias("label"), *extra, "prediction")


def fit_single(
    features: DataFrame, spec: M.ModelSpec, test_fraction: float = 0.2, min_training_rows: int | None = None
) -> tuple[tr.FittedModel, DataFrame, SplitRows]:
    """Fit one model on the training rows (62 unscaled features) and predict every row."""
    data = SplitRows(features, test_fraction)
    if min_training_rows is not None:
        tr.require_training_rows(data.n_train, min_training_rows)
    fitted = tr.fit_bundle(spec, tr.plain_preprocessing(FEATURES), data.train)
    return fitted, predictions_of(fitted, data.rows), data


def voting_ensemble(features: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Ridge, lasso and forest fitted on the same rows, combined (1*ridge + 1*lasso + 2*forest) / 4."""
    data = SplitRows(features, test_fraction)
    pre = tr.plain_preprocessing(FEATURES)
    members = run_parallel([lambda s=s: tr.fit_bundle(s, pre, data.train) for s in M.VOTING_MEMBERS])
    voting = tr.combine_bundles("VotingEnsemble", members, M.VOTING_WEIGHTS, pre)
    cols = [f"pred__{m.name}" for m in members]
    out = voting.bundle.transform(data.rows)
    return out.select(
        KEY,
        "date",
        "split",
        F.col(TARGET).alias("label"),
        F.col(cols[0]).alias("ridge_prediction"),
        F.col(cols[1]).alias("lasso_prediction"),
        F.col(cols[2]).alias("forest_prediction"),
        "prediction",
    )


def out_of_fold_predictions(
    train: DataFrame, specs: Sequence[M.ModelSpec], pre: tr.Preprocessing, k: int = 5
) -> DataFrame:
    """For every training row, each member's prediction from a fit that did not see its fold."""
    folded = splits.contiguous_folds(train, k).persist()
    tasks = []
    for fold in range(k):
        for spec in specs:
            tasks.append(lambda fold=fold, spec=spec: (fold, spec, tr.fit_bundle(spec, pre, folded.where(F.col("fold") != fold))))
    fitted = run_parallel(tasks)
    parts = []
    for fold in range(k):
        held = folded.where(F.col("fold") == fold)
        staged = PipelineModel(stages=list(pre.stages)).transform(held)
        cols = []
        for f_, spec, model in fitted:
            if f_ != fold:
                continue
            m = model.bundle.stages[-1].copy()
            col = f"oof__{spec.name}"
            m.setPredictionCol(col)
            staged = m.transform(staged)
            cols.append(col)
        parts.append(staged.select(KEY, "date", TARGET, *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stacking_ensemble(features: DataFrame, test_fraction: float = 0.2, k: int = 5) -> DataFrame:
    """Ridge meta-model (alpha 0.1) over out-of-fold member predictions; members refitted on all train rows."""
    from pyspark.ml.feature import VectorAssembler

    data = SplitRows(features, test_fraction)
    pre = tr.plain_preprocessing(FEATURES)
    specs = M.VOTING_MEMBERS
    oof = out_of_fold_predictions(data.train, specs, pre, k)
    meta_cols = [f"oof__{s.name}" for s in specs]
    meta_in = VectorAssembler(inputCols=meta_cols, outputCol="meta_vec").transform(oof).select("meta_vec", TARGET)
    meta_in = meta_in.persist()
    meta_spec = M.ModelSpec("StackingMeta", "ridge", {"alpha": M.STACKING_META_ALPHA})
    meta_est, _ = M.build_estimator(meta_spec, M.label_stats(meta_in, TARGET), "meta_vec", TARGET, "prediction")
    meta = meta_est.fit(meta_in)
    meta_in.unpersist()
    members = run_parallel([lambda s=s: tr.fit_bundle(s, pre, data.train) for s in specs])
    stages = list(pre.stages)
    for s, m in zip(specs, members):
        model = m.bundle.stages[-1].copy()
        model.setPredictionCol(f"oof__{s.name}")
        stages.append(model)
    stages += [VectorAssembler(inputCols=meta_cols, outputCol="meta_vec"), meta]
    bundle = tr.FittedModel("StackingEnsemble", None, PipelineModel(stages=stages))
    return predictions_of(bundle, data.rows)


def cross_validate(features: DataFrame, spec: M.ModelSpec, test_fraction: float = 0.2, k: int = 5) -> DataFrame:
    """Fit on k-1 contiguous folds of the training rows, score the held-out fold, summarise."""
    data = SplitRows(features, test_fraction)
    pre = tr.plain_preprocessing(FEATURES)
    folded = splits.contiguous_folds(data.train, k).persist()
    models = run_parallel(
        [lambda f=f: tr.fit_bundle(spec, pre, folded.where(F.col("fold") != f)) for f in range(k)]
    )
    scored = None
    for f, m in enumerate(models):
        part = m.bundle.transform(folded.where(F.col("fold") == f)).select(
            "fold", F.col(TARGET).alias("label"), "prediction"
        )
        scored = part if scored is None else scored.unionByName(part)
    per_fold = tr.regression_metrics(scored, group=("fold",))
    return summarise_folds(per_fold)


def summarise_folds(per_fold: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    w = Window.partitionBy()
    return per_fold.select(
        F.col("fold").cast("int").alias("fold"),
        F.col("rows").cast("long").alias("rows"),
        "r2",
        "rmse",
        F.avg("r2").over(w).alias("cv_r2_mean"),
        F.stddev_pop("r2").over(w).alias("cv_r2_std"),
        F.avg("rmse").over(w).alias("cv_rmse_mean"),
        F.stddev_pop("rmse").over(w).alias("cv_rmse_std"),
    )


def grid_points(grid: dict) -> list[dict]:
    """All grid points, in the order of the grid's keys (first key varies slowest)."""
    points = [{}]
    for name, values in grid.items():
        points = [dict(p, **{name: v}) for p in points for v in values]
    return points


def draw_points(grid: dict, count: int, seed: int = M.SEED) -> list[dict]:
    """``count`` distinct grid points drawn uniformly with a fixed seed."""
    points = grid_points(grid)
    picks = random.Random(seed).sample(range(len(points)), min(count, len(points)))
    return [points[i] for i in picks]


def random_search(
    spark: SparkSession,
    train: DataFrame,
    kind: str,
    grid: dict,
    pre: tr.Preprocessing,
    points: int = M.SEARCH_POINTS,
    folds: int = M.SEARCH_FOLDS,
) -> tuple[DataFrame, dict]:
    """Score sampled grid points by mean R2 over contiguous folds; returns the table and the best point."""
    candidates = draw_points(grid, points)
    folded = splits.contiguous_folds(train, folds).persist()

    def held_out_r2(params: dict, fold: int) -> float | None:
        fitted = tr.fit_bundle(M.ModelSpec("candidate", kind, params), pre, folded.where(F.col("fold") != fold))
        scored = fitted.bundle.transform(folded.where(F.col("fold") == fold)).select(F.col(TARGET).alias("label"), "prediction")
        return tr.regression_metrics(scored, group=()).first()["r2"]

    # Each fit is scored by its own small job, which runs beside the other fits.
    tasks = [lambda params=params, fold=fold: held_out_r2(params, fold) for params in candidates for fold in range(folds)]
    scores = run_parallel(tasks)
    means = {}
    for c in range(1, len(candidates) + 1):
        known = [r2 for r2 in scores[(c - 1) * folds : c * folds] if r2 is not None]
        means[c] = sum(known) / len(known) if known else None
    best = max(range(1, len(candidates) + 1), key=lambda c: ((means.get(c) if means.get(c) is not None else float("-inf")), -c))
    rows = [
        (c, {k: float(v) for k, v in candidates[c - 1].items()}, means.get(c), c == best)
        for c in range(1, len(candidates) + 1)
    ]
    table = spark.createDataFrame(
        rows, "candidate int, params map<string,double>, mean_cv_r2 double, is_best boolean"
    )
    folded.unpersist()
    return table, candidates[best - 1]


def ranked_ensemble(
    features: DataFrame, specs: Sequence[M.ModelSpec] = M.FAST_MODELS, test_fraction: float = 0.2
) -> DataFrame:
    """The three members with the highest test R2, weighted 2, 1.5 and 1, scored on test rows.

    With two qualifying members both weigh 1; with fewer there is no ensemble.
    """
    data = SplitRows(features, test_fraction)
    pre = tr.plain_preprocessing(FEATURES)
    fitted = run_parallel([lambda s=s: tr.fit_bundle(s, pre, data.train) for s in specs])
    r2 = []
    for i, f in enumerate(fitted):
        m = tr.regression_metrics(predictions_of(f, data.test)).first()
        r2.append((i, m["r2"] if m is not None else None))
    chosen, weights = top_three(r2)
    if not chosen:
        return features.sparkSession.createDataFrame(
            [], "station string, date date, label double, prediction double, members array<string>"
        )
    ens = tr.combine_bundles("Ensemble", [fitted[i] for i in chosen], weights, pre)
    names = [fitted[i].name for i in chosen]
    out = ens.bundle.transform(data.test)
    return out.select(
        KEY, "date", F.col(TARGET).alias("label"), "prediction", F.array(*[F.lit(n) for n in names]).alias("members")
    )


def top_three(scores: Sequence[tuple[int, float | None]]) -> tuple[list[int], list[float]]:
    """Indices of the best three by score (ties to the earlier) and their weights."""
    valid = [(i, s) for i, s in scores if s is not None]
    ranked = sorted(valid, key=lambda t: (-t[1], t[0]))[:3]
    if len(ranked) >= 3:
        return [i for i, _ in ranked], [2.0, 1.5, 1.0]
    if len(ranked) == 2:
        return [i for i, _ in ranked], [1.0, 1.0]
    return [], []
