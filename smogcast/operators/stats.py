"""Fitted column statistics: median imputation, robust scaling, univariate scores, k-best.

Fitting reduces a table to a handful of numbers per column; only those numbers
reach the driver, and applying them is a plain projection with literals.
Quantiles interpolate linearly between order statistics; the approximate
variant takes them from ``percentile_approx`` in a single aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.operators.quantiles import column_quantiles
from smogcast.schema import TARGET

# Rank error of approximate quantiles: 1 / accuracy of the n values.
APPROX_ACCURACY = 10000


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Interpolated median of each column's non-null values (None when it has none)."""
    return {c: q and q[0] for c, q in column_quantiles(df, columns, [0.5]).items()}


def apply_medians(df: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls by the fitted medians; a column without a median stays null."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(m)) for c, m in medians.items() if m is not None}
    )


def median_impute(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return apply_medians(df, fit_medians(df, columns))


@dataclass(frozen=True)
class RobustScaling:
    """Per-feature centre (median) and divisor (q75 - q25, or 1 when that is 0)."""

    centre: dict[str, float]
    divisor: dict[str, float]

    def columns(self, prefix: str = "") -> dict[str, Column]:
        return {
            f"{prefix}{c}": (F.col(c).cast("double") - F.lit(self.centre[c])) / F.lit(self.divisor[c])
            for c in self.centre
        }

    def apply(self, df: DataFrame, prefix: str = "") -> DataFrame:
        return df.withColumns(self.columns(prefix))

    def as_stage(self, prefix: str) -> SQLTransformer:
        """A saveable pipeline stage adding ``prefix + name`` scaled columns."""
        exprs = ", ".join(
            f"(CAST(`{c}` AS DOUBLE) - ({_num(self.centre[c])})) / ({_num(self.divisor[c])}) AS `{prefix}{c}`"
            for c in self.centre
        )
        return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def _num(x: float) -> str:
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    return f"CAST({x!r} AS DOUBLE)"


def fit_robust_scaling(df: DataFrame, columns: Sequence[str], approximate: bool = False) -> RobustScaling:
    """Fit median and interquartile range per column."""
    probs = [0.25, 0.5, 0.75]
    if approximate:
        aggs = [F.percentile_approx(F.col(c).cast("double"), probs, APPROX_ACCURACY).alias(c) for c in columns]
        row = df.agg(*aggs).first()
    else:
        row = column_quantiles(df, columns, probs)
    centre, divisor = {}, {}
    for c in columns:
        q = row[c]
        if q is None:
            centre[c], divisor[c] = 0.0, 1.0
            continue
        q25, q50, q75 = (float(v) for v in q)
        iqr = q75 - q25
        centre[c] = q50
        divisor[c] = iqr if iqr != 0 else 1.0
    return RobustScaling(centre, divisor)


def f_regression_scores(df: DataFrame, features: Sequence[str], label: str = TARGET) -> DataFrame:
    """Per feature: squared Pearson correlation with the label and the F statistic.

    ``f_score = r2 / (1 - r2) * (n - 2)``; a constant feature scores 0 and a
    perfectly correlated one +Infinity. One aggregate computes every feature's
    score; the single result row is unpivoted into one row per feature.
    """
    aggs = [F.count(F.col(label)).alias("_n")]
    aggs += [F.coalesce(F.regr_r2(F.col(label), F.col(c).cast("double")), F.lit(0.0)).alias(f"r2_{i}") for i, c in enumerate(features)]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', {i + 1}, `r2_{i}`" for i, c in enumerate(features))
    long = wide.selectExpr("_n", f"stack({len(features)}, {stack}) AS (feature, position, r2)")
    n = F.col("_n").cast("double")
    f_score = F.when(F.col("r2") >= 1.0, F.lit(float("inf"))).otherwise(
        F.col("r2") / (F.lit(1.0) - F.col("r2")) * (n - F.lit(2.0))
    )
    return long.select(
        "feature", F.col("position").cast("int").alias("position"), F.col("r2").cast("double").alias("r2"),
        f_score.alias("f_score"),
    )


def significant(x: Column, digits: int = 10) -> Column:
    """Round a double to ``digits`` significant digits (via its scientific text)."""
    return F.format_string(f"%.{digits - 1}e", x).cast("double")


def select_k_best(scores: DataFrame, k: int) -> DataFrame:
    """The k highest scores; scores equal to 10 significant digits tie and go to the later position.

    The score table has one row per feature, so the ranking window runs over
    a few dozen rows.
    """
    from pyspark.sql import Window

    w = Window.orderBy(significant(F.col("f_score")).desc(), F.col("position").desc())
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("feature", "position", "rank")


def selected_features(scores: DataFrame, k: int) -> list[str]:
    """Names of the k best features in their original order (a short list for the driver)."""
    rows = select_k_best(scores, k).orderBy("position").collect()
    return [r["feature"] for r in rows]


def k_for_recipe(p: int, recipe: str) -> int | None:
    """Number of features each recipe keeps from p candidates (None keeps all)."""
    if recipe == "improved" or recipe == "tuned":
        return min(p, max(25, int(0.8 * p))) if p > 15 else None
    if recipe == "fast":
        return min(40, p) if p > 20 else None
    if recipe == "final":
        return min(p, max(35, int(0.85 * p))) if p > 15 else None
    return None


def _stats_sql():
    from smogcast.operators.daily import DAILY_MEANS_SQL
    from smogcast.operators.features import FEATURE_TABLE_SQL, INTERACTION_PAIRS, _map_sql
    from smogcast.schema import DAILY_MEANS, FEATURES, FEATURES_WITH_INTERACTIONS

    medians = ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in DAILY_MEANS)
    filled = ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in DAILY_MEANS)
    impute = f"SELECT station, date, {filled} FROM ({DAILY_MEANS_SQL}) d, (SELECT {medians} FROM ({DAILY_MEANS_SQL}) d0) m"

    qs = ", ".join(
        f"quantile_cont({c}, 0.25) AS q25_{c}, quantile_cont({c}, 0.5) AS q50_{c}, quantile_cont({c}, 0.75) AS q75_{c}"
        for c in FEATURES
    )
    scaled = ", ".join(
        f"CAST(({c} - q50_{c}) / CASE WHEN q75_{c} - q25_{c} = 0 THEN 1.0e0 ELSE q75_{c} - q25_{c} END AS DOUBLE) AS {c}"
        for c in FEATURES
    )
    scale = (
        f"SELECT station, date, {_map_sql(FEATURES)} AS features FROM ("
        f"SELECT station, date, {scaled} FROM ({FEATURE_TABLE_SQL}) f, (SELECT {qs} FROM ({FEATURE_TABLE_SQL}) f0) q) s"
    )

    inter = ", ".join(f"{a} * {b} AS {a}_x_{b}" for a, b in INTERACTION_PAIRS)
    with_inter = f"SELECT *, {inter} FROM ({FEATURE_TABLE_SQL}) f"
    aggs = ", ".join(
        [f"count({TARGET}) AS n"]
        + [f"coalesce(regr_r2({TARGET}, CAST({c} AS DOUBLE)), 0.0e0) AS r_{i}" for i, c in enumerate(FEATURES_WITH_INTERACTIONS)]
    )
    parts = [
        f"SELECT '{c}' AS feature, CAST({i + 1} AS INTEGER) AS position, r_{i} AS r2, "
        f"CASE WHEN r_{i} >= 1 THEN CAST('Infinity' AS DOUBLE) ELSE r_{i} / (1 - r_{i}) * (n - 2) END AS f_score FROM a"
        for i, c in enumerate(FEATURES_WITH_INTERACTIONS)
    ]
    scores = f"WITH a AS (SELECT {aggs} FROM ({with_inter}) t) " + " UNION ALL ".join(parts)
    kbest = (
        "SELECT feature, position, CAST(rnk AS INTEGER) AS rank FROM ("
        "SELECT feature, position, row_number() OVER (ORDER BY CAST(printf('%.9e', f_score) AS DOUBLE) DESC, position DESC) AS rnk "
        f"FROM ({scores}) s) r WHERE rnk <= 54"
    )
    return impute, scale, scores, kbest


# DuckDB statements for median imputation of daily means, exact robust scaling of the
# feature table, univariate scores of the 68 candidate features, and the improved recipe's 54 best.
MEDIAN_IMPUTE_SQL, ROBUST_SCALE_SQL, F_REGRESSION_SCORES_SQL, SELECT_K_BEST_SQL = _stats_sql()
