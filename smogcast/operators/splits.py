"""Per-station chronological train/test split and contiguous cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.schema import KEY


def chronological_split(
    features: DataFrame, test_fraction: float = 0.2, keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Add ``position`` (1..n in date order) and ``split``: the first floor(n*(1-f)) rows train.

    ``n`` is counted per station, so every station contributes its own
    earliest rows to training and its latest to testing.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    position = F.row_number().over(w)
    cut = F.floor(n.cast("double") * F.lit(1.0 - test_fraction))
    return features.withColumn("position", position.cast("int")).withColumn(
        "split", F.when(F.col("position") <= cut, "train").otherwise("test")
    )


def contiguous_folds(features: DataFrame, k: int = 5, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Add ``fold`` 0..k-1: k consecutive blocks per station, the first n mod k one row larger."""
    w = Window.partitionBy(*keys).orderBy("date")
    return features.withColumn("fold", (F.ntile(k).over(w) - 1).cast("int"))


# DuckDB statements over a feature table view named ``feature_rows``.
CHRONOLOGICAL_SPLIT_TEMPLATE = """
SELECT station, date, CAST(position AS INTEGER) AS position,
       CASE WHEN position <= floor(n * (1.0e0 - {f}e0)) THEN 'train' ELSE 'test' END AS split
FROM (SELECT station, date,
             row_number() OVER (PARTITION BY station ORDER BY date) AS position,
             count(*) OVER (PARTITION BY station) AS n
      FROM ({features}) t) s
"""

CONTIGUOUS_FOLDS_TEMPLATE = """
SELECT station, date, CAST(ntile({k}) OVER (PARTITION BY station ORDER BY date) - 1 AS INTEGER) AS fold
FROM ({features}) t
"""


def _split_sql():
    from smogcast.operators.features import FEATURE_TABLE_SQL

    return (
        CHRONOLOGICAL_SPLIT_TEMPLATE.format(f=0.2, features=FEATURE_TABLE_SQL),
        CONTIGUOUS_FOLDS_TEMPLATE.format(k=5, features=FEATURE_TABLE_SQL),
    )


# DuckDB statements for the 0.2 test-share split and the five folds of the feature table.
CHRONOLOGICAL_SPLIT_SQL, CONTIGUOUS_FOLDS_SQL = _split_sql()
