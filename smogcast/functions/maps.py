"""Feature rows as ``map<string,double>`` and back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_map(names: Sequence[str], source: str | None = None) -> Column:
    """``map(name -> double)`` over the given columns (or fields of a struct column)."""
    pairs = []
    for n in names:
        c = F.col(f"{source}.{n}") if source else F.col(n)
        pairs += [F.lit(n), c.cast("double")]
    return F.create_map(*pairs)


def with_feature_map(
    df: DataFrame, names: Sequence[str], keep: Sequence[str], alias: str = "features"
) -> DataFrame:
    """Select ``keep`` columns and a feature map built from ``names``."""
    return df.select(*keep, feature_map(names).alias(alias))


def explode_feature_map(df: DataFrame, names: Sequence[str], column: str = "features") -> DataFrame:
    """Turn a feature map back into one double column per name."""
    others = [c for c in df.columns if c != column]
    return df.select(
        *others, *[F.col(column).getItem(n).cast("double").alias(n) for n in names]
    )
