"""Exact quantiles per group without bringing a group's values together in one task.

Repeated values are counted first. Approximate quantiles then cut each group's distinct values into
pieces of about equal number, the pieces' row counts tell which of them hold the wanted ranks, and
only those pieces are sorted, each on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.workspace import materialize

PIECES = 64


def exact_quantiles(values: DataFrame, keys: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """Quantiles of the column ``value`` for each combination of ``keys``, which are never null.

    They interpolate linearly between neighbouring order statistics, as ``percentile`` does; NaN counts
    as the largest value. Returns the keys and ``quantiles``, an array in the order of ``probabilities``.
    Nulls are ignored, and a group without values has no row.
    """
    keys = list(keys)
    names = ", ".join(keys)
    counted = materialize(
        values.where("value is not null").groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("rows"))
    )
    cuts = counted.groupBy(*keys).agg(
        F.percentile_approx("value", [n / PIECES for n in range(1, PIECES)], 20 * PIECES).alias("cuts")
    )
    pieces = counted.join(cuts, keys).select(
        *keys, "value", "rows", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("piece")
    )
    totals = pieces.groupBy(*keys, "piece").agg(F.sum("rows").alias("held")).selectExpr(
        "*",
        f"sum(held) over (partition by {names} order by piece) - held as before",
        f"sum(held) over (partition by {names}) as total",
    )
    ranks = []
    for n, p in enumerate(probabilities):
        rank = (F.col("total") - 1) * F.lit(float(p))
        above = rank - F.floor(rank)
        for place, weight in ((F.floor(rank), 1 - above), (F.floor(rank) + 1, above)):
            ranks.append(F.struct(F.lit(n).alias("n"), place.alias("place"), weight.alias("weight")))
    wanted = totals.select(*keys, "piece", "held", "before", F.explode(F.array(*ranks)).alias("rank")).where(
        "rank.weight > 0 and rank.place >= before and rank.place < before + held"
    )
    sought = wanted.groupBy(*keys, "piece").agg(
        F.first("before").alias("before"), F.collect_list("rank").alias("ranks")
    )
    found = (
        pieces.join(sought, [*keys, "piece"])
        .selectExpr("*", f"before + sum(rows) over (partition by {names}, piece order by value) as upto")
        .select(*keys, "value", "rows", "upto", F.explode("ranks").alias("rank"))
        .where("rank.place < upto and rank.place >= upto - rows")
    )
    part = F.col("rank.weight") * F.col("value")
    return found.groupBy(*keys).agg(
        F.array(*[F.sum(F.when(F.col("rank.n") == n, part)) for n in range(len(probabilities))]).alias("quantiles")
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float] | None]:
    """Exact quantiles of several columns of a table; None for a column without values."""
    if not columns:
        return {}
    entries = [F.struct(F.lit(n).alias("n"), F.col(c).cast("double").alias("value")) for n, c in enumerate(columns)]
    values = df.select(F.explode(F.array(*entries)).alias("entry")).select("entry.*")
    found = {r["n"]: list(r["quantiles"]) for r in exact_quantiles(values, ["n"], probabilities).collect()}
    return {c: found.get(n) for n, c in enumerate(columns)}
