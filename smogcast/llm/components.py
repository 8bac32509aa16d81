"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm.tables import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Name every linked id after the smallest id that it reaches.

    `links` has the columns `a` and `b` (long). The result has `id` and `component`, one row for
    each linked id but the smallest of its component; links with a null end are ignored.

    Each pass hangs every id's larger neighbours, then its smaller ones, on the smallest id that
    it knows, until all links point at their component's smallest id. That takes about as many
    passes as the logarithm of the longest chain, and no id's neighbours meet in one row.
    """
    edges = settle(_downward(links.select(F.col("a").cast("long"), F.col("b").cast("long"))))
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        hung = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = settle(_downward(hung.unionByName(least.select("a", F.col("least").alias("b")))))
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller id."""
    return (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """A few numbers that change whenever the set of links does."""
    mark = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mark), F.sum(F.shiftright(mark, 20))).first())
