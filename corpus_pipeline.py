"""Training corpus: from raw documents to shards, one stage after the other.

Each stage takes the documents that the one before it kept, and is written before the next one reads it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.decontamination import benchmark_leaks
from smogcast.llm.mixing import mix_sources
from smogcast.llm.near_duplicates import near_duplicates
from smogcast.llm.sharding import shard_by_bytes
from smogcast.llm.tables import settle, table
from smogcast.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier, trained on the table `labels`, finds toxic."""
    return without_toxic(_packed(docs, "doc_id", "text", "lang"), table(spark, folder, "labels")).select("_kept.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the lowest id, of each group of near duplicates."""
    return _without(docs, lambda rows: near_duplicates(rows).where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the table `benchmark`."""
    return _without(docs, lambda rows: benchmark_leaks(rows, table(spark, folder, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return mix_sources(_packed(docs, "doc_id", "text", "source")).select("_kept", copies).select("_kept.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents out to shards of nearly equal bytes.

    Adds `size`, `shard` and `slot`. One that the documents have already gets `corpus_` before its name.
    """
    names = {c.lower() for c in docs.columns}
    placed = [F.col(c).alias(f"corpus_{c}" if c in names else c) for c in ("size", "shard", "slot")]
    return shard_by_bytes(_packed(docs, "doc_id", "text")).select("_kept.*", *placed)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents`; the results between them go to ``spark.checkpoint.dir``."""
    shared = spark.sparkContext.getCheckpointDir()
    if shared is None:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = f"{shared}/corpus-{uuid.uuid4().hex}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)


def _without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Drop the rows whose `doc_id` is in the result of `find`, which gets `text` and an id for each single row."""
    rows = _with_row_ids(_packed(docs, "doc_id", "text"))
    dropped = find(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"))
    return rows.join(dropped.distinct(), "_row", "left_anti").select("_kept.*")


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that a stage needs, and the whole row in one column, out of the way of the stage's own columns."""
    return docs.select(*needed, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_kept"))


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """Add `_row`, which differs between all rows and has the order of `doc_id`; rows without an id come last.

    It is `doc_id` itself unless ids repeat or are missing.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    # Stored, because a second computation could number the rows in another way.
    placed = settle(docs.withColumn("_place", F.monotonically_increasing_id()))
    ordered = placed.select("doc_id", "_place").orderBy(F.col("doc_id").asc_nulls_last(), "_place")
    numbers = settle(ordered.select("_place", F.monotonically_increasing_id().alias("_row")))
    return placed.join(numbers, "_place").drop("_place")
