"""Benchmark items that occur inside training documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.containment import find_references
from smogcast.llm.tables import table

#: Benchmark items sought in one pass over the documents; each further block is another pass.
ITEMS_PER_PASS = 20_000


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Find documents that hold at least `percent` hundredths of a benchmark item's word shingles.

    `docs` has `doc_id` and `text`, `benchmark` has `item_id` and `text`; other columns are ignored.
    Returns one row per document and item found: `doc_id`, `item_id`, `shared_shingles`,
    `item_shingles`, and the passage's `first_word` and `last_word`, counted from 0.

    Words are compared with A-Z lower-cased. An item of fewer than `words` words is found where its
    whole sequence occurs. Items and documents without words match nothing; repeated rows are
    reported once per row of `docs`. Each pass sends a bounded block of items to the executors.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    items = benchmark.where("text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")
    ).distinct()
    blocks = max(1, -(-items.count() // (ITEMS_PER_PASS // 2)))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        ids = F.array(*[F.lit(r.item_id).cast("long") for r in rows]) if rows else F.array().cast("array<long>")
        found.append(
            find_references(texts, [r.text for r in rows], words, percent).select(
                F.col("id").alias("doc_id"),
                F.get(ids, F.col("reference")).alias("item_id"),
                F.col("shared").alias("shared_shingles"),
                F.col("shingles").alias("item_shingles"),
                "first_word",
                "last_word",
            )
        )
    return reduce(DataFrame.unionByName, found)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark items found in all documents."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
