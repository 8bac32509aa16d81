"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a key made from their text and id, so that copies lie side by side. The
shards' borders are found without sorting: each pass counts the exact bytes below some candidate keys
in every partition, then narrows the candidates around each border, until every border is within the
tolerance. Only then are the documents exchanged, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.tables import settle, table

ROW_BYTES = 16
#: Candidate keys for each border in a pass.
PROBES = 32
#: Keys are from 0 to 2**KEY_BITS - 1. The upper bits come from the text, the others from the id.
KEY_BITS, ID_BITS = 62, 24
#: The shards are dealt out in pieces of the key range, so that a task holds a whole shard only if copies of one
#: text fill it.
PIECE_BITS = 10


def _key(text: Column, doc_id: Column) -> Column:
    by_text = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - KEY_BITS + ID_BITS)
    return F.shiftleft(by_text, ID_BITS) + F.shiftrightunsigned(F.xxhash64(doc_id), 64 - ID_BITS)


def _size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def byte_splitters(keyed: DataFrame, shards: int, tolerance: float = 1e-4) -> list[int]:
    """Keys at which the shards after the first one begin.

    `keyed` has `key` and `size`. The bytes below each splitter differ from an equal share by at most
    `tolerance` shares, or else no other key comes nearer.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    wanted = [total * n / shards for n in range(1, shards)]
    # Of each border: the keys known to lie below and above it, with the bytes below them.
    spans = [[0, 0, 1 << KEY_BITS, total] for _ in wanted]
    while True:
        open_ = [
            (span, goal) for span, goal in zip(spans, wanted, strict=True)
            if span[2] - span[0] > 1 and min(goal - span[1], span[3] - goal) > tolerance * total / shards
        ]
        if not open_:
            return [s[0] if goal - s[1] <= s[3] - goal else s[2] for s, goal in zip(spans, wanted, strict=True)]
        probes = sorted({
            span[0] + (span[2] - span[0]) * n // (PROBES + 1) for span, _ in open_ for n in range(1, PROBES + 1)
        })
        below = dict(zip(probes, np.cumsum(_bytes_between(keyed, probes))[:-1].tolist(), strict=True))
        for span, goal in open_:
            for probe, size in below.items():
                if size <= goal and probe > span[0]:
                    span[0], span[1] = probe, size
                elif size > goal and probe < span[2]:
                    span[2], span[3] = probe, size


def _bytes_between(keyed: DataFrame, probes: list[int]) -> list[int]:
    """Bytes of the keys below the first probe, from each probe to the next, and from the last one on."""
    borders = np.array(probes, dtype=np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(borders) + 1, dtype=np.int64)
        for batch in batches:
            place = np.searchsorted(borders, batch.column("key").to_numpy(), "right")
            np.add.at(sums, place, batch.column("size").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["place", "size"])

    counted = keyed.select("key", "size").mapInArrow(count, "place long, size long").groupBy("place").agg(F.sum("size"))
    sums = dict(counted.collect())
    return [sums.get(n, 0) for n in range(len(borders) + 1)]


def shard_by_bytes(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal all rows out to `shards` shards whose sizes are nearly equal.

    `docs` has `doc_id` and `text`. A row's size is its text's UTF-8 bytes (null: none) plus 16 for
    its other columns. Returns all columns of `docs` and `size`, `shard` (from 0) and `slot` (the
    row's place in its shard, from 0, without gaps); these replace columns of the same names. Copies
    lie side by side, in one shard unless a border runs through them. Rows equal in text and id are
    never parted. An empty table gives an empty one.
    """
    own = ("size", "shard", "slot", "_key", "_piece", "_before")
    docs = docs.drop(*own)
    key = _key(F.col("text"), F.col("doc_id"))
    keyed = settle(docs.select(key.alias("key"), _size(F.col("text")).alias("size")))
    splitters = F.array(*[F.lit(s).cast("long") for s in byte_splitters(keyed, shards)])
    shard = lambda k: F.size(F.filter(splitters, lambda s: s <= k)) if shards > 1 else F.lit(0)
    piece = lambda k: F.shiftright(k, KEY_BITS - PIECE_BITS)
    counts = keyed.groupBy(shard(F.col("key")).alias("shard"), piece(F.col("key")).alias("_piece")).count()
    before = counts.selectExpr(
        "shard", "_piece", "sum(count) over (partition by shard order by _piece) - count as _before"
    )
    placed = (
        docs.withColumn("size", _size(F.col("text")))
        .withColumn("_key", key)
        .withColumn("shard", shard(F.col("_key")))
        .withColumn("_piece", piece(F.col("_key")))
        # One row for each piece and each border at most.
        .join(F.broadcast(before), ["shard", "_piece"])
        .withColumn("slot", F.expr(
            "row_number() over (partition by shard, _piece order by _key, doc_id) - 1 + _before"
        ).cast("long"))
    )
    return placed.select(*docs.columns, "size", "shard", "slot")


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return shard_by_bytes(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
