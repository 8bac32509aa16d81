"""Near-duplicate documents by HyperMinHash sketches, banded buckets and exact verification.

1. Every text becomes its set of distinct word shingles and a sketch: for each of 240 hash
   functions the set's smallest value, kept as its number of leading zeros and ten mantissa bits.
2. Texts with equal sets collapse into one representative, so copies cost nothing further on.
3. Bands of six registers put representatives into buckets. Two sets of similarity 0.8 share none
   of the 40 buckets with a probability of 5 in a million.
4. Within a bucket, the sketches' similarity, corrected for registers that agree by accident,
   decides which sets to intersect; the intersection of the full sets decides about the link.
   Only links that join separate groups of the bucket leave the task.
5. Links become components, and components go back to all copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm import hashing
from smogcast.llm.components import connected_components
from smogcast.llm.tables import groups, settle, table

BANDS, BAND_ROWS = 40, 6
REGISTERS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
#: Standard deviations by which a sketch may understate a linked pair's similarity.
ESTIMATE_MARGIN = 6
#: Buckets with more different sets are compared in pairs of blocks of about this size.
BLOCK_ROWS = 2048

_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_SKETCH = "id long, n_shingles long, set_a long, set_b long, bands array<long>, registers binary"


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Find the documents whose shingle sets are alike, directly or over others.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Two documents are
    linked if their sets' intersection has at least `percent` hundredths of their union's size.

    Returns one row per input row: `id_column`, `n_shingles` (size of the set), `component_id`
    (smallest id reachable over links, its own included) and `kept` (true for that smallest id).
    A text with fewer than `words` words has its whole sequence as its only shingle. Null, empty and
    blank texts have no shingles and are linked with nothing. Rows that repeat an id get the same
    answer. A row without an id is kept and has no component. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = settle(rows.mapInArrow(lambda batches: _sketches(batches, words), _SKETCH))
    sets = (
        sketches.where("n_shingles > 0 and id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("id").alias("first_id"))
    )
    firsts = sketches.join(sets.select(F.col("first_id").alias("id")), "id", "left_semi")
    links = _bucket_links(_bucket_members(firsts), firsts, rows, words, percent)
    components = connected_components(links).withColumnRenamed("id", "first_id")
    named = sets.join(components, "first_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "first_id").alias("component")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return (
        sketches.select("id", "n_shingles", "set_a", "set_b")
        .join(named, ["set_a", "set_b"], "left")
        .withColumn("component", F.when(F.col("id").isNotNull(), component))
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.col("component").alias("component_id"),
            F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
        )
    )


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column("id"), batch.column("text").to_pylist()
        for start, group in hashing.chunks(texts):
            sets = hashing.shingle_sets(*hashing.word_hashes(group), words)
            registers = sketch_registers(sets)
            bands = _band_keys(registers)
            filled = [len(s) > 0 for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(start, len(group)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(np.sum(hashing.mix(s ^ np.uint64(1))).view(np.int64)) for s in sets], pa.int64()),
                    pa.array([int(np.sum(hashing.mix(s ^ np.uint64(2))).view(np.int64)) for s in sets], pa.int64()),
                    pa.array([b if f else None for b, f in zip(bands, filled, strict=True)], pa.list_(pa.int64())),
                    pa.array([r.tobytes() for r in registers], pa.binary()),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "bands", "registers"],
            )


def sketch_registers(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers of each set: leading zeros of its minimum and the bits after the first one."""
    sizes = np.array([len(s) for s in sets])
    filled = np.flatnonzero(sizes)
    least = np.zeros((len(sets), REGISTERS), dtype=np.uint32)
    if len(filled):
        values = (np.concatenate([sets[i] for i in filled]) >> np.uint64(32)).astype(np.uint32)
        begins = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
        for k, multiplier in enumerate(_MULTIPLIERS):
            least[filled, k] = np.minimum.reduceat(values * multiplier, begins)
    fraction, bits = np.frexp(least.astype(np.float64))
    mantissa = np.maximum((2 * fraction - 1) * 2**MANTISSA_BITS, 0).astype(np.uint16)
    return ((32 - bits).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa


def _band_keys(registers: np.ndarray) -> np.ndarray:
    parts = registers.reshape(len(registers), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_ROWS):
        keys = hashing.mix(keys * np.uint64(0xD6E8FEB86659FD93) + parts[:, :, k])
    return keys.view(np.int64)


def _accidental_matches(size: float, sizes: np.ndarray) -> np.ndarray:
    """Chance that the registers of two disjoint sets of these sizes agree."""
    zeros = np.arange(33)[:, None]
    share = lambda n: (1 - 2.0 ** -(zeros + 1)) ** n - (1 - 2.0**-zeros) ** n
    return (share(size) * share(sizes[None, :])).sum(0) / 2**MANTISSA_BITS


def _bucket_members(firsts: DataFrame) -> DataFrame:
    """Members of all buckets that hold two or more sets; of buckets with equal members, one.

    Columns: `bucket` and `id`. A bucket with many members is dealt out in pairs of its blocks, each
    pair under a bucket name of its own.
    """
    banded = firsts.select("id", F.explode("bands").alias("bucket"))
    mark = F.xxhash64("id")
    shared = banded.selectExpr(
        "id",
        "bucket",
        "count(*) over (partition by bucket) as members",
        "min(id) over (partition by bucket) as least",
        "sum(shiftright(xxhash64(id), 12)) over (partition by bucket) as mark",
    ).where("members > 1")
    shared = settle(shared)
    same = ["members", "least", "mark"]
    chosen = shared.where("id = least").groupBy(*same).agg(F.min("bucket").alias("bucket")).select("bucket")
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    own = F.pmod(mark, blocks).cast("int")
    return (
        shared.join(chosen, "bucket", "left_semi")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .where((blocks < 2) | (F.col("own") != F.col("other")))
        .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "id")
    )


def _bucket_links(members: DataFrame, firsts: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    texts = rows.where("id is not null").join(members, "id").join(firsts.select("id", "registers"), "id")
    return (
        texts.select("bucket", "id", "text", "registers")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "id")
        .mapInArrow(lambda batches: _links(batches, words, percent), "a long, b long")
    )


def _links(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for found in groups(batches, "bucket"):
        keys = found.column("bucket").to_numpy()
        ids = found.column("id").to_numpy()
        registers = np.frombuffer(b"".join(found.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        sets: list[np.ndarray] = []
        for _, group in hashing.chunks(found.column("text").to_pylist()):
            sets += hashing.shingle_sets(*hashing.word_hashes(group), words)
        cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])).tolist()
        pairs = [
            (ids[a + i], ids[a + j])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True)
            for i, j in joining_links(sets[a:b], registers[a:b], percent)
        ]
        ends = np.array(pairs, dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])


def joining_links(sets: list[np.ndarray], registers: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets just as all links between them would.

    A set is compared with all sets that are not connected with it yet, until those that have not
    been compared are all connected.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    least = percent / 100 - ESTIMATE_MARGIN * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    group, open_, links = np.arange(count), np.ones(count, dtype=bool), []
    codes = begins = None
    while True:
        left = np.flatnonzero(open_)
        names, sizes_left = np.unique(group[left], return_counts=True)
        if len(names) < 2:
            return links
        i = left[np.argmax(group[left] != names[np.argmax(sizes_left)])]
        open_[i] = False
        others = np.flatnonzero(group != group[i])
        accident = _accidental_matches(sizes[i], sizes[others])
        alike = ((registers[others] == registers[i]).mean(1) - accident) / (1 - accident)
        others = others[alike >= least]
        if not len(others):
            continue
        if len(others) < 4:
            shared = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for j in others])
        else:
            if codes is None:
                codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
                begins = np.concatenate([[0], np.cumsum(sizes)])
            flags = np.zeros(len(codes), dtype=np.int64)
            flags[codes[begins[i] : begins[i + 1]]] = 1
            shared = np.add.reduceat(flags[codes], begins[:-1])[others]
        for j in others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]:
            if group[j] != group[i]:
                links.append((int(i), int(j)))
                group[group == group[j]] = group[i]


def shingle_pair_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents by their two-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), words=2)
