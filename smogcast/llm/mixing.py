"""Mixing sources to target weights by entropy balancing.

Each document gets a rate at which it enters the mix. Of all rates that give every source its target
number of words and lie between 0 and a largest rate, the chosen ones have the largest entropy: they
are the documents' own rate of 1, exponentially tilted by one multiplier for each source. Newton's
method finds the multipliers on the convex dual, whose sums Spark computes over all documents'
sizes. The rates are then rounded to whole copies by a number drawn from the document's id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.tables import settle, table

TOLERANCE = 1e-6
#: Up to so many sources, their figures are broadcast; a row has less than 200 bytes.
BROADCAST_SOURCES = 20_000
#: Steps to which a shift of the rounding by one copy is exact.
_STEPS = 1 << 16
#: The rounding is shifted for all of a source's documents first, then for those up to so many times the
#: mean size: a long document can leave a gap that only shorter ones fill.
_TIERS = {"shift": float("inf"), "middle_shift": 1.0, "short_shift": 0.25}


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], most: float) -> DataFrame:
    """Share all words among the sources by weight, with no more than `most` times its words for any.

    `sizes` has one row per `source` with its `source_size`. Sources take the weights in the order of
    their names' code points, null last, again and again. What a source cannot take is shared among
    the others by weight, so each gets the smaller of its limit and its weight times one common level.
    """
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("n") - 1, F.lit(len(weights))))
    limits = (
        sizes.selectExpr("*", "row_number() over (order by source asc nulls last) as n")
        .withColumn("weight", weight)
        .withColumn("most", most * F.col("source_size"))
    )
    # Sources below the level are full. Try the level that holds if exactly the first ones are full.
    tried = limits.selectExpr(
        "*",
        "sum(source_size) over () as total",
        "sum(most) over (order by most / weight, n) - most as full",
        "sum(weight) over (order by most / weight desc, n desc) as left",
    ).withColumn("level", (F.col("total") - F.col("full")) / F.col("left"))
    level = tried.selectExpr("*", "max(case when level * weight <= most then level end) over () as common")
    target = F.least("most", F.col("weight") * F.coalesce("common", F.lit(float("inf"))))
    return level.select("source", "source_size", target.alias("target"))


def _rate(tilt: Column, size: Column, mean: Column, most: float) -> Column:
    """The tilted rate: 1 without tilt, never above `most`. Long documents are tilted by up to `tilt`."""
    return most / (1 + (most - 1) * F.exp(-tilt * size / (mean + size)))


def balance(histogram: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Find each source's tilt. `histogram` has `source`, `size` (above 0) and `rows`.

    Each pass is a Newton step on the log-odds of the source's words, in which the dual is almost
    straight. The result adds `mean` and `tilt` to the targets; the tilt is null for a source that
    needs all it can give.
    """
    means = histogram.groupBy("source").agg((F.sum(F.col("size") * F.col("rows")) / F.sum("rows")).alias("mean"))
    full = F.col("target") >= F.col("source_size") * most * (1 - 1e-9)
    tilts = settle(
        targets.join(means, F.equal_null(targets["source"], means["source"]), "left")
        .select(targets["source"], "source_size", "target", "mean", F.when(~full, F.lit(0.0)).alias("tilt"))
    )
    for _ in range(50):
        rate, x = _rate(F.col("tilt"), F.col("size"), F.col("mean"), most), F.col("size") / (F.col("mean") + F.col("size"))
        words = F.col("size") * F.col("rows")
        sums = (
            _with_plan(histogram.withColumnRenamed("source", "_source"), tilts.where("tilt is not null"))
            .groupBy("_source")
            .agg(F.sum(words * rate).alias("taken"), F.sum(words * x * rate * (1 - rate / most)).alias("slope"))
        )
        odds = lambda part: F.log(part / (most * F.col("source_size") - part))
        taken, limit = F.col("taken"), most * F.col("source_size")
        step = (odds(F.col("target")) - odds(taken)) * taken * (limit - taken) / (limit * F.col("slope"))
        moved = tilts.join(sums, F.equal_null("source", "_source"), "left")
        missed = moved.agg(F.max(F.abs(taken - F.col("target")) / F.col("target"))).first()[0]
        if missed is None or missed <= TOLERANCE:
            break
        tilts = settle(moved.select("source", "source_size", "target", "mean", (F.col("tilt") + step).alias("tilt")))
    return tilts


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: int = 3) -> DataFrame:
    """Decide how many copies of each document enter the mix.

    `docs` has `doc_id`, `text` and `source`. See `source_targets` for the sources' targets. Returns all
    columns of `docs` and `size` (words), `source_size`, `target` (words of its source in the mix) and
    `copies` (0 to `most`); these replace columns of the same names. The copies' words come as near
    to the target as the source's documents allow. A null source is a source of its own.
    Documents without words are taken once. Rows equal in id, source and size get equal copies, and
    a rerun gives the same.
    """
    docs = docs.drop(*_RESULTS)
    size = word_count(F.col("text"))
    rows = settle(docs.select("doc_id", F.col("source").alias("_source"), size.alias("size")))
    histogram = settle(rows.where("size > 0").groupBy(F.col("_source").alias("source"), "size").agg(F.count("*").alias("rows")))
    sizes = rows.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size"))
    plan = balance(histogram, settle(source_targets(sizes, list(weights), most)), most)
    plan = plan.withColumns({shift: F.lit(0.0) for shift in _TIERS})
    for shift in _TIERS:
        plan = _calibrated(rows, plan, most, shift)
    # Packed, because the plan has columns that `docs` may have too.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    placed = docs.select(row, "doc_id", size.alias("size"), F.col("source").alias("_source"))
    copies = F.when(F.col("size") > 0, _copies(_level(most), most)).otherwise(1)
    return _with_plan(placed, plan).withColumn("copies", copies).select("_row.*", *_RESULTS)


_RESULTS = ("size", "source_size", "target", "copies")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row with its source's figures; these are sent to all tasks unless sources are very many."""
    small = plan.count() <= BROADCAST_SOURCES
    return rows.join(F.broadcast(plan) if small else plan, F.equal_null("_source", "source"))


def _level(most: int) -> Column:
    """A document's rate, shifted, plus a number from 0 to 1 drawn from its id; rounded down, it gives the copies."""
    rate = F.coalesce(_rate(F.col("tilt"), F.col("size"), F.col("mean"), most), F.lit(float(most)))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 11) / 2.0**53
    return sum((F.when(_moves(shift), F.col(shift)).otherwise(0.0) for shift in _TIERS), rate + drawn)


def _moves(shift: str) -> Column:
    return F.col("size") <= F.col("mean") * _TIERS[shift]


def _copies(level: Column, most: int) -> Column:
    return F.greatest(F.lit(0), F.least(F.lit(most), F.floor(level))).cast("int")


def _calibrated(rows: DataFrame, plan: DataFrame, most: int, shift: str) -> DataFrame:
    """Find the largest value of the column `shift` with which no source takes more words than its target.

    Every copy of a document enters at a shift of its own. The words that enter are summed in small
    steps, and the steps are added up from below until the target is met.
    """
    level = _level(most)
    enters = F.when(_moves(shift), F.ceil((F.col("copy") - level) * _STEPS)).when(level >= F.col("copy"), -most * _STEPS * 2)
    copies = rows.where("size > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(most))))
    steps = (
        _with_plan(copies, plan)
        .select("_source", "size", "target", enters.alias("step"))
        .where("step is not null")
        .groupBy("_source", "step")
        .agg(F.sum("size").alias("words"), F.first("target").alias("target"))
        .selectExpr("*", "sum(words) over (partition by _source order by step) as taken")
        .groupBy("_source")
        .agg(F.coalesce(F.max(F.when(F.col("taken") <= F.col("target"), F.col("step"))), F.min("step") - 1).alias("step"))
    )
    found = F.coalesce(F.col("step") / _STEPS, F.lit(0.0)).alias(shift)
    others = [c for c in plan.columns if c != shift]
    return settle(plan.join(steps, F.equal_null("source", "_source"), "left").select(*others, found))


def documents_in_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document enter a mix with the source weights 1, 2 and 3 in turn."""
    mixed = mix_sources(table(spark, folder, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")
