"""Daily history maintained continuously from a stream of readings.

Each micro-batch adds the sums and counts of its own readings per station-day
to the stored history. No day is ever closed, so a reading that arrives months
late still updates its day, and no totals have to be kept in memory: the work
of a batch depends on its readings, not on the length of the history. The
history records the last batch that it holds, so a replayed batch is not added
twice, and the stream checkpoint makes a restart resume where it stopped
without losing or double-counting rows.
"""

from __future__ import annotations

import os
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession

from smogcast.plans.history import history_means, partials_of, stored_history


def start_daily_history_stream(
    spark: SparkSession,
    readings_stream: DataFrame,
    history_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
):
    """Start the stream that keeps ``history_path`` equal to the daily means of all readings so far."""
    history = stored_history(spark, history_path)
    stream_id: Future[str] = Future()  # stays the same when the stream restarts from its checkpoint

    def add(batch: DataFrame, batch_id: int) -> None:
        # A few files for each month, however many partitions a shuffle has.
        rows = partials_of(batch).coalesce(spark.sparkContext.defaultParallelism)
        history.add(rows, stream_id.result(), batch_id)

    writer = readings_stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(add)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    stream_id.set_result(query.id)
    return query


def stream_daily_history(
    spark: SparkSession, readings_path: str, output_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Run the stream over every reading available now and return the stored history."""
    schema = spark.read.parquet(readings_path).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        _as_stream_path(spark, readings_path)
    )
    history_path = os.path.join(output_dir, "versions")
    query = start_daily_history_stream(spark, stream, history_path, os.path.join(output_dir, "_batches"))
    query.awaitTermination()
    return history_means(stored_history(spark, history_path))


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """A file stream reads folders; a single Parquet file is read through a one-file glob."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(found).isFile():
        head, tail = os.path.split(path)
        return os.path.join(head, tail[:-1] + "[" + tail[-1] + "]")
    return path
