"""Tables that are stored in versions, each of which appears whole or not at all.

An update writes new files for the months that it changes and then adds one small file, which lists the folders of every
month. That file is the version: until it is there, readers see the one before it, and a stopped update leaves
nothing but unused files. Later updates never touch earlier files, so every version can be read again. Nothing is
deleted, so the store grows with each update by the months that it rewrites.

Tables whose rows can be combined, such as sums, also take additions. An addition writes only its own rows, and readers
combine them with the earlier ones. Every `MERGED_AT_ONCE` versions the latest additions are merged into one, and as
many merged ones again into one, so both the folders of a month and the times that a row is rewritten grow with the
logarithm of the number of additions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH = "stored_month"  # names the folders; no column of a stored table may have this name
MERGED_AT_ONCE = 8


class CommitLog:
    """Numbered JSON documents below `path`. Each appears with all of its content, and none is ever changed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def numbers(self) -> list[int]:
        """Numbers of all documents, oldest first. A failed read is an error, never an empty log."""
        folder = self._hadoop.Path(self._path)
        if not self._files.exists(folder):
            return []
        names = [f.getPath().getName() for f in self._files.listStatus(folder)]
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0].isdigit())

    def read(self, number: int | None = None) -> dict:
        """The newest or the numbered document; empty while there is none."""
        number = number if number is not None else max(self.numbers(), default=None)
        if number is None:
            return {}
        stored = self._spark.read.text(f"{self._path}/{number:09d}.json", wholetext=True)
        return json.loads(stored.first()["value"])

    def commit(self, number: int, document: dict) -> None:
        """Write the document beside its place first, then move it there."""
        draft = self._hadoop.Path(f"{self._path}/_{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        try:
            out.write(json.dumps(document, sort_keys=True).encode())
        finally:
            out.close()
        place = self._hadoop.Path(f"{self._path}/{number:09d}.json")
        if self._files.exists(place) or not self._files.rename(draft, place):
            raise RuntimeError(f"another update has already written number {number} of {self._path}")


class VersionedTable:
    """Rows with a column `date`, stored by month below `path`. `combine` makes one row of all that have the same key."""

    def __init__(self, spark: SparkSession, path: str, schema: str, combine: Callable[[DataFrame], DataFrame] | None = None):
        self._spark, self._path, self._schema, self._combine = spark, path, schema, combine
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._log = CommitLog(spark, f"{path}/_versions")

    def versions(self) -> list[int]:
        """Numbers of all versions, oldest first. A failed read is an error, never an empty table."""
        return self._log.numbers()

    def read(self, version: int | None = None, months: Iterable[str] | None = None) -> DataFrame:
        """The newest or the named version, or only some of its months (`yyyy-MM`); empty while there is none."""
        found = self._stored(version)[0]
        wanted = found.keys() if months is None else found.keys() & set(months)
        return self._rows({m: found[m] for m in sorted(wanted)})

    def update(self, rows: DataFrame, whole: bool = False, emptied: Iterable[str] = ()) -> int:
        """Add a version in which the months of `rows` hold these rows; others stay, unless `rows` is the `whole` table.

        Months in `emptied` have no rows left, unless `rows` brings some.
        """
        based_on = max(self.versions(), default=0)
        written = self._write(rows, based_on + 1)
        stored, added = self._stored(based_on) if based_on else ({}, {})
        months = {} if whole else {month: places for month, places in stored.items() if month not in set(emptied)}
        self._commit(based_on + 1, months | written, added)
        return based_on + 1

    def add(self, rows: DataFrame, source: str, number: int) -> int:
        """Add a version with `rows` besides the stored ones, and return the newest version.

        A source numbers its additions upwards from 0. One that is stored already is not added again. Number 0 of a new
        source starts the table anew, because that source will bring all rows.
        """
        based_on = max(self.versions(), default=0)
        months, added = self._stored(based_on) if based_on else ({}, {})
        if number <= added.get(source, -1):
            return based_on
        if number == 0:
            months = {}
        version = based_on + 1
        for month, places in self._write(rows, version).items():
            months[month] = months.get(month, []) + places
        merged = 1
        while version % (merged * MERGED_AT_ONCE) == 0:
            merged *= MERGED_AT_ONCE
        recent = {m: [p for p in places if _version_of(p) > version - merged] for m, places in months.items()}
        recent = {m: places for m, places in recent.items() if len(places) > 1}
        if recent:
            for month, places in self._write(self._rows(recent), version).items():
                months[month] = [p for p in months[month] if p not in recent[month]] + places
        self._commit(version, months, {source: number})
        return version

    def _stored(self, version: int | None) -> tuple[dict[str, list[str]], dict[str, int]]:
        """The folders of each month, and the last addition of the source that adds to the table."""
        found = self._log.read(version)
        # Stores of earlier releases list the months alone, with one folder each.
        months = found.get("months", found)
        return {m: [p] if isinstance(p, str) else p for m, p in months.items()}, found.get("added", {})

    def _rows(self, months: dict[str, list[str]]) -> DataFrame:
        def load(chosen: dict[str, list[str]]) -> DataFrame:
            paths = [f"{self._path}/{place}/{MONTH}={month}" for month, places in chosen.items() for place in places]
            return self._spark.read.schema(self._schema).parquet(*paths)

        whole = {m: places for m, places in months.items() if len(places) == 1}
        parts = {m: places for m, places in months.items() if len(places) > 1}
        if not parts:
            return load(whole) if whole else self._spark.createDataFrame([], self._schema)
        combined = self._combine(load(parts))
        return load(whole).unionByName(combined) if whole else combined

    def _write(self, rows: DataFrame, version: int) -> dict[str, list[str]]:
        """Write the rows for a version to come, and return the new folder of each of their months."""
        folder = f"data-{version:09d}-{uuid.uuid4().hex}"
        rows.withColumn(MONTH, F.date_format("date", "yyyy-MM")).write.partitionBy(MONTH).parquet(f"{self._path}/{folder}")
        names = [f.getPath().getName() for f in self._files.listStatus(self._hadoop.Path(f"{self._path}/{folder}"))]
        return {n.removeprefix(f"{MONTH}="): [folder] for n in names if n.startswith(f"{MONTH}=")}

    def _commit(self, version: int, months: dict[str, list[str]], added: dict[str, int] | None = None) -> None:
        self._log.commit(version, {"months": months, "added": added or {}})


def _version_of(folder: str) -> int:
    """The version that a folder was written for; 0 for folders of earlier releases, which have no number."""
    parts = folder.split("-")
    return int(parts[1]) if len(parts) == 3 else 0
