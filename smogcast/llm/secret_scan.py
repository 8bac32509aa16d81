"""Secrets in documents: known forms, and strings whose characters are too random for prose.

Three forms are found by pattern: values assigned to a name such as `password`, access keys that
begin with `AKIA`, and long runs of hexadecimal digits. Beside them, every other long string of key
characters is a candidate. A window slides over it, and the Shannon entropy of its characters, kept
up to date by counting what enters and leaves, is compared with the threshold of the string's
character class. Strings of the allow-list's forms are not secrets.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.tables import table

KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Character classes, tried in this order, with the entropy in bits that a window must reach.
CLASSES = (
    (re.compile(r"[A-Za-z]+"), 4.0),
    (re.compile(r"[0-9A-Fa-f]+"), 3.0),
    (re.compile(r"[A-Za-z0-9]+"), 3.5),
    (re.compile(r".+"), 3.7),
)
_MARKS = "+/_=-"
#: A word in one case, capitalised or in camel case, abbreviations included. Longer runs of one case are no words.
_WORD = r"(?:[A-Z]{1,19}|[A-Z]{0,8}[a-z]{1,19}(?:[A-Z]{1,8}[a-z]{2,19})*[A-Z]{0,8})"
#: Forms of random-looking strings that are public: UUIDs, dates and numbers, words joined by marks, and paths.
ALLOWED = re.compile(
    rf"[0-9A-Fa-f]{{8}}(-[0-9A-Fa-f]{{4}}){{3}}-[0-9A-Fa-f]{{12}}|[0-9+/_=-]+|{_WORD}?([+/_=-]+({_WORD}|[0-9]{{1,4}}))*[+/_=-]*"
)
#: Fillers that manuals put in place of secrets. They are cut out, and what stands beside them is tested.
PLACEHOLDER = re.compile(r"EXAMPLE|example|XXXX+|xxxx+|abcdefgh|ABCDEFGH|12345678")

_SPANS = "id long, spans array<struct<kind:string,start:int,end:int>>"


def window_entropy(text: str, width: int = WINDOW) -> float:
    """Largest Shannon entropy, in bits, of any `width` neighbouring characters."""
    terms = [n * math.log2(n) if n else 0.0 for n in range(width + 2)]
    counts: Counter[str] = Counter()
    total = least = 0.0
    for i, char in enumerate(text):
        total += terms[counts[char] + 1] - terms[counts[char]]
        counts[char] += 1
        if i >= width:
            old = text[i - width]
            total += terms[counts[old] - 1] - terms[counts[old]]
            counts[old] -= 1
        if i == width - 1 or (i >= width and total < least):
            least = total
    return math.log2(width) - least / width if len(text) >= width else 0.0


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans of one text, as (kind, start, end) in code points, by start and then by kind."""
    if not text:
        return []
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    # Known spans joined where they overlap; both they and the candidates are passed from left to right.
    known: list[list[int]] = []
    for start, end in sorted((start, end) for start, _, end in spans):
        if known and start < known[-1][1]:
            known[-1][1] = max(known[-1][1], end)
        else:
            known.append([start, end])
    passed = 0
    for m in _CANDIDATE.finditer(text):
        while passed < len(known) and known[passed][1] <= m.start():
            passed += 1
        for whole in _outside(text, m.start(), m.end(), known, passed):
            fillers = [[f.start(), f.end()] for f in PLACEHOLDER.finditer(text, *whole)]
            spans += [(start, 3, end) for start, end in _outside(text, *whole, fillers, 0) if _is_random(text[start:end])]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def _is_random(part: str) -> bool:
    if len(part) < WINDOW or ALLOWED.fullmatch(part):
        return False
    return window_entropy(part) >= next(bits for form, bits in CLASSES if form.fullmatch(part))


def _outside(text: str, start: int, end: int, known: list[list[int]], first: int) -> Iterator[tuple[int, int]]:
    """Parts of a candidate between the known spans from number `first` on, without the marks beside these."""
    while first < len(known) and known[first][0] < end:
        before = text[start : max(start, known[first][0])].rstrip(_MARKS)
        yield start, start + len(before)
        start = min(end, known[first][1])
        start = end - len(text[start:end].lstrip(_MARKS))
        first += 1
    yield start, end


def secret_spans(docs: DataFrame) -> DataFrame:
    """Find the secrets in the whole text of every row.

    `docs` has `doc_id` and `text`; other columns are ignored. Returns one row per input row:
    `doc_id` and `spans`, an array of `kind`, `start` and `end` (code points, end exclusive), sorted
    by start and then by kind as in `KINDS`. It is empty for null and empty texts. Spans of
    different kinds may overlap, but `entropy` ones overlap no others.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": kind, "start": start, "end": end} for kind, start, end in find_secrets(text.as_py())]
                for text in batch.column("text")
            ]
            spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, spans)], names=["id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, _SPANS).withColumnRenamed("id", "doc_id")


def documents_with_secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets, counted by kind and written out as `kind:start:end`."""
    found = secret_spans(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "entropy")).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
