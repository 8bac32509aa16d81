"""The main text of web pages, by boosted trees over the elements of each page.

The trees judge every block element by its subtree, its names and its siblings. One element's judgement
can contradict another's, as when a paragraph looks like an article but stands in a reader comment. So a
page is decoded as a whole: of all choices in which a dropped element drops all that it contains, the one
with the largest sum of log-odds is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm import boosting
from smogcast.llm.page_examples import example_page
from smogcast.llm.page_tree import Page, features, parse
from smogcast.llm.tables import table

TRAINING_PAGES = 600
_PAGES_AT_ONCE = 500


def train(pages: int = TRAINING_PAGES) -> boosting.Trees:
    """Learn from made-up pages which elements hold main text."""
    parsed = [parse(example_page(seed)) for seed in range(pages)]
    labels = [np.array(["data-main" in e.attributes or not k for k, e in enumerate(p.elements)]) for p in parsed]
    return boosting.fit(np.concatenate([features(p) for p in parsed]), np.concatenate(labels).astype(float))


def kept_elements(page: Page, odds: np.ndarray) -> list[bool]:
    """The most likely choice in which no kept element lies in a dropped one. The root is always kept."""
    count = len(page.elements)
    keep, drop = odds.tolist(), (-odds).tolist()
    for k in range(count - 1, 0, -1):
        above = page.elements[k].parent
        keep[above] += max(keep[k], drop[k])
        drop[above] += drop[k]
    kept = [True] * count
    for k in range(1, count):
        kept[k] = kept[page.elements[k].parent] and keep[k] > drop[k]
    return kept


def extract(model: boosting.Trees, sources: list[str | None]) -> list[str]:
    """Main text of each page: its blocks in order, with an empty line between them."""
    pages = [parse(s or "") for s in sources]
    if not pages:
        return []
    odds = boosting.log_odds(model, np.concatenate([features(p) for p in pages]))
    ends = np.cumsum([len(p.elements) for p in pages])
    texts = []
    for page, own in zip(pages, np.split(odds, ends[:-1]), strict=True):
        kept = kept_elements(page, own)
        texts.append("\n\n".join(text for owner, text in page.blocks if kept[owner]))
    return texts


def main_text(pages: DataFrame, model: boosting.Trees) -> DataFrame:
    """Extract the main text of every row's whole page.

    `pages` has `page_id`, `url` and `html`; other columns are ignored. Returns `page_id`, `url` and
    `text`. White space within a block is one space, character references are decoded, and blocks are
    joined by two line feeds. Pages that are null, empty or without main text have an empty text.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGES_AT_ONCE):
                part = batch.slice(start, _PAGES_AT_ONCE)
                texts = pa.array(extract(model, part.column("html").to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), texts], names=["page_id", "url", "text"]
                )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(scan, "page_id long, url string, text string")


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for all pages."""
    return main_text(table(spark, folder, "pages"), train()).withColumn("n_chars", F.char_length("text").cast("long"))
