"""Single cases that text operators once missed. All keys and pages are made up for the tests."""

import time

import pytest

import corpus_pipeline
from smogcast.llm import secret_scan
from smogcast.llm.licenses import license_notices
from smogcast.llm.mixing import mix_sources
from smogcast.llm.page_tree import parse

KEY = "q7Rz0Kd93LmWx2Tb8Vn5YhPc"


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (f"example/{KEY}", [KEY]),
        (f"my_example_key={KEY}", [f"key={KEY}"]),
        (f"{KEY}12345678{KEY}", [KEY, KEY]),
        ("xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx", []),
        ("path/to/example/of/some/longer-name", []),
    ],
)
def test_only_the_filler_of_a_string_is_no_secret(text, found):
    assert [text[a:b] for kind, a, b in secret_scan.find_secrets(text) if kind == "entropy"] == found


def test_formulas_stay_in_their_sentence():
    page = parse("<p>The sum <math><mi>x</mi><mo>+</mo><mi>y</mi><annotation>x+y</annotation></math> is small.</p>")
    assert [text for _, text in page.blocks] == ["The sum x+y is small."]


def test_deeply_nested_pages_take_linear_time():
    start = time.process_time()
    page = parse("<div>" * 100_000 + "deep" + "</div></section>" * 100_000)
    assert [text for _, text in page.blocks] == ["deep"] and time.process_time() - start < 20


def test_paragraphs_and_items_still_end_each_other():
    page = parse("<ul><li>one<li>two<p>three<p>four</ul><p>five<div>six</div>")
    assert [(page.elements[e].tag, text) for e, text in page.blocks] == [
        ("li", "one"), ("li", "two"), ("p", "three"), ("p", "four"), ("p", "five"), ("div", "six")
    ]


def test_late_identifiers_of_a_long_line(spark):
    line = "SPDX-License-Identifier: MIT OR " + "LicenseRef-Other OR " * 60 + "Zlib\nthis OR ISC"
    found = license_notices(spark.createDataFrame([(1, line)], "doc_id long, text string"))
    assert {r.license for r in found.collect()} == {"MIT", "Zlib"}


def test_mixing_keeps_columns_with_the_names_of_its_own_figures(spark):
    docs = spark.createDataFrame(
        [(n, "a b c", "s", "kept", "kept", "kept") for n in range(9)],
        "doc_id long, text string, source string, mean string, tilt string, middle_shift string",
    )
    rows = mix_sources(docs).collect()
    assert len(rows) == 9 and {(r["mean"], r["tilt"], r["middle_shift"]) for r in rows} == {("kept",) * 3}


def test_the_pipeline_keeps_the_users_own_columns(spark, scratch):
    """Three documents of each kind: plain ones, exact copies and ones with a benchmark item inside."""
    item = "which of these seven rivers flows north through three old cities"
    plain = [" ".join(f"word{n}x{k}" for k in range(30)) for n in range(4)]
    texts = [*plain, plain[0], None, f"{plain[1][:99]} {item} end"]
    own = ["mean", "target", "score", "size", "_row", "_kept", "copies"]
    rows = [(n, t, "en", "s", *[f"{c}{n}" for c in own]) for n, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in own)
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in found} <= {0, 1, 2, 3, 5} and {0, 5} & {r.doc_id for r in found}
    assert all(r[c] == f"{c}{r.doc_id}" for r in found for c in own)
    assert {"corpus_size", "shard", "slot"} <= set(found[0].asDict())
