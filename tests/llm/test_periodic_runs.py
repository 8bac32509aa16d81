"""Periodic runs against a search that tries every period at every word, on texts made for the tests."""

import random

import numpy as np

from smogcast.llm.grammar import Grammar
from smogcast.llm.periodic_runs import find_runs, periodic_runs


def all_runs(words):
    """Start, length and period of each run, by comparing every word with the one a period later."""
    best = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(6, 4 * q):
                best.setdefault((start, i + q), q)
            i += i == start
    return sorted(((a, b - a, q) for (a, b), q in best.items()), key=lambda r: (r[0], r[2]))


def made_up_words(draw):
    size, letters = draw.randint(0, 70), draw.choice([1, 2, 3, 6])
    words = [bytes([97 + draw.randrange(letters)]) for _ in range(size)]
    if size and draw.random() < 0.6:
        a, p = draw.randrange(size), draw.randint(1, 9)
        words = words[:a] + [words[a + (i - a) % min(p, size - a)] for i in range(a, size)]
    return words


def test_runs_equal_brute_force():
    draw = random.Random(5)
    for _ in range(400):
        texts = [made_up_words(draw) for _ in range(4)]
        assert [list(map(tuple, r.tolist())) for r in find_runs(texts)] == [all_runs(w) for w in texts]


def test_grammar_extensions_equal_comparison():
    draw = np.random.default_rng(3)
    for letters in (1, 2, 4):
        middle = draw.integers(0, letters, 300)
        grammar = Grammar(np.concatenate([[-1], middle, [-2]]))
        i = draw.integers(1, 300, 200)
        j = draw.integers(1, 301, 200)
        i, j = i[i < j], j[i < j]
        text = np.concatenate([[-1], middle, [-2]])
        for a, b, ahead, back in zip(i, j, grammar.forward(i, j), grammar.backward(i, j), strict=True):
            assert (text[a : a + ahead] == text[b : b + ahead]).all() and text[a + ahead] != text[b + ahead]
            assert (text[a - back + 1 : a + 1] == text[b - back + 1 : b + 1]).all() and text[a - back] != text[b - back]


def test_odd_rows_and_collapsed_texts(spark):
    loop = "go on " * 5
    texts = [None, "", " \t\n", "one", loop, loop, "start\n" + "Élan " * 9 + "end", "x y " * 40_000]
    rows = [(n, t, n, "kept") for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, period string")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert [found[n].collapsed for n in range(8)] == ["", "", "", "one", "go on", "go on", "start Élan end", "x y"]
    assert [tuple(r) for r in found[6].runs] == [(1, 9, 1)] and found[7].runs[0].length == 80_000
    assert found[4].period == "kept" and found[0].text is None and found[0].n_words == 0
    assert periodic_runs(docs.limit(0)).count() == 0
