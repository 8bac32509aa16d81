"""Text scores against a plain model that walks dictionaries, on texts made for the test."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogcast.llm import context_trie as trie
from smogcast.llm.text_scores import ORDER, score_texts

END = 256


def plain_score(text, follow):
    """Walk from the longest context to the shorter ones, paying for each escape and leaving out known symbols."""
    symbols = [END] * ORDER + list(text) + [END]
    score = 0.0
    for i in range(ORDER, len(symbols)):
        left_out = set()
        for length in range(ORDER, -1, -1):
            counts = {s: n for s, n in follow[tuple(symbols[i - length : i])].items() if s not in left_out}
            total = sum(counts.values())
            if symbols[i] in counts:
                score += math.log10((counts[symbols[i]] - 0.5) / total)
                break
            if total:
                score += math.log10(len(counts) / (2 * total))
                left_out |= set(counts)
        else:
            score -= math.log10(257 - len(left_out))
    return score


def learn(texts):
    follow = defaultdict(Counter)
    for text in texts:
        symbols = [END] * ORDER + list(text) + [END]
        for i in range(ORDER, len(symbols)):
            for length in range(ORDER + 1):
                follow[tuple(symbols[i - length : i])][symbols[i]] += 1
    return follow


def made_up_texts():
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdé", k=draw.randint(1, 6))) for _ in range(40)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)]
    return [None, "", " \n", "ONE  two\tthree", "one two three", "zzz 漢", *texts, texts[0], "ab " * 20_000]


@pytest.mark.parametrize("group_bytes", [1 << 25, 4_000])
def test_scores_equal_a_plain_model(spark, group_bytes):
    texts = made_up_texts()
    read = [b" ".join((t or "").encode().lower().split()) for t in texts]
    trained = [n % 4 != 1 for n in range(len(texts))]
    follow = learn([t for t, used in zip(read, trained, strict=True) if used])
    counts = Counter(w for t, used in zip(read, trained, strict=True) if used for w in [*t.split(), b"\n"])
    total, kinds = sum(counts.values()), len(counts)
    docs = spark.createDataFrame([(n, t, 5) for n, t in enumerate(texts)], "doc_id long, text string, group int")
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 4 != 1, group_bytes).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(read):
        tokens = [*text.split(), b"\n"]
        row = found[n]
        assert (row.trained, row.n_tokens, row.train_tokens) == (trained[n], len(tokens), total)
        assert row.n_known == sum(w in counts for w in tokens)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score == pytest.approx(plain_score(text, follow), rel=1e-9)


def test_chances_of_all_symbols_add_up_to_one():
    draw = np.random.default_rng(2)
    texts = [bytes(draw.integers(97, 101, draw.integers(0, 20)).astype(np.uint8)) for _ in range(12)]
    grams, counts = np.unique(trie.grams_of(texts, 3)[0], return_counts=True)
    levels = trie.build(grams, counts, range(4), [])
    for context in {*(grams >> trie.BITS).tolist(), 7}:
        assert (10 ** trie.log_chances(levels, (context << trie.BITS) + np.arange(257))).sum() == pytest.approx(1)


def test_without_documents_or_training(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, None)], "doc_id long, text string")
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    rows = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert sorted(r.score for r in rows) == pytest.approx([-4 * math.log10(257)] * 2 + [-math.log10(257)])
    assert {(r.n_known, r.train_tokens, r.trained) for r in rows} == {(0, 0, False)}
