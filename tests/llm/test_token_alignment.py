"""Groups and link counts against a plain walk over the tokens' bytes."""

import os
from collections import Counter
from hashlib import sha256

import pytest

from smogcast.llm.token_alignment import BYTE_BPE_FILE, PIECE_FILE, align_tokens, aligner, count_links

TEXTS = [
    None, "", " ", "\n", "aé漢 <s> 𝄞 x", "  two  spaces ", "▁ changed", "<|endoftext|> </s>", "tab\tand\nline\r\n",
    "𝄞𝄞é", "zero \x00 byte", "é ﬁ", "<0x41>", "the same text", "the same text", "naïve café " * 3_000,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/{BYTE_BPE_FILE}", f"{folder}/{PIECE_FILE}"


def plain_groups(tool, text):
    """Add up the tokens' bytes on both sides and cut where the sums agree."""
    if not text:
        return []
    data = (" " + text).encode()
    sides = [tool._a.encode(" " + text, add_special_tokens=False).ids, tool._b.encode(text)]
    names = [tool.a_bytes, tool.b_bytes]
    if any(b"".join(n[i] for i in ids) != data for ids, n in zip(sides, names, strict=True)):
        return []
    groups, group, ends = [], ([], []), [0, 0]
    rest = [list(ids) for ids in sides]
    while rest[0] or rest[1]:
        side = 0 if ends[0] <= ends[1] else 1
        token = rest[side].pop(0)
        group[side].append(token)
        ends[side] += len(names[side][token])
        if ends[0] == ends[1]:
            groups.append(group)
            group = ([], [])
    return groups


def test_groups_and_counts_equal_a_plain_walk(spark, files):
    tool = aligner(*files)
    groups = [plain_groups(tool, t) for t in TEXTS]
    total = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    highest = {}
    for (_, b), n in total.items():
        highest[b] = max(n, highest.get(b, 0))
    docs = spark.createDataFrame([(n, t, 7) for n, t in enumerate(TEXTS)], "doc_id long, text string, pair int")
    for r in count_links(docs.repartition(3), *files).collect():
        found = groups[r.doc_id]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        links = [(a[-1], b[-1]) for a, b in found]
        assert r.groups_sha256 == (sha256(written.encode()).hexdigest() if found else "")
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in found), sum(len(b) for _, b in found))
        assert (r.n_groups, r.n_links, r.count_sum) == (len(found), len(found), sum(total[k] for k in links))
        assert r.n_best == sum(total[k] == highest[k[1]] for k in links)


def test_aligned_tokens_give_back_the_text(spark, files):
    tool = aligner(*files)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in align_tokens(docs, *files).collect():
        if r.a:
            for ids, names in ((r.a, tool.a_bytes), (r.b, tool.b_bytes)):
                assert b"".join(names[i] for i in ids).decode() == " " + TEXTS[r.doc_id]
            assert r.a_last[-1] == len(r.a) - 1 and r.b_last[-1] == len(r.b) - 1


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_links(docs, *files).count() == 0
    one = spark.createDataFrame([(None, None)], "doc_id long, text string")
    assert tuple(count_links(one, *files).first()) == (None, 0, 0, 0, 0, 0, 0, "")
