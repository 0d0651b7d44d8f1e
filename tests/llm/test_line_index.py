"""Shared-line removal against plain Python, and the perfect hash against its definition."""

import random
import re
from collections import Counter

import numpy as np

from shelfwise.llm import line_index

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(SPACE))


def plain(texts, least):
    lines = [(t or "").split("\n") for t in texts]
    held = Counter(k for own in lines for k in {key(x) for x in own})
    keep = [[x for x in own if not key(x) or held[key(x)] < least] for own in lines]
    return {i: ("\n".join(k), len(own), len(own) - len(k)) for i, (own, k) in enumerate(zip(lines, keep, strict=True))}


def test_perfect_hash_numbers_keys_without_gaps():
    for n in (0, 1, 2, 64, 5000):
        keys = np.unique(np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64))
        assert sorted(line_index.PerfectHash.build(keys).numbers(keys).tolist()) == list(range(len(keys)))


def test_removal_matches_plain_python(spark, monkeypatch):
    monkeypatch.setattr(line_index, "SHARD_LINES", 20)
    rng = random.Random(4)
    pool = [f"Line {i} é" for i in range(150)] + ["", " ", "\x0bLINE 1 É", " line 1 é\r", "LINE 1 é "]
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(12))) for _ in range(300)]
    texts += [None, "", "\n\n", "once", "line 3 é\n" * 20000, "x" * 200000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id bigint, text string, n_lines int")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_index.remove_shared_lines(docs, 10).collect()}
    assert got == plain(texts, 10)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (None, "b\nc")], "doc_id bigint, text string")
    assert sorted(r.text for r in line_index.remove_shared_lines(docs, 3).collect()) == ["a", "a", "c"]
    assert line_index.remove_shared_lines(docs.limit(0), 3).count() == 0


def test_copies_lose_only_what_other_documents_share(spark):
    menu = "home, news"
    rows = [(i, f"{menu}\none line that is copied\nanother", "en") for i in range(5)] + [(10 + i, f"another\n{menu}\nsomething of its own, {i}", None) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = line_index.remove_shared_lines(docs, 3, own_share=0.5, carry=["lang"]).collect()
    want = [("one line that is copied", 2, "en")] * 5 + [(f"something of its own, {i}", 2, None) for i in range(3)]
    assert sorted(((r.text, r.n_dropped, r.lang) for r in got), key=str) == sorted(want, key=str)
