"""Benchmark hits against a plain edit-distance table over made-up texts."""

import random

from shelfwise.llm import decontaminate
from shelfwise.llm.decontaminate import Budget, Pattern, benchmark_hits, drop_contaminated, normalise


def plain_distance(item, text):
    """The least edit distance between item and any part of text, by the full table."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, d in enumerate(item):
            new.append(min(row[i] + (c != d), row[i + 1] + 1, new[i] + 1))
        row, best = new, min(best, new[-1])
    return best


def edited(rng, text, errors):
    for _ in range(errors):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", text[at] + "z"]) + text[at + 1 :]
    return text


def test_distance_is_exact():
    rng = random.Random(6)
    for _ in range(200):
        item = "".join(rng.choices("abc ", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abc ", k=rng.randint(0, 90))) + edited(rng, item, rng.randrange(6))
        assert Pattern([0], item, 0.1).distance(text) == plain_distance(item, text)


def test_hits_match_plain_search(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 300)
    rng = random.Random(7)

    def word():
        return "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))

    def prose(n):
        return " ".join(word() for _ in range(n))

    items = [(i, prose(rng.choice([5, 15, 25]))) for i in range(12)] + [(98, None), (99, "")]
    items.append((50, items[1][1].upper()))
    texts = [None, "", prose(5), "a " * 50000]
    for _ in range(60):
        item = rng.choice(items[:12])[1]
        texts.append(f"{prose(20)} {edited(rng, item, rng.randrange(9))}\n {prose(20)}")
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    budget = Budget(errors=0.05, min_chars=30)
    got = {(r.doc_id, r.item_id) for r in benchmark_hits(docs, bench, budget).collect()}
    expected = {
        (d, i) for i, item in items if len(item or "") >= 30 for d, t in enumerate(texts)
        if len(t or "") < 9999 and plain_distance(normalise(item), normalise(t)) <= int(len(normalise(item)) * 0.05)
    }
    assert expected and got == expected
    assert {r.doc_id for r in drop_contaminated(docs, bench, Budget(0.05, 30)).collect()} == set(range(len(texts))) - {d for d, _ in expected}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x" * 80), (1, "x" * 80)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, "X" * 60)], "item_id bigint, text string")
    assert benchmark_hits(docs, bench).count() == 2
    assert benchmark_hits(docs.limit(0), bench).count() == 0
    assert benchmark_hits(docs, bench.limit(0)).count() == 0
