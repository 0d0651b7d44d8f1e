"""The rule ensemble's held-out accuracy on made-up texts, and its compiled score against its rules."""

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.rule_ensemble import RuleEnsemble, Rule, score_quality


def held_out(doc_id):
    return F.pmod(doc_id, F.lit(3)) == 0


@pytest.fixture(scope="module")
def texts():
    """Made-up prose, and three kinds of made-up junk."""
    rng = random.Random(8)
    out = []
    for i in range(600):
        words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 120))]
        junk = [" ".join(w + "###" for w in words), " ".join(words[:1] * 80), " ".join(w.upper() + "!!" for w in words)]
        out.append((i, " ".join(words) + ".", 1) if i % 4 else (i, rng.choice(junk), 0))
    return out


def test_held_out_accuracy(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in texts], "doc_id bigint, text string, digits string")
    labels = spark.createDataFrame([(i, q) for i, _, q in texts], "doc_id bigint, quality int")
    got = {r.doc_id: r for r in score_quality(docs, labels, held_out).collect()}
    tested = [(got[i].predicted, q) for i, _, q in texts if got[i].held_out]
    assert len(tested) == 200 and sum(p == q for p, q in tested) >= 190
    assert all(0 <= r.score <= 1 for r in got.values())


def test_compiled_score(spark):
    ensemble = RuleEnsemble(-1.0, {Rule((("a", "<=", 2.0), ("b", ">", 1.0))): 3.0, Rule((("a", ">", 2.0),)): 1.0})
    rows = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0), (3.0, 0.0)], "a double, b double").select(ensemble.score()).collect()
    assert [round(r[0], 4) for r in rows] == [0.8808, 0.2689, 0.5]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "a b"), (3, "a " * 50000)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id bigint, quality int")
    assert [r.predicted for r in score_quality(docs, labels, held_out).collect()] == [1] * 5
    assert {r.score for r in score_quality(docs, labels.limit(0), held_out).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels, held_out).count() == 0
