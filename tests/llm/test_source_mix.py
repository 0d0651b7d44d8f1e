"""Raked weights against their marginals, and the sample's shares against the targets."""

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.jobs import MIX
from shelfwise.llm.source_mix import OTHER, rake, reached_shares, sample_to_targets, topic


@pytest.fixture
def documents(spark):
    i = F.col("id")
    return spark.range(40000).select(
        i.alias("doc_id"),
        F.repeat(F.lit("w "), (i % 7 + 1).cast("int")).alias("text"),
        F.when(i % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), i % 50)).alias("source"),
        F.when(i % 5 < 3, "en").when(i % 5 == 3, "de").alias("lang"),
        F.lit(0.5).alias("probability"),
    )


def shares(df, column):
    total = df.agg(F.sum(F.size(F.split("text", " ")) - 1)).first()[0]
    return {r[0]: r[1] / total for r in df.groupBy(column).agg(F.sum(F.size(F.split("text", " ")) - 1)).collect()}


def test_weights_meet_all_marginals(spark):
    cells = spark.createDataFrame([(a, b, 10 * i + 3) for i, (a, b) in enumerate((a, b) for a in "xyz" for b in "pq*")], "a string, b string, tokens bigint")
    targets = {"a": {"x": 0.2, "y": 0.5, "z": 0.3}, "b": {"p": 0.6, "q": 0.1}}
    rows = rake(cells, targets, 0.2).collect()
    for d, t in {"a": targets["a"], "b": {"p": 0.6, "q": 0.1, OTHER: 0.3}}.items():
        assert {v: round(sum(r.weight for r in rows if r[d] == v), 3) for v in t} == t


def test_sample_has_target_shares(documents):
    kept = sample_to_targets(documents, {"source": {"hot": 0.2}, "lang": {"en": 0.5, "de": 0.3}}).cache()
    assert set(kept.columns) == set(documents.columns)
    assert shares(kept, "source")["hot"] == pytest.approx(0.2, abs=0.02)
    assert shares(kept, "lang") == pytest.approx({"en": 0.5, "de": 0.3, None: 0.2}, abs=0.02)
    assert kept.count() == pytest.approx(0.6 * documents.count(), rel=0.03)


def test_a_class_short_of_tokens_keeps_all_and_shrinks_nothing_else(documents):
    targets = {"source": {"hot": 0.3}, "lang": {"en": 0.5, "de": 0.3, "fr": 0.01}}
    languages = documents.where("lang IS NOT NULL")
    one_more = languages.withColumn("lang", F.when(F.col("doc_id") == 0, "fr").otherwise(F.col("lang")))
    rare = one_more.withColumn("lang", F.when(F.col("doc_id") == 1, None).otherwise(F.col("lang")))
    few = [{r.doc_id for r in sample_to_targets(d, targets).select("doc_id").collect()} for d in (languages, one_more, rare)]
    assert {0, 1} <= few[2] and 0 in few[1]
    assert all(len(few[0] ^ other) < 0.02 * len(few[0]) for other in few[1:])
    classes = [F.when(F.col("source") == "hot", "hot").otherwise(OTHER).alias("source"), F.coalesce("lang", F.lit(OTHER)).alias("lang")]
    cells = rare.groupBy(*classes).agg(F.count("*").alias("tokens"))
    reached = {(r.dimension, r.value): (r.target, r.reached) for r in reached_shares(rake(cells, targets), targets).collect()}
    assert reached["lang", "fr"][1] < 0.001 < reached["lang", "fr"][0]
    assert reached["source", "hot"][1] == pytest.approx(0.3, abs=1e-3)


def test_absent_classes_and_empty_tables(spark, documents):
    kept = sample_to_targets(documents, {"source": {"absent": 0.9}, "lang": {"en": 1.0}}, sample=1.0)
    assert kept.count() == documents.where("lang = 'en'").count()
    assert sample_to_targets(documents.limit(0), {"lang": {"en": 0.5}}).count() == 0
    odd = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (None, "a b", "en")], "doc_id bigint, text string, lang string")
    assert sample_to_targets(odd, {"lang": {"en": 0.5}}, sample=1.0).count() == 3


def test_training_mix_keeps_other_and_missing_languages(spark):
    i = F.col("id")
    lang = F.when(i % 50 == 0, None).when(i % 50 == 1, "pt").otherwise(F.element_at(F.array(*map(F.lit, MIX["lang"])), (i % 4 + 1).cast("int")))
    source = F.concat(F.lit("src"), F.floor(i / 50) % 3)
    docs = spark.range(10000).select(i.alias("doc_id"), F.lit("a b c").alias("text"), source.alias("source"), lang.alias("lang"), F.lit("prose").alias("topic"))
    kept = {r.lang for r in sample_to_targets(docs, MIX).select("lang").distinct().collect()}
    assert kept == {*MIX["lang"], "pt", None}


def test_topics(spark):
    texts = ["All rights reserved.", "mail a.b@example.org now", "a | b | c | d", "plain words", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(topic(F.col("text"))).collect()
    assert [r[0] for r in rows] == ["licence", "contact", "table", "prose", "prose"]
