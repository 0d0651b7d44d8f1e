"""The corpus pipeline and the jobs on the smallest tables."""

import hashlib

import corpus_pipeline
from pyspark.sql import functions as F

from shelfwise.llm import jobs


def test_pipeline_stages(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    docs = jobs.read(spark, source, "documents")
    columns, last = docs.columns, None
    for name, step in corpus_pipeline.STAGES:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = step(spark, docs, source).cache()
        after = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(after) == len(set(after)) and set(after) <= before
        assert (set(after) == before) == (name == "line_dedup")
        last = name
        if name != "mixing":
            assert docs.columns == columns
    assert last == "mixing" and docs.count() > 0


def test_copies_keep_the_lines_that_only_they_share(spark):
    menu = "home and news and sport and weather and travel and more from all of us here"
    own = [" ".join(f"w{i}x{k}" for k in range(8)) for i in range(12)]
    copied = "one article that stands\nin many places"
    rows = [(i, f"{menu}\n{text}") for i, text in enumerate(own)] + [(100 + i, f"{copied}\n{menu}") for i in range(12)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    got = {r.doc_id: r.text for r in corpus_pipeline.line_dedup(spark, docs, "").collect()}
    assert got == dict(enumerate(own)) | {100 + i: copied for i in range(12)}


def test_pipeline_handles_odd_tables(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/odd").count() > 0


def test_archived_pages(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    pages = {r.page_id: (r.html or "").encode() for r in jobs.read(spark, source, "pages").collect()}
    got = {r.page_id: r for r in jobs.archived_pages(spark, source).collect()}
    assert {k: (r.payload_bytes, r.payload_digest) for k, r in got.items()} == {k: (len(v), hashlib.sha256(v).hexdigest()) for k, v in pages.items()}


def test_quality_scores_on_held_out_documents(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    scored = jobs.quality_scores(spark, source).where("held_out").join(jobs.read(spark, source, "labels"), "doc_id")
    right, n = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")), F.count(F.lit(1))).first()
    assert n > 50 and right > 0.95


def test_jobs_return_a_row_for_each_odd_row(spark, data_dir):
    source = f"{data_dir}/odd"
    documents, pages = (jobs.read(spark, source, t).count() for t in ("documents", "pages"))
    assert jobs.url_verdicts(spark, source).count() == pages
    for job in (jobs.quality_scores, jobs.near_duplicate_documents, jobs.document_quality, jobs.shared_line_removal):
        assert job(spark, source).count() == documents
    assert jobs.benchmark_leaks(spark, source).count() >= 0
    assert 0 < jobs.training_mix(spark, source).count() <= documents
