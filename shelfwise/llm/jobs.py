"""The operators applied to a folder of tables, with the parameters used in production.

Each job takes ``(spark, source_dir)``; the folder holds ``documents.parquet``,
``pages.parquet`` and so on.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontaminate, line_frequency, line_index, rule_ensemble, simhash, source_mix, url_rules, warc
from shelfwise.llm.personal_data import KINDS, find_personal_data
from shelfwise.llm.vector_codes import encode, fit_codebooks
from shelfwise.session import shared_folder
from shelfwise.sources.tables import stage

#: Hosts and paths that are blocked, and the parts of them that are allowed all the same.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

#: Shares of tokens in a training mix; what is not listed shares the rest, such as the hundredth left for
#: other and missing languages.
MIX = {
    "source": {"src0": 0.25},
    "lang": {"en": 0.495, "de": 0.198, "fr": 0.1782, "es": 0.1188},
    "topic": {"prose": 0.95},
}


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages may be used by their address, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, source_dir, "pages"), rules)


def training_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a sample whose sources, languages and topics have the shares of ``MIX``."""
    documents = read(spark, source_dir, "documents").withColumn("topic", source_mix.topic(F.col("text")))
    return source_mix.sample_to_targets(documents, MIX).select("doc_id", *MIX, "probability")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's record."""
    archives = warc.archive_pages(read(spark, source_dir, "pages"), f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}")
    described = stage(warc.read_archives(archives, with_payload=False), "records")
    captures = warc.assemble_captures(warc.read_archives(archives), described)
    return captures.select(
        warc.note("metadata.payload", "capture-id").cast("bigint").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        warc.note("metadata.payload", "first-capture-id").cast("bigint").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that contain benchmark items, also with a few changed characters."""
    return decontaminate.benchmark_hits(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones."""

    def held_out(doc_id: Column) -> Column:
        return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2

    return rule_ensemble.score_quality(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"), held_out)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, source_dir, "documents"), shingle_words=4, max_bits=4)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document."""
    return line_frequency.judge_documents(read(spark, source_dir, "documents"))


def shared_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents hold."""
    cleaned = line_index.remove_shared_lines(read(spark, source_dir, "documents"), min_documents=10, min_chars=1)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """A code of four bytes for every embedding, what it loses, and what the codes of its label lose together."""
    embeddings = read(spark, source_dir, "embeddings")
    books = fit_codebooks(embeddings)
    coded = stage(encode(embeddings, books, carry=("label",)), "vector-codes")
    # Staged, so that Spark sees how small the sums are, or can split a label that holds many rows.
    losses = stage(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return coded.join(losses, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds personal data, and how much of each kind the patterns alone find."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    sure = F.filter("spans", lambda s: s["by_pattern"])
    counts = [F.expr(f"cast(size(filter(spans, s -> s.by_pattern AND s.kind = '{kind}')) AS bigint)").alias(f"n_{kind}") for kind in KINDS]
    found = find_personal_data(read(spark, source_dir, "documents"))
    return found.select("doc_id", *counts, F.sha2(listed(sure).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
