"""From raw documents to a training corpus, in five stages that each write a table.

``run(spark, source_dir)`` applies the stages to the documents of a folder: rejects
documents of poor quality, removes lines that many documents share, keeps one of each
group of near copies, drops documents that hold benchmark items, and samples what is
left to the target mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontaminate, line_frequency, line_index, simhash, source_mix
from shelfwise.llm.jobs import MIX, read
from shelfwise.sources.tables import stage

#: Which texts are near copies of each other.
NEAR = {"shingle_words": 4, "max_bits": 4}


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with the texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without the boilerplate lines of their hosts."""
    return _measured(line_frequency.keep_good_documents(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without lines that ten or more documents hold beside text of their own.

    Copies of one text don't make its lines shared ones; the next stage keeps one of them.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cleaned = line_index.remove_shared_lines(docs, min_documents=10, own_share=0.2, carry=[*others, "n_chars"])
    return _measured(cleaned).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs, **NEAR)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontaminate.drop_contaminated(docs, read(spark, source_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """A sample with the target shares of sources, languages and topics."""
    return source_mix.sample_to_targets(docs.withColumn("topic", source_mix.topic(F.col("text"))), MIX)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``; each writes its result to the shared folder."""
    docs = read(spark, source_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, source_dir), name)
    return docs
