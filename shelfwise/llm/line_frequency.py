"""Quality rules: counts within each text, and lines that too many documents of one host share.

Within a text, the rules look at its length and at words in repeated passages.
Across documents, every line is hashed and the distinct documents of its host
that hold it are counted.  A line that a stated number of them hold beside
content of their own is boilerplate and is taken out; a document with too little
content left is depleted and rejected.

All work is done by Spark's own functions.  Lines shuffle as 8-byte hashes, once
to be counted and once more, only those in common, to be charged to documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import SPACE, WORD, words
from shelfwise.sources.tables import stage

#: Words in a window that counts as a repeated passage.
WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """When a document fails.

    min_words, max_repeat_percent: limits within the text.
    host_documents: a line is boilerplate once so many distinct texts of its host
    hold it beside content of their own, however large the host is.
    content_left: the least share of characters outside boilerplate lines.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    host_documents: int = 10
    content_left: float = 0.2


def _windows(hashes: Column) -> Column:
    """A hash for every window of words, given the hash of each word."""
    starts = F.when(F.size(hashes) >= WINDOW, F.sequence(F.lit(0), F.size(hashes) - WINDOW)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))


def _repeat_words(windows: Column) -> Column:
    """Words covered by windows that stand in the text twice or more."""

    def repeated(in_order: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(in_order, i)["hash"] == F.get(in_order, j)["hash"], F.lit(False))

        return F.sort_array(F.transform(F.filter(in_order, lambda w, i: same(i, i - 1) | same(i, i + 1)), lambda w: w["at"]))

    def covered(starts: Column) -> Column:
        def add(seen: Column, at: Column) -> Column:
            return F.struct((seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n"), at.alias("last"))

        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), add)["n"]

    in_order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    # Each step is bound as a lambda's variable, so that Spark computes it once for a text and not once for each word.
    count = F.get(F.transform(F.transform(F.array(in_order), repeated), covered), F.lit(0))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(0)


def _host(host_col: str) -> Column:
    return F.coalesce(F.col(host_col).cast("string"), F.lit(""))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line, F.lit(SPACE))))


def text_counts(documents: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """One row per document: the counts within its text, a hash of the text, and a hash and length for each line."""
    text = F.coalesce(text_col, F.lit(""))
    lines = F.split("text", "\n")
    return (
        documents.select(F.col(id_col).alias("id"), _host(host_col).alias("host"), text.alias("text"))
        .withColumn("words", words(F.col("text")))
        .withColumn("full_lines", F.filter(lines, lambda l: l.rlike(WORD)))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("windows", _windows(F.col("hashes")))
        .select(
            "id",
            "host",
            F.xxhash64("text").alias("text_hash"),
            F.size("words").cast("bigint").alias("n_words"),
            F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("bigint").alias("n_dup_lines"),
            _repeat_words(F.col("windows")).cast("bigint").alias("n_repeat_words"),
            F.transform("full_lines", lambda l: F.struct(_line_hash(l).alias("hash"), F.length(l).alias("chars"))).alias("lines"),
        )
    )


def _mostly_made_of(lines: DataFrame, limits: Limits) -> DataFrame:
    """(host, text_hash) of the texts that have too little content besides the given lines of theirs."""
    shared = lines.groupBy("host", "text_hash", "all_chars").agg(F.sum("chars").alias("shared_chars"))
    return shared.where(F.col("all_chars") - F.col("shared_chars") < limits.content_left * F.col("all_chars")).select("host", "text_hash")


def boilerplate_lines(texts: DataFrame, limits: Limits) -> DataFrame:
    """(host, text_hash, all_chars, hash, chars) of the boilerplate lines of each distinct text.

    Near copies share all their lines, but no text with other content holds them.  So
    texts that are mostly made of shared lines don't count when it is settled which of
    these lines are boilerplate, and a group of near copies is never rejected whole.
    """
    line, enough = ["host", "hash"], F.col("documents") >= limits.host_documents
    held = texts.select("host", F.explode(F.array_distinct(F.transform("lines", lambda l: l["hash"]))).alias("hash"))
    common = stage(held.groupBy(line).agg(F.count(F.lit(1)).alias("documents")).where(enough).select(line), "common-lines")
    all_chars = F.aggregate("lines", F.lit(0).cast("bigint"), lambda n, l: n + l["chars"])
    lines = texts.select("host", "text_hash", all_chars.alias("all_chars"), F.explode("lines").alias("line")).select("host", "text_hash", "all_chars", "line.*")
    lines = stage(lines.join(common, line), "lines-in-common")
    suspects = stage(_mostly_made_of(lines, limits), "suspects")
    others = lines.join(suspects, ["host", "text_hash"], "left_anti").select(*line, "text_hash").distinct()
    boilerplate = stage(others.groupBy(line).agg(F.count(F.lit(1)).alias("documents")).where(enough).select(line), "boilerplate")
    return stage(lines.join(boilerplate, line).select(*lines.columns), "boilerplate-lines")


def _judge(documents: DataFrame, limits: Limits, id_col: str, text_col: str, host_col: str) -> tuple[DataFrame, DataFrame]:
    """The verdict on each document with its host and text hash, and the boilerplate lines of each distinct text."""
    counts = stage(text_counts(documents, id_col, text_col, host_col), "text-counts")
    texts = stage(counts.groupBy("host", "text_hash").agg(F.first("lines").alias("lines")), "texts")
    boilerplate = boilerplate_lines(texts, limits)
    depleted = _mostly_made_of(boilerplate, limits).withColumn("depleted", F.lit(True))
    failed = (F.col("n_words") < limits.min_words) | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words"))
    verdicts = (
        counts.drop("lines")
        .join(stage(depleted, "depleted"), ["host", "text_hash"], "left")
        .select(
            F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"), (~failed & F.col("depleted").isNull()).alias("kept"), "host", "text_hash",
        )
    )
    return verdicts, boilerplate


def judge_documents(documents: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: its counts, whether they fail (``base_failed``), and whether the document is kept.

    Documents with equal texts on one host count as one document when lines are
    counted, so copies don't turn their own lines into boilerplate; repeated rows
    are copies too, and each gets its row.  NULL and empty texts have no words and
    fail.  A NULL host is a host of its own.  Other columns are not read.
    """
    return _judge(documents, limits, id_col, text_col, host_col)[0].drop("host", "text_hash")


def keep_good_documents(documents: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``documents`` that the rules keep, their texts without boilerplate lines.

    Rows that share an id go if one of them fails.  Texts without such lines stay as they are.
    """
    verdicts, boilerplate = _judge(documents, limits, id_col, text_col, host_col)
    by_text = stage(boilerplate.groupBy("host", "text_hash").agg(F.collect_set("hash").alias("gone")), "lines-to-remove")
    marked = verdicts.select(F.col(id_col).alias("_id"), "kept", "host", "text_hash").join(by_text, ["host", "text_hash"], "left").where("NOT kept OR gone IS NOT NULL")
    marks = marked.groupBy("_id").agg(F.bool_and("kept").alias("_kept"), F.flatten(F.collect_set("gone")).alias("_gone"))
    # The marks grow with the corpus, so texts always meet them by id in one shuffle, which no copied text can make uneven.
    both = documents.join(stage(marks, "marks").hint("merge"), F.col(id_col) == F.col("_id"), "left").where("_kept IS NOT FALSE")
    left = F.array_join(F.filter(F.split(text_col, "\n"), lambda l: ~F.array_contains("_gone", _line_hash(l))), "\n")
    return both.withColumn(text_col, F.when(F.size("_gone") > 0, left).otherwise(F.col(text_col))).select(*documents.columns)
