"""Find secrets in texts, with a random forest that removes false findings.

Any long run of letters and digits may be a key or password, and so may whatever is
assigned to the name of a credential, as in ``password = "..."``, however short it is.
But most are hashes, numbers, placeholders or plain words.  Each candidate is described by its length, by how often
it changes between kinds of characters, by how much of it is made of words that the
corpus uses, by the path it was found under, and by the words around it.  A random
forest trained on labelled findings tells secrets from the rest.

All work is done by Spark's own functions and Spark ML.  Secrets themselves aren't
returned, only a digest and their first characters.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import words
from shelfwise.sources.tables import stage

#: Without the name of a credential before them, candidates are runs of at least so many characters that keys are written with.
MIN_CHARS = 16
RUN = rf"[A-Za-z0-9+/_-]{{{MIN_CHARS},}}={{0,2}}"
#: The name of a credential up to the sign that assigns it a value; the name may go on, as in ``token_prod``.
ASSIGNS = r"""(?i)(?:pass|pwd|secret|token|key|auth|credential)[\w.-]{0,40}["'`\]]*\s?[=:]+["'`]*"""
#: What stands around a value and isn't a part of it: quotes, commas, and brackets that close after a quote.
AROUND, CLOSING = "\"'`,;", r"""["'`][,;)}\]]*$"""
#: A letter sequence is a word of the corpus if so many documents use it.
WORD_DOCUMENTS = 5
#: Labelled findings that the forest is fitted to at most; beyond it, a random sample of about this size.
LABELLED_ROWS = 50_000
TREES, DEPTH, SEED = 30, 6, 42

#: So many words before a value are looked at: a name, an equals sign and one more, as in ``token = "..."``.
WORDS_BEFORE = 3
#: Words before a value that name a credential, and parts of paths that hold examples.
NAMES_SECRET = r"(?i)(pass|pwd|secret|token|key|auth|credential)"
EXAMPLE_PATH = r"(?i)(test|example|sample|fixture|doc|mock)"

FEATURES = ["length", "transitions", "digits", "capitals", "dictionary", "example_path", "path_depth", "named", "assigned", "word_before", "word_after"]


def _share(pattern: str) -> Column:
    return F.regexp_count("value", F.lit(pattern)) / F.length("value")


def candidates(documents: DataFrame, id_col: str, text_col: str, path_col: str) -> DataFrame:
    """One row for each value that may be a secret: where it stands, the words before it and the next one.

    That is every long run of key characters, and every word or rest of a word that is assigned to the name of a credential.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"), words(F.col(text_col)).alias("words"))

    def may_hold_secret(found: Column) -> Column:
        word, last, name = found["word"], F.get("words", found["at"] - 1), F.get("words", found["at"] - 2)
        run = (F.length(word) >= MIN_CHARS) & word.rlike(RUN)
        inside = (F.contains(word, F.lit("=")) | F.contains(word, F.lit(":"))) & word.rlike(ASSIGNS + ".")
        # Few words end in a sign, so the pattern seldom runs.
        after = F.substring(last, -1, 1).isin(*"=:\"'`") & F.concat_ws(" ", name, last).rlike(ASSIGNS + "$")
        return run | inside | F.coalesce(after, F.lit(False))

    found = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), may_hold_secret)
    rows = rows.select("id", "path", "words", F.explode(found).alias("found"))
    rows = rows.select(
        "id", "path", F.col("found.at").alias("at"), F.col("found.word").alias("word"),
        F.array_join(F.slice("words", F.greatest(F.col("found.at") - WORDS_BEFORE, F.lit(0)) + 1, F.least(F.col("found.at"), F.lit(WORDS_BEFORE))), " ").alias("before"),
        F.coalesce(F.get("words", F.col("found.at") + 1), F.lit("")).alias("after"),
    )
    inside = F.regexp_extract("word", f"{ASSIGNS}(.+)$", 1)
    named = F.btrim(F.when(inside != "", inside).when(F.col("before").rlike(ASSIGNS + "$"), F.col("word")).otherwise(""), F.lit(AROUND))
    named = F.btrim(F.regexp_replace(named, CLOSING, ""), F.lit(AROUND))
    runs = F.regexp_extract_all("word", F.lit(RUN), F.lit(0))
    # A value that is both assigned and a run counts once; runs that repeat within a word each count.
    values = F.when((named == "") | F.array_contains(runs, named), runs).otherwise(F.array_append(runs, named))
    rows = rows.withColumn("value", F.explode(values))
    # What stands before the value in its own word, as in name=value, is the nearest neighbour.
    return rows.withColumn("label", F.split_part("word", F.col("value"), F.lit(1))).drop("word")


def corpus_words(documents: DataFrame, text_col: str) -> DataFrame:
    """The letter sequences that enough documents use as words."""
    used = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text_col, F.lit(""))), F.lit(r"\p{L}{3,}"), F.lit(0)))
    return documents.select(F.explode(used).alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") >= WORD_DOCUMENTS).select("part")


def describe(found: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Candidates with the features that the forest looks at."""
    parts = found.select("value").distinct().withColumn("part", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))))
    covered = stage(parts.join(vocabulary, "part").groupBy("value").agg(F.sum(F.length("part")).alias("covered")), "covered")
    return found.join(covered, "value", "left").withColumns(
        {
            "length": F.length("value"),
            "transitions": _share("[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+"),
            "digits": _share("[0-9]"),
            "capitals": _share("[A-Z]"),
            "dictionary": F.coalesce(F.col("covered") / F.length("value"), F.lit(0.0)),
            "example_path": F.col("path").rlike(EXAMPLE_PATH).cast("double"),
            "path_depth": F.regexp_count("path", F.lit("/")),
            "named": F.concat("before", F.lit(" "), "label").rlike(NAMES_SECRET).cast("double"),
            "assigned": F.concat("before", F.lit(" "), "label").rlike("[=:]\\s*[\"']?$").cast("double"),
            "word_before": F.length(F.substring_index("before", " ", -1)),
            "word_after": F.length("after"),
        }
    )


def scan_secrets(
    documents: DataFrame, labelled: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source"
) -> DataFrame:
    """(id, at, preview, digest, probability, is_secret): every candidate in every text.

    ``labelled`` holds findings that people have judged: digest (SHA-256 of the value, in
    hex) and is_secret.  ``at`` is the number of the word, from 0, that holds the value.
    Several labels for a value count as secret if one does.  NULL and empty texts hold
    no candidates; repeated rows each have theirs; other columns are not read.  Without
    labels of both kinds, every candidate has the probability of the labels there are,
    or 0.5 without any.
    """
    found = stage(candidates(documents, id_col, text_col, path_col), "candidates")
    rows = stage(describe(found, corpus_words(documents, text_col)).withColumn("digest", F.sha2("value", 256)), "described")
    # Staged, so that Spark sees how few labels there are, or can split a value that very many rows hold.
    judged = stage(labelled.groupBy("digest").agg(F.max(F.col("is_secret").cast("double")).alias("label")).where("label IS NOT NULL"), "judged")
    train = stage(rows.select("digest", *FEATURES).join(judged, "digest"), "labelled")
    counts = {r[0]: r[1] for r in train.groupBy("label").count().collect()}
    if len(counts) == 2:
        assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
        sample = train.sample(min(1.0, LABELLED_ROWS / sum(counts.values())), SEED)
        forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(assemble.transform(sample))
        rows = forest.transform(assemble.transform(rows)).withColumn("score", vector_to_array("probability")[1])
    else:
        rows = rows.withColumn("score", F.lit(next(iter(counts), 0.5)))
    return rows.select(
        F.col("id").alias(id_col), "at", F.substring("value", 1, 4).alias("preview"), "digest", F.col("score").alias("probability"), (F.col("score") >= threshold).alias("is_secret")
    )
