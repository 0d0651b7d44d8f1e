"""A quality classifier made of readable rules over text statistics.

Small decision trees are fitted to labelled texts.  Every path from a tree's root
to one of its nodes is a rule: a few comparisons that must all hold.  Logistic
regression with a lasso penalty weighs the rules and drops most of them, and what
is left is compiled into one Spark column expression, so that scoring a corpus is a
plain projection of its statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import WORD, words
from shelfwise.sources.tables import stage

TREES, DEPTH, LASSO, SEED = 30, 3, 0.001, 42
#: Labelled rows that the ensemble is fitted to at most; beyond it, a random sample of about this size.
LABELLED_ROWS = 50_000


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


#: Statistics of a text, given its ``text``, ``words`` and ``lines``.
STATISTICS = {
    "log_words": lambda: F.log1p(F.size("words")),
    "word_chars": lambda: _share(F.length(F.array_join("words", "")), F.size("words")),
    "distinct_words": lambda: _share(F.size(F.array_distinct("words")), F.size("words")),
    "capitals": lambda: _share(F.regexp_count("text", F.lit(r"\p{Lu}")), F.length("text")),
    "digits": lambda: _share(F.regexp_count("text", F.lit("[0-9]")), F.length("text")),
    "symbols": lambda: _share(F.regexp_count("text", F.lit(r"[#*$%&|<>{}\\^~=@_]")), F.size("words")),
    "exclamations": lambda: _share(F.regexp_count("text", F.lit("[!?]")), F.size("words")),
    "full_stops": lambda: _share(F.regexp_count("text", F.lit("[.]")), F.size("words")),
    "distinct_lines": lambda: _share(F.size(F.array_distinct("lines")), F.size("lines")),
    "line_words": lambda: _share(F.size("words"), F.size("lines")),
}


def statistics(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and the statistics of the whole text of every row; a NULL text counts as an empty one."""
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    parts = texts.withColumns({"words": words(F.col("text")), "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))})
    return parts.select("id", *[s().cast("double").alias(name) for name, s in STATISTICS.items()])


@dataclass(frozen=True)
class Rule:
    """Comparisons (statistic, ``<=`` or ``>``, threshold) that must all hold."""

    terms: tuple[tuple[str, str, float], ...]

    def column(self) -> Column:
        return reduce(Column.__and__, [F.col(s) <= t if op == "<=" else F.col(s) > t for s, op, t in self.terms])

    def __str__(self) -> str:
        return " and ".join(f"{s} {op} {t:g}" for s, op, t in self.terms)


def tree_rules(node: JavaObject, features: list[str], terms: tuple = ()) -> Iterator[Rule]:
    """The path to every node of a fitted tree but its root."""
    if terms:
        yield Rule(terms)
    if node.subtreeDepth() > 0:
        feature, threshold = features[node.split().featureIndex()], node.split().threshold()
        yield from tree_rules(node.leftChild(), features, (*terms, (feature, "<=", threshold)))
        yield from tree_rules(node.rightChild(), features, (*terms, (feature, ">", threshold)))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of label 1 as a column over the statistics."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = reduce(Column.__add__, [F.when(r.column(), w).otherwise(0.0) for r, w in self.weights.items()], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def fit(labelled: DataFrame, features: list[str], label_col: str = "label") -> RuleEnsemble:
    """Fit the ensemble to rows of statistics with a label of 0 or 1.

    Without rows of both labels there is nothing to tell apart: the score is then the
    share of label 1, or 0.5 without any rows.
    """
    counts = {int(r[0]): r[1] for r in labelled.groupBy(label_col).count().collect()}
    if len(counts) < 2:
        known = next(iter(counts), None)
        return RuleEnsemble({None: 0.0, 0: -10.0, 1: 10.0}[known], {})
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(labelCol=label_col, numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(vectors)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in tree_rules(tree._java_obj.rootNode(), features)))
    if not rules:
        return RuleEnsemble(0.0, {})
    vectors = labelled.select(label_col, array_to_vector(F.array(*[r.column().cast("double") for r in rules])).alias("features"))
    model = LogisticRegression(labelCol=label_col, elasticNetParam=1.0, regParam=LASSO, maxIter=100).fit(vectors)
    return RuleEnsemble(model.intercept, {r: w for r, w in zip(rules, model.coefficients.toArray().tolist(), strict=True) if w})


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    held_out: Callable[[Column], Column],
    threshold: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """(id, held_out, score, predicted) for every row of ``documents``.

    ``score`` is the probability that a text's label is 1, from the statistics of the
    whole text alone; ``predicted`` is 1 from ``threshold`` on.  Labels are learned only
    from ids for which ``held_out`` is false.  Labels other than 0 and 1 are ignored, and
    of several labels for an id the smallest counts.  NULL and empty texts are scored as
    texts without words; repeated rows each get their row; other columns are not read.
    """
    stats = stage(statistics(documents, id_col, text_col), "statistics")
    apart = F.coalesce(held_out(F.col("id")), F.lit(False))
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("double").alias("label"))
    labelled = stage(stats.where(~apart).join(known, "id"), "labelled")
    labelled = labelled.sample(min(1.0, LABELLED_ROWS / max(1, labelled.count())), SEED)
    ensemble = fit(labelled, list(STATISTICS))
    score = ensemble.score()
    return stats.select(F.col("id").alias(id_col), apart.alias("held_out"), score.alias("score"), F.when(score >= threshold, 1).otherwise(0).alias("predicted"))
