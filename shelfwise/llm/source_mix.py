"""Sample a corpus so that sources, languages and topics have target shares of its tokens.

Documents fall into cells, one for each combination of source, language and topic.
Iterative proportional fitting rakes the cells' token weights to one set of target
shares after the other until all hold at once, for a sample of a wanted size.  No cell
can give more tokens than it has: one that is short keeps all its documents, and the
others of its class make up for it, or the other classes where a whole class is short;
``reached_shares`` tells which targets are missed.  A cell's weight against its tokens is
the probability with which each of its documents is kept.

Everything is a DataFrame expression.  The table of cells is small whatever the
corpus: values without a target of their own share one class, so there are at most
as many cells as combinations of listed values.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.text import words
from shelfwise.sources.tables import stage

#: The class of all values that have no target share of their own.
OTHER = "*"
#: The tokens of a sample as a share of the corpus.
SAMPLE = 0.6
#: Raking stops when no weight moves by more than this share of the sample, or after so many sweeps.
TOLERANCE = 1e-5
SWEEPS = 50

#: What a text is about, told by words that give a kind of page away; the first that fits counts.
#: Each pattern starts with a fixed character or word, so that a search takes time in proportion to the text.
TOPICS = {
    "licence": r"(?i)\b(licen[cs]ed?|copyright|all rights reserved)\b",
    "contact": r"@[A-Za-z0-9-]+\.[A-Za-z0-9.-]*[A-Za-z]",
    "table": r"\|[^|\n]*\|[^|\n]*\|",
}


def topic(text: Column) -> Column:
    """The first topic of ``TOPICS`` whose pattern a text holds, else ``prose``."""
    out = F.lit("prose")
    for name, pattern in reversed(TOPICS.items()):
        out = F.when(text.rlike(pattern), name).otherwise(out)
    return out


def _classes(targets: Mapping[str, Mapping[str, float]]) -> list[Column]:
    """For each dimension, the value where it has a target and ``OTHER`` where it has none."""
    return [F.when(F.col(d).isin([v for v in shares if v != OTHER]), F.col(d)).otherwise(OTHER).alias(d) for d, shares in targets.items()]


def _wanted(targets: Mapping[str, float]) -> dict[str, float]:
    """The target share of every class of a dimension."""
    return {OTHER: max(0.0, 1 - sum(targets.values())), **targets}


def _by_class(dimension: str, shares: Mapping[str, float]) -> Column:
    return F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col(dimension)]


def _within_reach(cells: DataFrame, dimension: str, targets: Mapping[str, float]) -> Column:
    """The share of the sample that each cell's class can have: its target, or all it has where that is less.

    What is missing is shared out over the other classes in proportion, so that a class that
    is nearly empty has the same effect as one that is absent.
    """
    most = {r[0]: r[1] for r in cells.groupBy(dimension).agg(F.sum("most")).collect()}  # one row for each listed value at most
    left = {value: share for value, share in _wanted(targets).items() if value in most and share > 0}
    shares: dict[str, float] = {}
    while left:
        scale = (1 - sum(shares.values())) / sum(left.values())
        short = {value for value, share in left.items() if share * scale > most[value]}
        if not short:
            shares |= {value: share * scale for value, share in left.items()}
            break
        shares |= {value: most[value] for value in short}
        left = {value: share for value, share in left.items() if value not in short}
    return _by_class(dimension, shares or {OTHER: 0.0})


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float]], sample: float = SAMPLE) -> DataFrame:
    """``cells`` with a ``weight``, their share of the sample, that sums to every target share as far as the cells' tokens allow.

    ``cells`` has a column for each key of ``targets`` and ``tokens``; ``most`` is added, the weight at which a cell
    gives all its tokens to a sample of ``sample`` times the corpus.  Without an entry of its own, ``OTHER`` has what the
    listed shares leave of 1.  Cells whose class has no share, or that have no tokens, are left out.
    """
    everything = F.sum("tokens").over(Window.partitionBy())
    cells = cells.where("tokens > 0").coalesce(1).withColumn("most", F.col("tokens") / everything / sample)
    weighted = cells.select("*", *[_within_reach(cells, d, t).alias(f"{d}_share") for d, t in targets.items()])
    weighted = weighted.where(" AND ".join(f"{d}_share > 0" for d in targets)).withColumn("weight", F.least(F.col("most"), F.lit(1.0)))
    for _ in range(SWEEPS):
        weighted = weighted.withColumn("before", F.col("weight"))
        for d in targets:
            scaled = F.col("weight") * F.col(f"{d}_share") / F.sum("weight").over(Window.partitionBy(d))
            weighted = weighted.withColumn("weight", F.least(scaled, "most"))
        weighted = stage(weighted, "raked").coalesce(1)
        moved = weighted.agg(F.max(F.abs(F.col("weight") - F.col("before")))).first()[0]
        if moved is None or moved < TOLERANCE:
            break
    return weighted.select(*targets, "tokens", "most", "weight")


def reached_shares(raked: DataFrame, targets: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """(dimension, value, target, reached) for every class: how much of the sample it should have, and what it has."""
    total = F.sum("reached").over(Window.partitionBy("dimension"))
    classes = [raked.groupBy(F.lit(d).alias("dimension"), F.col(d).alias("value"), _by_class(d, _wanted(t)).alias("target")).agg(F.sum("weight").alias("reached")) for d, t in targets.items()]
    return reduce(DataFrame.unionByName, classes).withColumn("reached", F.col("reached") / total)


def keep_probabilities(documents: DataFrame, targets: Mapping[str, Mapping[str, float]], text_col: str = "text", sample: float = SAMPLE) -> DataFrame:
    """(class of each dimension, probability): how likely a document of each cell is to be kept."""
    tokens = F.size(words(F.col(text_col)))
    cells = stage(documents.select(*_classes(targets), tokens.alias("tokens")).groupBy(*targets).agg(F.sum("tokens").alias("tokens")), "cells")
    return rake(cells, targets, sample).select(*targets, (F.col("weight") / F.col("most")).alias("probability"))


def sample_to_targets(
    documents: DataFrame, targets: Mapping[str, Mapping[str, float]], seed: int = 42, id_col: str = "doc_id", text_col: str = "text", sample: float = SAMPLE
) -> DataFrame:
    """The rows of ``documents`` that the sample keeps, with the ``probability`` they were kept with.

    ``targets`` maps columns of ``documents`` to {value: share of tokens}, and the sample has
    ``sample`` times the tokens of ``documents``, or less where classes are short of them.  Whether a
    row is kept depends on its id and the seed alone, so a rerun keeps the same rows,
    and rows that share an id and a cell stay or go together.  NULL values belong to
    ``OTHER``.  Texts without words have no tokens to weigh; they are kept like the
    rest of their cell, and go if their whole cell has no tokens.
    """
    clash = {c: f"class_{i}" for i, c in enumerate(targets)}
    chances = keep_probabilities(documents, targets, text_col, sample).withColumnsRenamed(clash)
    classes = _classes(targets)
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) / F.lit(2.0**53)
    match = [c == F.col(clash[d]) for c, d in zip(classes, targets, strict=True)]
    # One row for each combination of listed values: small whatever the corpus.
    return documents.drop("probability").join(F.broadcast(chances), match).where(drawn < F.col("probability")).drop(*clash.values())
