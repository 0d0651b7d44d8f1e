"""Find documents that contain items of a benchmark, copied with a few changed characters.

An item may differ from the copy in a share of its characters: its error budget.
The item is cut into one more piece than the budget has errors, so in any copy
within the budget at least one piece is whole (pigeonhole principle).  Documents are
scanned once for all pieces with an Aho-Corasick automaton, and around each hit the
item's edit distance to the text is computed with Myers' bit-parallel algorithm.

The benchmark is the query set: it is sent to the tasks in blocks of bounded size
and every block meets all documents.  Texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import stage

#: Characters of benchmark text in one block; its automaton takes some 200 MB in each Python worker.
BLOCK_CHARS = 2_000_000


@dataclass(frozen=True)
class Budget:
    """errors: changed, missing or added characters allowed, as a share of the item's length.
    min_chars: shorter items are phrases that any text may hold, and are not searched for."""

    errors: float = 0.05
    min_chars: int = 50


def normalise(text: str | None) -> str:
    """Lower-cased, with single spaces for white space."""
    return " ".join((text or "").lower().split())


class Pattern:
    """An item to be found with at most ``budget`` errors."""

    def __init__(self, item_ids: list, text: str, errors: float) -> None:
        self.item_ids, self.text, self.budget = item_ids, text, int(len(text) * errors)
        self.masks: dict[str, int] = {}
        for i, c in enumerate(text):
            self.masks[c] = self.masks.get(c, 0) | 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        """(offset, piece) for budget + 1 pieces of about equal length."""
        n = self.budget + 1
        cuts = [len(self.text) * i // n for i in range(n + 1)]
        return ((a, self.text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))

    def distance(self, text: str) -> int:
        """The least edit distance between the item and any part of ``text`` (Myers 1999)."""
        m = len(self.text)
        full, top = (1 << m) - 1, 1 << (m - 1)
        plus, minus, score, best = full, 0, m, m
        for c in text:
            same = self.masks.get(c, 0)
            vertical = same | minus
            horizontal = (((same & plus) + plus) ^ plus) | same
            up = minus | (full & ~(horizontal | plus))
            down = plus & horizontal
            score += bool(up & top) - bool(down & top)
            best = min(best, score)
            up, down = up << 1 & full, down << 1 & full
            plus, minus = down | (full & ~(vertical | up)), up & vertical
        return best


def build_automaton(patterns: list[Pattern]) -> ahocorasick.Automaton:
    where: dict[str, list[tuple[int, int]]] = {}
    for number, pattern in enumerate(patterns):
        for offset, piece in pattern.pieces():
            where.setdefault(piece, []).append((number, offset + len(piece)))
    automaton = ahocorasick.Automaton()
    for piece, places in where.items():
        automaton.add_word(piece, places)
    automaton.make_automaton()
    return automaton


def contained(text: str, patterns: list[Pattern], automaton: ahocorasick.Automaton) -> dict[int, int]:
    """For each item found in a normalised text: its number and the errors of its best copy among the places searched."""
    found: dict[int, int] = {}
    tried: dict[int, int] = {}
    for end, places in automaton.iter(text):
        for number, offset in places:
            pattern, start = patterns[number], end + 1 - offset
            if number in found or tried.get(number) == start:
                continue
            tried[number] = start
            errors = pattern.distance(text[max(0, start - pattern.budget) : start + len(pattern.text) + pattern.budget])
            if errors <= pattern.budget:
                found[number] = errors
    return found


def _scan(documents: DataFrame, items: list[tuple[object, str]], budget: Budget, schema: str) -> DataFrame:
    """The hits of one block of the benchmark in all documents."""
    ids: dict[str, list] = {}
    for item_id, text in items:
        ids.setdefault(normalise(text), []).append(item_id)
    texts = {t: i for t, i in ids.items() if len(t) >= max(1, budget.min_chars)}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [Pattern(i, t, budget.errors) for t, i in texts.items()]
        automaton = build_automaton(patterns) if patterns else None
        for batch in batches:
            rows = [
                (doc_id, item_id, errors)
                for doc_id, text in zip(batch.column(0), batch.column(1), strict=True)
                if automaton
                for number, errors in contained(normalise(text.as_py()), patterns, automaton).items()
                for item_id in patterns[number].item_ids
            ]
            columns = [pa.array([r[0].as_py() for r in rows], batch.column(0).type), pa.array([r[1] for r in rows], item_type), pa.array([r[2] for r in rows], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "item", "errors"])

    item_type = pa.infer_type([i for i, _ in items]) if items else pa.int64()
    return documents.mapInArrow(scan, schema)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, budget: Budget = Budget(), id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, errors): every document that contains an item of the benchmark within the error budget.

    Letter case and white space don't count as differences.  A document has one row
    for each item that it contains, however often; repeated rows of the documents
    each have theirs, and items with equal texts are all named.  NULL and empty
    texts contain nothing and NULL, empty and short items are in nothing.  Other
    columns are not read.
    """
    schema = f"doc {documents.schema[id_col].dataType.simpleString()}, item {benchmark.schema[item_col].dataType.simpleString()}, errors bigint"
    docs = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where(F.length("text") >= budget.min_chars).distinct()
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS))
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    scans = [_scan(docs, [tuple(r) for r in items.where(block == b).collect()], budget, schema) for b in range(blocks)]
    return reduce(DataFrame.unionAll, scans).select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "errors")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, budget: Budget = Budget(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without those that contain an item of the benchmark; rows that share an id go together."""
    hits = benchmark_hits(documents, benchmark, budget, id_col, text_col).select(id_col).distinct()
    return documents.join(stage(hits, "contaminated"), id_col, "left_anti")
