"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Components are first made integers, so that distances, ties and codebooks are exact and
the same on every cluster.  Codebooks are fitted by k-means over all vectors.  Tasks look
up the nearest entries in a geometric near-neighbour access tree (GNAT) and add up the
parts of each entry, so that only a row for each entry and component leaves a task.

A node of the tree has a few split points; every other entry belongs to the nearest of
them.  For each split point and each of these groups the node knows the range of their
distances.  If a vector's distance to a split point shows that all of a group lies farther
away than the best entry so far, the whole group is left out.  Ranges and radii are widened
by more than rounding can change; the entries that remain are compared by exact distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components become whole multiples of 1 / SCALE, rounded down.
SCALE = 1024
#: Split points of a tree node, and the most entries that are compared without a node of their own.
SPLITS, LEAF = 8, 64
#: More than square roots and sums of them are ever off, as a share of their value.
SLACK = 1e-12


def _squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances: in floating point, which is fast, while all sums are integers that it can hold."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * points.shape[1] * int(largest) ** 2 < 2**53 else np.int64
    p, e = points.astype(kind), entries.astype(kind)
    return ((p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)).astype(np.int64)


class Gnat:
    """The nearest of some entries, which are numbered by ``numbers``."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None) -> None:
        numbers = np.arange(len(entries)) if numbers is None else numbers
        self.children: list[Gnat | None] = []
        if len(entries) <= LEAF:
            self.splits, self.numbers = entries, numbers
            return
        # Split points far from each other: each is the entry farthest from those before it.
        chosen, nearest = [0], _squared(entries, entries[:1])[:, 0]
        while len(chosen) < SPLITS and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _squared(entries, entries[chosen[-1:]])[:, 0])
        chosen.sort()
        self.splits, self.numbers = entries[chosen], numbers[chosen]
        distances = _squared(self.splits, entries)
        owner = distances.argmin(0)
        owner[chosen] = -1
        self.low, self.high = np.zeros((2, len(chosen), len(chosen)))
        for j in range(len(chosen)):
            own = np.flatnonzero(owner == j)
            self.children.append(Gnat(entries[own], numbers[own]) if len(own) else None)
            if len(own):
                reach = np.sqrt(distances[:, own])
                self.low[:, j], self.high[:, j] = reach.min(1) * (1 - SLACK), reach.max(1) * (1 + SLACK)

    def search(self, points: np.ndarray, best: np.ndarray, number: np.ndarray, rows: np.ndarray) -> None:
        """Lower ``best`` and ``number`` of the given rows to their nearest entry, of equally near ones the lowest number."""
        distances = _squared(points[rows], self.splits)
        at = distances.argmin(1)  # the first of equals, and numbers ascend
        found, its_number = distances[np.arange(len(rows)), at], self.numbers[at]
        better = (found < best[rows]) | ((found == best[rows]) & (its_number < number[rows]))
        best[rows[better]], number[rows[better]] = found[better], its_number[better]
        if self.children:
            away = np.sqrt(distances)
        for j, child in enumerate(self.children):
            if child:
                radius = np.sqrt(best[rows])[:, None]
                slack = SLACK * (away + radius)
                near = ((away - radius - slack <= self.high[:, j]) & (away + radius + slack >= self.low[:, j])).all(1)
                if near.any():
                    child.search(points, best, number, rows[near])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry for each point, and its squared distance."""
        best, number = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), np.iinfo(np.int64).max)
        self.search(points, best, number, np.arange(len(points)))
        return number, best


def _integers(vectors: pa.Array, width: int, parts: int) -> np.ndarray:
    """(row, part, component): the vectors as integers.  They are held to a size at which sums of squares fit 64 bits."""
    most = 2.0 ** ((57 - width.bit_length()) // 2)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return np.clip(values, -most, most).astype(np.int64).reshape(-1, parts, width // parts)


def whole_vectors(vectors: DataFrame, parts: int, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, int]:
    """The rows whose vector is complete and finite, and the vectors' length.

    Vectors can only be compared at one length: that of the smallest id, of those that can be cut into ``parts``.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.where(finite & (F.size(vector) > 0) & (F.size(vector) % parts == 0))
    first = kept.orderBy(F.col(id_col).asc_nulls_last(), vector_col).select(F.size(vector)).head()
    width = first[0] if first else parts
    return kept.where(F.size(vector) == width), width


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """(part, entry, component): codebooks fitted to all vectors, starting from those with the smallest ids.

    Each round gives every part of every vector to its nearest entry, and moves the entries to the
    mean of their parts, rounded down.  Entries without parts stay.  The driver only ever holds the codebooks.
    """
    kept, width = whole_vectors(vectors, parts, id_col, vector_col)
    first = kept.orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).select(vector_col).toArrow()
    books = _integers(first.column(0).combine_chunks(), width, parts).transpose(1, 0, 2)
    size = width // parts
    for _ in range(rounds if books.size else 0):

        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            trees = [Gnat(book) for book in books]
            totals = np.zeros((*books.shape[:2], size + 1), np.int64)
            for batch in batches:
                points = _integers(batch.column(0), width, parts)
                for part, tree in enumerate(trees):
                    number = tree.nearest(points[:, part])[0]
                    np.add.at(totals[part], number, np.column_stack((points[:, part], np.ones(len(number), np.int64))))
            used = np.repeat(totals[:, :, -1:] > 0, size + 1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(used)), pa.array(totals[used])], names=["cell", "total"])

        summed = kept.select(vector_col).mapInArrow(add_up, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        totals = np.zeros((*books.shape[:2], size + 1), np.int64)
        totals.reshape(-1)[summed["cell"].to_numpy()] = summed["total"].to_numpy()
        count = totals[:, :, -1:]
        books = np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), books)
    return books


def encode(vectors: DataFrame, books: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding", carry: tuple[str, ...] = ()) -> DataFrame:
    """(id, code, error) for every whole vector, then the columns named in ``carry``.

    ``code`` has a byte for each part, the number of its nearest entry; ``error`` is the squared distance
    to those entries in units of 1 / SCALE squared.  Rows whose vector is missing or holds missing or infinite
    components, or has another length than the codebooks, are left out.
    """
    parts, entries, size = books.shape
    if entries > 256:
        raise ValueError("a code has one byte for each part, so at most 256 entries")
    kept = whole_vectors(vectors, parts, id_col, vector_col)[0].where(F.size(vector_col) == parts * size)
    columns = [F.col(id_col).alias("id"), *[F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)]]
    rows = kept.select(F.col(vector_col).alias("vector"), *columns)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Gnat(book) for book in books]
        for batch in batches:
            points = _integers(batch.column(0), parts * size, parts)
            found = [tree.nearest(points[:, part]) for part, tree in enumerate(trees)]
            codes = np.stack([number for number, _ in found], 1).astype(np.uint8)
            code = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], code, pa.array(sum(error for _, error in found))], names=names)

    types = {f.name: f.dataType.simpleString() for f in rows.schema if f.name != "vector"} | {"code": "binary", "error": "bigint"}
    names = list(types)
    coded = rows.mapInArrow(look_up, ", ".join(f"{n} {t}" for n, t in types.items()))
    return coded.select(F.col("id").alias(id_col), "code", "error", *[F.col(f"carried_{i}").alias(c) for i, c in enumerate(carry)])
