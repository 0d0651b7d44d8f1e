"""Near-duplicate texts by SimHash fingerprints, found with vantage-point trees.

A fingerprint is 64 bits: the majority of each bit over the hashes of all word
shingles of the whole text.  Texts are linked when their fingerprints differ in
few bits, and documents are grouped along links.

The fingerprints are cut into ``PARTS`` blocks of bits.  If two of them differ in
at most ``max_bits`` bits, they differ in at most ``max_bits // PARTS`` bits of some
block, so each block gets a vantage-point tree of its own with that small radius.
A node of a tree holds a vantage point and a distance; the triangle inequality
tells which fingerprints can have a partner on the other side, and only those are
copied there.  Every leaf is a shard that one task searches for exact pairs.

Trees are fitted to a bounded sample and only decide how even the shards are:
every fingerprint is dealt out and no pair is missed, whatever the sample.  A
shard returns links to one representative for each group it finds, never all
pairs, and the groups are joined up by connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.graph import connected_components
from shelfwise.sources.tables import stage

SEED = 42
PARTS = 3
#: Distinct fingerprints for a shard, before copies, and fingerprints that the trees are fitted to at most.
SHARD_ROWS = 4096
SAMPLE_ROWS = 50_000
#: Fingerprint pairs compared at once within a shard.
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text: A-Z lower-cased, words parted by ASCII white space, repeated shingles included.

    A text of fewer words than a shingle has one shingle, all of it; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    k = min(shingle_words, len(words))
    starts, ends = [0, *(spaces[: len(words) - k] + 1).tolist()], [*spaces[k - 1 :].tolist(), len(joined)]
    digests = b"".join(map(xxhash.xxh64_digest, map(joined.__getitem__, map(slice, starts, ends)), repeat(SEED)))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(digests), 8 << 16):
        bits = np.unpackbits(np.frombuffer(digests[at : at + (8 << 16)], np.uint8)).reshape(-1, 64)
        ones += (np.ones(len(bits), np.float32) @ bits.astype(np.float32)).astype(np.int64)  # exact: far fewer than 2**24 rows
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """(id, fingerprint) for every row; the fingerprint's 64 bits are held in a signed bigint."""
    id_type = documents.schema[id_col].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["id", "fingerprint"])

    return documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(compute, f"id {id_type}, fingerprint bigint")


@dataclass(frozen=True)
class Node:
    """Fingerprints within ``radius`` of ``vantage``, counting only the bits of ``mask``, are inside; a leaf has only a number."""

    leaf: int = -1
    vantage: int = 0
    radius: int = 0
    mask: int = 0
    inside: Node | None = None
    outside: Node | None = None


def fit_tree(sample: np.ndarray, mask: int, depth: int, leaf: int = 1, rng: np.random.Generator | None = None) -> Node:
    """A vantage-point tree that parts the sample evenly, to ``depth`` levels at most."""
    rng = rng or np.random.default_rng(SEED)
    if depth == 0 or len(sample) < 2:
        return Node(leaf=leaf)
    vantage = rng.choice(sample)
    distance = np.bitwise_count((sample ^ vantage) & np.uint64(mask))
    levels = np.arange(distance.max())
    if not len(levels):
        return Node(leaf=leaf)
    radius = int(levels[np.argmin([abs(2 * np.count_nonzero(distance <= r) - len(sample)) for r in levels])])
    return Node(
        vantage=int(vantage), radius=radius, mask=mask,
        inside=fit_tree(sample[distance <= radius], mask, depth - 1, 2 * leaf, rng),
        outside=fit_tree(sample[distance > radius], mask, depth - 1, 2 * leaf + 1, rng),
    )


def shards(points: np.ndarray, node: Node, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, indexes of points) so that any two points within ``reach`` under the tree's mask share a leaf."""

    def walk(node: Node, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        if not len(at):
            return
        if node.leaf >= 0:
            yield node.leaf, at
            return
        distance = np.bitwise_count((points[at] ^ np.uint64(node.vantage)) & np.uint64(node.mask))
        # A partner inside is at most ``radius`` away from the vantage point, so what lies beyond radius + reach has none there.
        yield from walk(node.inside, at[distance <= node.radius + reach])
        yield from walk(node.outside, at[distance > node.radius])

    return walk(node, np.arange(len(points)))


def shard_links(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from points to one representative of their group, for all groups among distinct points."""
    group = np.arange(len(points))
    step = max(1, PAIRS_AT_ONCE // max(1, len(points)))
    for start in range(0, len(points), step):
        near = np.bitwise_count(points[start : start + step, None] ^ points[None, start:]) <= max_bits
        for row in np.flatnonzero(np.count_nonzero(near, axis=1) > 1):
            found = np.unique(group[start:][near[row]])
            if len(found) > 1:
                group[np.isin(group, found)] = found[0]
    linked = np.flatnonzero(group != np.arange(len(points)))
    return points[linked], points[group[linked]]


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst): links that connect all distinct fingerprints within ``max_bits`` of each other, directly or through others."""
    rows = distinct.count()
    depth = max(0, int(np.ceil(np.log2(max(1, rows) / SHARD_ROWS))))
    share = min(0.1, SAMPLE_ROWS / max(1, rows))
    sample = np.array([r[0] for r in distinct.sample(share, SEED).limit(2 * SAMPLE_ROWS).collect()] if depth else [], np.int64).view(np.uint64)
    edges = np.linspace(0, 64, PARTS + 1).astype(int).tolist()
    trees = [fit_tree(sample, (1 << b) - (1 << a), depth) for a, b in zip(edges, edges[1:], strict=False)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for part, tree in enumerate(trees):
                for leaf, at in shards(points, tree, max_bits // PARTS):
                    shard = np.full(len(at), leaf * PARTS + part, np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(points[at].view(np.int64))], names=["shard", "fingerprint"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        src, dst = shard_links(shard["fingerprint"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    return distinct.mapInArrow(deal, "shard bigint, fingerprint bigint").groupBy("shard").applyInPandas(search, "src bigint, dst bigint")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``documents``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest id that can be
    reached over links, itself included.  NULL, empty and white-space texts have
    fingerprint 0 and are linked like any other.  Rows without an id get the
    component of their fingerprint, NULL if no row with an id is in it.  Repeated
    rows each get their row.  Other columns are not read.
    """
    every = stage(fingerprints(documents, shingle_words, id_col, text_col), "fingerprints")
    distinct = stage(every.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    named = distinct.join(groups.select(F.col("node").alias("fingerprint"), F.col("component").alias("root")), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first_id"
    )
    named = stage(named, "named")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = stage(named.join(smallest, "root").select("fingerprint", "component_id"), "components")
    return every.join(components, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without near copies: of each group, the document with the smallest id stays.

    Rows that share an id count as one document.  Rows without an id stay.
    """
    copies = near_duplicates(documents, shingle_words, max_bits, id_col, text_col).where(F.col(id_col) != F.col("component_id")).select(id_col)
    return documents.join(stage(copies, "copies"), id_col, "left_anti")
