"""Remove lines that many documents share, by probing an index of line counts.

Lines are compared by a 64-bit hash of their text with outer white space removed
and A-Z lower-cased.  Every line that stands in enough documents to go is put into an
index that is cut into shards of bounded size.  A shard holds a minimal perfect
hash of its lines (a few bits for each) and, in its order, two compact arrays: the
lines' fingerprints and the number of documents that hold them.  The index is
written to the shared folder.  Tasks that clean documents probe it, one shard in
memory at a time, so texts are never shuffled and lines are never joined.

The fingerprints are the whole 64-bit hashes: a line that is not in the index is
taken for one that is only if two different lines have the same hash.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import SPACE
from shelfwise.session import shared_folder
from shelfwise.sources.tables import stage, write_table

#: Lines in a shard on average: about 13 MB of arrays.
SHARD_LINES = 1_000_000
#: A line's shard is the remainder of its hash without so many low bits.
SHARD_SHIFT = 32
#: Shards that a Python worker keeps in memory.
SHARDS_KEPT = 8


def line_hashes(lines: list[bytes], min_chars: int) -> np.ndarray:
    """The hash of each line's key; 0 for keys of fewer than ``min_chars`` code points, which are never removed."""
    keys = [line.strip(SPACE.encode()).lower() for line in lines]
    return np.fromiter((xxhash.xxh64_intdigest(k) or 1 if len(k) >= min_chars and len(k.decode("utf-8", "replace")) >= min_chars else 0 for k in keys), np.uint64, len(keys))


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A slot for each key, dealt out anew at each level."""
    x = keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers a fixed set of distinct keys from 0 without gaps.

    At each level, keys that have a slot to themselves set its bit and the others
    go on to the next level; a key's number is the count of bits set before its own.
    """

    def __init__(self, sizes: list[int], words: np.ndarray) -> None:
        self.sizes, self.words = sizes, words
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 64 * math.ceil(len(keys) / 64)
            slots = _slots(keys, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[slots]]
        return cls(sizes, np.concatenate(levels) if levels else np.empty(0, np.uint64))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for other keys -1 or the number of any key."""
        out, left, offset = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            slots = offset + _slots(keys[left], level, size)
            word, bit = self.words[slots >> 6], (slots & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (self.before[slots >> 6] + below)[hit]
            left, offset = left[~hit], offset + size
        return out


def _pack_shard(lines: pd.DataFrame) -> pd.DataFrame:
    keys = lines["hash"].to_numpy().view(np.uint64)
    perfect = PerfectHash.build(keys)
    order = np.argsort(perfect.numbers(keys))
    counts = np.minimum(lines["documents"].to_numpy(), 2**32 - 1).astype(np.uint32)
    return pd.DataFrame(
        {"shard": lines["shard"].iloc[:1].to_numpy(), "sizes": [perfect.sizes], "words": [perfect.words.tobytes()], "fingerprints": [keys[order].tobytes()], "counts": [counts[order].tobytes()]}
    )


@lru_cache(maxsize=SHARDS_KEPT)
def _load_shard(index: str, shard: int) -> tuple[PerfectHash, np.ndarray, np.ndarray] | None:
    files, path = fs.FileSystem.from_uri(f"{index}/shard={shard}")
    found = [f.path for f in files.get_file_info(fs.FileSelector(path, allow_not_found=True)) if f.path.endswith(".parquet")]
    if not found:
        return None
    row = pq.read_table(found[0], filesystem=files, partitioning=None).to_pylist()[0]
    arrays = [np.frombuffer(row[k], t) for k, t in (("words", np.uint64), ("fingerprints", np.uint64), ("counts", np.uint32))]
    return PerfectHash(row["sizes"], arrays[0]), arrays[1], arrays[2]


def documents_with(index: str, shards: int, hashes: np.ndarray) -> np.ndarray:
    """In how many documents each line stands, 0 for lines that are not in the index."""
    distinct, back = np.unique(hashes, return_inverse=True)
    found = np.zeros(len(distinct), np.uint32)
    shard_of = (distinct >> np.uint64(SHARD_SHIFT)) % np.uint64(shards)
    for shard in np.unique(shard_of).tolist():
        loaded = _load_shard(index, shard)
        if loaded:
            perfect, fingerprints, counts = loaded
            at = np.flatnonzero(shard_of == shard)
            numbers = perfect.numbers(distinct[at])
            same = (numbers >= 0) & (fingerprints[numbers] == distinct[at])
            found[at[same]] = counts[numbers[same]]
    return found[back]


def _lines_of(texts: pa.Array, min_chars: int) -> tuple[list[list[bytes]], np.ndarray]:
    """The lines of each text, and the hashes of all of them in turn."""
    lines = [(t.as_py() or b"").split(b"\n") for t in texts]
    return lines, line_hashes([x for own in lines for x in own], min_chars)


def _write_index(texts: DataFrame, min_chars: int, min_documents: int, made_of: Callable[[list[list[bytes]], np.ndarray], list[bool]] | None = None) -> tuple[str, int]:
    """Index the lines that ``min_documents`` or more texts hold; texts for which ``made_of`` is true don't count."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, found = _lines_of(batch.column(0), min_chars)
            left_out = made_of(lines, found) if made_of else [False] * len(lines)
            for own, out in zip(np.split(found, np.cumsum([len(x) for x in lines])[:-1]), left_out, strict=True):
                own = np.unique(own[:0] if out else own)
                yield pa.RecordBatch.from_arrays([pa.array(own[own != 0].view(np.int64))], names=["hash"])

    counted = texts.mapInArrow(hashes, "hash bigint").groupBy("hash").agg(F.count(F.lit(1)).alias("documents"))
    counted = stage(counted.where(F.col("documents") >= min_documents), "line-counts")
    shards = max(1, math.ceil(counted.count() / SHARD_LINES))
    packed = counted.withColumn("shard", F.shiftrightunsigned("hash", SHARD_SHIFT) % shards).groupBy("shard").applyInPandas(_pack_shard, "shard bigint, sizes array<bigint>, words binary, fingerprints binary, counts binary")
    return write_table(packed, f"{shared_folder(texts.sparkSession)}/line-index-{uuid.uuid4().hex}", partition_by=["shard"]), shards


def index_lines(documents: DataFrame, text_col: str = "text", min_chars: int = 1, min_documents: int = 2, own_share: float = 0.0) -> tuple[str, int]:
    """Write the index of all lines that stand in ``min_documents`` or more documents; returns its folder and number of shards.

    With an ``own_share``, documents that have less than that share of their text to themselves
    don't count: a first index tells which these are, and the rest make the final one.
    """
    texts = documents.select(F.col(text_col).cast("binary"))
    index, shards = _write_index(texts, min_chars, min_documents)
    if not own_share:
        return index, shards

    def made_of_shared_lines(lines: list[list[bytes]], hashes: np.ndarray) -> list[bool]:
        sizes = np.array([len(x) for own in lines for x in own])
        own_sizes = np.where(documents_with(index, shards, hashes) >= min_documents, 0, sizes)
        starts = np.concatenate(([0], np.cumsum([len(x) for x in lines])[:-1]))
        return (np.add.reduceat(own_sizes, starts) < own_share * np.add.reduceat(sizes, starts)).tolist()

    return _write_index(texts, min_chars, min_documents, made_of_shared_lines)


def remove_shared_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    own_share: float = 0.0,
    carry: Sequence[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, text, n_lines, n_dropped) for every row: the text without lines that ``min_documents`` or more documents hold.

    Copies share all their lines with each other.  So that they don't lose all of
    them, documents that have less than ``own_share`` of their text to themselves can be
    left out when lines are counted.  What the others share still goes from every document.

    Lines end at ``\\n``; the ones that stay are joined by it again.  A NULL or
    empty text is one empty line and stays empty.  Each row counts as a document,
    repeated rows too.  A line goes from every document, wherever it stands.
    Columns named in ``carry`` are returned after these; others are not read.
    """
    index, shards = index_lines(documents, text_col, min_chars, min_documents, own_share)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, hashes = _lines_of(batch.column(1), min_chars)
            shared = ((documents_with(index, shards, hashes) >= min_documents) & (hashes != 0)).tolist()
            texts, dropped, at = [], [], 0
            for own in lines:
                flags = shared[at : at + len(own)]
                at += len(own)
                texts.append(b"\n".join(x for x, gone in zip(own, flags, strict=True) if not gone))
                dropped.append(sum(flags))
            counts = [pa.array([len(x) for x in lines], pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()), *counts, *batch.columns[2:]], names=names)

    carried = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)]
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), *carried)
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    types = {"id": types.pop("id"), "text": types.pop("text"), "n_lines": "bigint", "n_dropped": "bigint", **types}
    names = list(types)
    cleaned = rows.mapInArrow(clean, ", ".join(f"{n} {t}" for n, t in types.items()))
    return cleaned.select(
        F.col("id").alias(id_col), F.col("text").cast("string").alias(text_col), "n_lines", "n_dropped", *[F.col(f"carried_{i}").alias(c) for i, c in enumerate(carry)]
    )
