"""Vector codes against plain k-means over made-up vectors."""

import math

import numpy as np

from shelfwise.llm import jobs
from shelfwise.llm.vector_codes import Gnat, encode, fit_codebooks


def test_the_tree_finds_the_lowest_of_the_nearest_entries():
    rng = np.random.default_rng(5)
    for reach, width in ((3, 4), (500, 16), (2**24, 2)):
        entries = rng.integers(-reach, reach + 1, (256, width))
        entries[100:140] = entries[:40]
        points = np.concatenate((rng.integers(-reach, reach + 1, (700, width)), entries))
        distances = ((points[:, None, :] - entries) ** 2).sum(2)
        number, distance = Gnat(entries).nearest(points)
        assert (number == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def plain_codes(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = {i: [v[p * size : (p + 1) * size] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for v in cut.values():
                own[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(o) for c in zip(*o, strict=True)] if o else e for o, e in zip(own, book, strict=True)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return books, {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}


def test_codes_match_plain_k_means(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(0, 0.05, 8).astype(np.float32).tolist()) for i in rng.permutation(400).tolist()]
    rows += [(1000 + i, rows[i][1]) for i in range(50)]
    rows += [(-3, None), (-2, [0.0] * 7 + [None]), (-1, [float("nan")] * 8), (-4, [math.inf] * 8), (2000, [])]
    vectors = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id bigint, embedding array<float>, code string").repartition(6)
    books = fit_codebooks(vectors, 4, 32, 3)
    want_books, want = plain_codes(rows, 4, 32, 3)
    assert books.tolist() == want_books
    assert {r.vec_id: (bytes(r.code), r.error) for r in encode(vectors, books).collect()} == want


def test_errors_add_up_over_labels_and_an_empty_table_has_no_codes(spark, tmp_path):
    rng = np.random.default_rng(7)
    rows = [(i, rng.normal(0, 0.05, 8).tolist(), i % 3 or None) for i in range(600)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.vector_codes(spark, str(tmp_path)).collect()
    assert len(got) == 600
    for label in (None, 1, 2):
        own = [r for r in got if (r.vec_id % 3 or None) == label]
        assert {r.label_error for r in own} == {sum(r.error for r in own)}
    spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert jobs.vector_codes(spark, f"{tmp_path}/none").count() == 0
