"""SimHash groups against brute force over made-up texts and fingerprints."""

import random
import re

import numpy as np
import xxhash

from shelfwise.llm import simhash


def plain_fingerprint(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points, max_bits):
    """The smallest index reachable from each index."""
    group = list(range(len(points)))
    for i in range(len(points)):
        for j in range(i):
            if (points[i] ^ points[j]).bit_count() <= max_bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_documents_match_brute_force(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(40):
        words = [f"w{rng.randrange(500)}É" for _ in range(rng.choice([1, 3, 4, 5, 80, 300]))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "New"
            texts.append("\t".join(words).upper() if rng.random() < 0.1 else "\n ".join(words))
    texts += [None, "", " \x0b\n", "same text", "Same  TEXT", "a " * 40000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    points = [plain_fingerprint(t) for t in texts]
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(points, plain_groups(points, 4), strict=True))}
    assert {r.doc_id for r in simhash.keep_one_of_each(docs).collect()} == set(plain_groups(points, 4))


def test_shards_miss_no_pair(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 32)
    rng = random.Random(2)
    points = [rng.getrandbits(64) for _ in range(900)]
    for p in points[:300]:
        for _ in range(2):
            points.append(p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))))
    points = list(dict.fromkeys(points))
    signed = np.array(points, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), 4).collect()
    at = {p: i for i, p in enumerate(signed)}
    group = list(range(len(points)))
    for a, b in ((at[r.src], at[r.dst]) for r in links):
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert group == plain_groups(points, 4)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "a b"), (7, "a b"), (None, "a b"), (None, "c")], "doc_id bigint, text string")
    got = sorted(simhash.near_duplicates(docs).select("doc_id", "component_id").collect(), key=str)
    assert [tuple(r) for r in got] == [(7, 7), (7, 7), (None, 7), (None, None)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
