"""Suggestions, scores and near duplicates: brute-force checks and held-out accuracy."""

import datetime as dt
import itertools
import random
import re
from decimal import Decimal
from pyspark.sql import functions as F
from shelfwise.plans import similar
from shelfwise.plans.similar import digit_typo_pairs, item_near_duplicates, misspelled_text_pairs, normalized_text, similar_text_pairs
from shelfwise.schemas import INVENTORY_MASTER
from shelfwise.sources.catalog import load_catalog
from tests.compare import shuffled_bytes


def _inventory(spark, rows):
    names = INVENTORY_MASTER.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], INVENTORY_MASTER)


def _offer(pk, sub, supplier, cost, retail, store=12):
    return dict(inv_pk=pk, inv_cpk=1, inv_sto_fk=store, pi1_description=sub, ven_companyname=supplier,
                inv_lastcost=None if cost is None else Decimal(cost), sib_baseprice=None if retail is None else Decimal(retail))


def _edits(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_similar_text_pairs_equal_brute_force(spark, data_dir):
    inv = load_catalog(spark, f"{data_dir}/sf0.001").inventory
    texts = inv.select(normalized_text(F.col("brd_name"), F.col("inv_name"), F.col("inv_size")).alias("text")).where("text != ''").distinct()
    # Made-up near-variants: typos, accents, edits at either end, lengths on
    # both sides of ten characters, and a short pair that must stay apart.
    extra = [
        "organic apple juice 1 l", "organic aple juice 1 l", "organic apple juice 1 l x", "xorganic apple juice 1 ll",
        "crème fraîche 250 ml", "creme fraiche 250 ml", "coke 12oz", "coke 16oz", "ab", "abcdefghi", "abcdefghij",
        "abcdefgh", "zbcdefghij", "tea bags 40", "tea bags 40 ct", "green tea 20", "greentea 20s",
        "coffee beans 250 g", "coffee beans 500 g", "cofee beans 250 g", "coffee beans 250 g x 2", "coffee beans g",
    ]
    texts = texts.unionByName(spark.createDataFrame([(t,) for t in extra], "text string")).distinct()
    local = sorted(r.text for r in texts.collect())
    expected = {}
    for i, a in enumerate(local):
        for b in local[i + 1:]:
            allowed = min(2, max(len(a), len(b)) // 10)
            if abs(len(a) - len(b)) <= allowed and re.findall("[0-9]+", a) == re.findall("[0-9]+", b):
                e = _edits(a, b)
                if e <= allowed:
                    expected[(a, b)] = e
    got = {(r.text_a, r.text_b): r.edits for r in similar_text_pairs(texts).collect()}
    assert got == expected
    for keyed in (1, 3):
        assert {(r.text_a, r.text_b): r.edits for r in similar_text_pairs(texts, keyed=keyed).collect()} == expected
    assert got[("organic aple juice 1 l", "organic apple juice 1 l")] == 1
    assert ("coke 12oz", "coke 16oz") not in got
    assert ("coffee beans 250 g", "coffee beans 500 g") not in got
    assert ("coffee beans 250 g", "coffee beans g") not in got
    assert got[("cofee beans 250 g", "coffee beans 250 g")] == 1
    assert ("abcdefghij", "zbcdefghij") in got


def test_near_texts_are_found_at_a_few_hundred_bytes_a_text(spark, monkeypatch):
    # Made-up item texts, all different.
    texts = spark.range(5000).selectExpr("concat('brand ', substring(sha1(cast(id AS string)), 1, 24), ' 250 g') AS text")
    sizes, staged = [], similar.stage

    def stage(df, name="table"):
        if name == "pairs":
            sizes.append(shuffled_bytes(df))
        return staged(df, name)

    monkeypatch.setattr(similar, "stage", stage)
    assert shuffled_bytes(similar_text_pairs(texts)) + sum(sizes) < 1000 * 5000


def test_misspelled_text_pairs_equal_brute_force(spark, data_dir):
    inv = load_catalog(spark, f"{data_dir}/sf0.001").inventory
    texts = {r[0] for r in inv.select(normalized_text(F.col("brd_name"), F.col("inv_name"), F.col("inv_size"))).distinct().collect()} - {""}
    # Made-up typing errors: one letter changed, left out or added in each of several words.
    rnd = random.Random(5)
    for text in rnd.sample(sorted(texts), 150):
        for n in (3, 4, 7):
            words = text.split(" ")
            for i in rnd.sample(range(len(words)), min(n, len(words))):
                at = rnd.randrange(len(words[i]))
                words[i] = words[i][:at] + rnd.choice(["", "e", "é" + words[i][at]]) + words[i][at + 1:]
            texts.add(" ".join(w for w in words if w))
    # A long text with more errors than any short one may have, and a word replaced as a whole.
    long = "whole roasted coffee beans from small farms " * 8 + "250 g"
    texts |= {long, long.replace("coffee", "cofee"), "yorwyn smooth mor vitamin d3 946 ml", "yorwyn smooth tav vitamin d3 946 ml"}

    def one_apart(x, y):
        return x == y or (max(len(x), len(y)) >= 5 and abs(len(x) - len(y)) <= 1 and _edits(x, y) <= 1)

    alike, expected = {}, {}
    for t in texts:
        alike.setdefault((t.count(" "), tuple(re.findall("[0-9]+", t))), []).append(t)
    for group in alike.values():
        for a, b in itertools.combinations(sorted(group), 2):
            if all(map(one_apart, a.split(" "), b.split(" "))) and 3 <= (e := _edits(a, b)) <= max(len(a), len(b)) // 10:
                expected[a, b] = e
    got = misspelled_text_pairs(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(got) == len(expected) and {(r.text_a, r.text_b): r.edits for r in got} == expected
    assert expected[long.replace("coffee", "cofee"), long] == 8 and min(expected.values()) == 3


def test_digit_typo_pairs(spark):
    texts = ["cola 12 x 355 ml", "cola 12 x 335 ml", "cola 13 x 335 ml", "cola zero 355 ml", "sea salt 1 kg", "sea salt 2 kg", "tea 12 ct", "tea 13 ct", "355 ml cola", "365 ml cola", ""]
    got = {(r.text_a, r.text_b) for r in digit_typo_pairs(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert got == {("cola 12 x 335 ml", "cola 12 x 355 ml"), ("cola 12 x 335 ml", "cola 13 x 335 ml"), ("355 ml cola", "365 ml cola")}


def test_near_duplicates_link_identical_texts_to_one_item(spark, data_dir):
    inv = load_catalog(spark, f"{data_dir}/odd").inventory
    pairs = item_near_duplicates(inv)
    assert pairs.where("inv_pk_a = inv_pk_b AND inv_cpk_a = inv_cpk_b").count() == 0
    same = pairs.where("edits = 0 AND text_a = text_b")
    # Each item appears at most once as the second member of an identical-text pair.
    assert same.groupBy("inv_pk_b", "inv_cpk_b").count().where("count > 1").count() == 0
    assert pairs.where("edits < 0 OR edits > greatest(length(text_a), length(text_b)) / 10 OR (edits > 0 AND text_a >= text_b)").count() == 0
    assert pairs.where("same_numbers != (regexp_extract_all(text_a, '[0-9]+', 0) = regexp_extract_all(text_b, '[0-9]+', 0))").count() == 0


def test_sub_dept_suggestions_name_catalog_sub_depts(spark, data_dir):
    from shelfwise import jobs

    source = f"{data_dir}/sf0.001"
    got = jobs.sub_dept_suggestion(spark, source)
    known = {r.pi1_description for r in load_catalog(spark, source).inventory.select("pi1_description").distinct().collect()}
    rows = got.collect()
    assert rows
    assert all(r.suggested_sub_dept in known and 0.0 < r.confidence <= 1.0 for r in rows)
