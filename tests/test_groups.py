"""Item groups against a union-find over the same edges, collected from small tables."""

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.codes import blank, upc_key
from shelfwise.operators.graph import connected_components, star_edges
from shelfwise.plans.groups import duplicate_item_groups, linked_item_groups
from shelfwise.sources.catalog import read_source


def union_find_groups(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    out = {}
    for root, nodes in members.items():
        for n in nodes:
            out[n] = (min(nodes), len(nodes))
    return out


def _as_dict(df):
    return {(r.inv_pk, r.inv_cpk): ((r.group_pk, r.group_cpk), r.group_size) for r in df.collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_linked_item_groups_match_union_find(spark, data_dir, folder):
    inv = read_source(spark, f"{data_dir}/{folder}", "inventory_master")
    rows = inv.select("inv_pk", "inv_cpk", "inv_scancode", "inv_memo").collect()
    by_code = {}
    for r in rows:
        if r.inv_scancode is not None and r.inv_scancode != "":
            by_code.setdefault(r.inv_scancode, set()).add((r.inv_pk, r.inv_cpk))
    edges = []
    for r in rows:
        if r.inv_memo is not None and r.inv_memo.startswith("LINK "):
            code = r.inv_memo[5:]
            for t in by_code.get(code, ()) if code else ():
                edges.append(((r.inv_pk, r.inv_cpk), t))
    expected = union_find_groups(edges)
    assert _as_dict(linked_item_groups(inv)) == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_duplicate_item_groups_match_union_find(spark, data_dir, folder):
    inv = read_source(spark, f"{data_dir}/{folder}", "inventory_master")
    rows = inv.select(
        "inv_pk", "inv_cpk", upc_key(blank("inv_scancode")).alias("upc"), "ven_companyname", "ord_supplierstocknumber"
    ).collect()
    groups = {}
    for r in rows:
        item = (r.inv_pk, r.inv_cpk)
        if r.upc != "":
            groups.setdefault(("u", r.upc), []).append(item)
        if r.ven_companyname is not None and r.ord_supplierstocknumber is not None:
            groups.setdefault(("s", r.ven_companyname, r.ord_supplierstocknumber), []).append(item)
    edges = [(m[0], x) for m in groups.values() for x in m[1:]]
    expected = union_find_groups(edges)
    assert _as_dict(duplicate_item_groups(inv)) == expected


def test_long_chain_in_random_order_is_one_group(spark):
    order = list(range(3000))
    random.Random(5).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "src bigint, dst bigint")
    got = connected_components(edges).collect()
    assert len(got) == 3000
    assert {(r.component, r.size) for r in got} == {(0, 3000)}


def test_no_edges_and_self_loops(spark):
    edges = spark.createDataFrame([(1, 1), (2, None)], "src bigint, dst bigint")
    assert connected_components(edges).collect() == []


def test_star_edges_grow_with_members_not_pairs(spark):
    members = spark.range(500).select(F.lit("g").alias("g"), F.col("id").alias("node"))
    assert star_edges(members, "g", "node").count() == 499
