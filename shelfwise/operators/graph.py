"""Connected components of an undirected graph held as an edge DataFrame.

Randomised contraction: in each round every node picks, among itself and its
neighbours, the node with the smallest hash, and the picked nodes take the
places of those that picked them.  The hash differs from round to round, so
the number of nodes that still have edges shrinks by a constant factor on
average, whatever the order of the node keys or the length of the chains:
rounds grow with the logarithm of the longest chain, and the work of all
rounds together is in proportion to the edges.

A round is two aggregations with partial sums and two joins, so a hub node
never has its neighbours gathered in one place.  Each round is written to the
shared folder and read back, which keeps plans short and survives the loss of
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import stage


def _ranked(node: str, turn: int) -> Column:
    """What nodes are picked by: first by their keys, which shrinks a star around its smallest node to a point, then by hash."""
    rank = F.xxhash64(F.lit(turn), F.col(node)) if turn else F.lit(0).cast("bigint")
    return F.struct(rank.alias("rank"), F.col(node).alias("node"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component, size) for every node touching an edge.

    ``component`` is the smallest node of the component, ``size`` its number of nodes.

    Nodes may be any orderable type (numbers, strings or structs such as a
    composite item key).  Self-loops and edges with a NULL end add nothing.
    """
    links = stage(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a != b").distinct(), "links")
    picks: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pick = both.groupBy("a").agg(F.min(_ranked("b", len(picks))).alias("best"))
        pick = stage(pick.select(F.col("a").alias("node"), F.least("best", _ranked("a", len(picks)))["node"].alias("pick")), "picks")
        picks.append(pick)
        links = (
            links.join(pick.select(F.col("node").alias("a"), F.col("pick").alias("pa")), "a")
            .join(pick.select(F.col("node").alias("b"), F.col("pick").alias("pb")), "b")
            .select(F.col("pa").alias("a"), F.col("pb").alias("b"))
        )
        links = stage(links.where("a != b").distinct(), "links")
    if not picks:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"), F.lit(0).cast("bigint").alias("size"))

    # Follow the picks from the last round back to the first.
    roots = picks[-1]
    for pick in reversed(picks[:-1]):
        later = roots.select(F.col("node").alias("pick"), F.col("pick").alias("root"))
        roots = pick.join(later, "pick", "left").select("node", F.coalesce("root", "pick").alias("pick"))
    roots = stage(roots, "roots") if len(picks) > 1 else roots
    components = roots.groupBy("pick").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("size"))
    return roots.join(stage(components, "components"), "pick").select("node", "component", "size")


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Edges joining every member of a group to the group's smallest member.

    A group of n members yields n - 1 edges, never all n^2 pairs, and the
    per-group minimum is a partial aggregation.  The minima are staged, so both
    sides of the join are dealt out anew and Spark can split a hot group.
    """
    distinct = members.select(group, node).distinct()
    hubs = distinct.groupBy(group).agg(F.min(node).alias("_hub"))
    return distinct.join(stage(hubs, "hubs"), group).where(F.col(node) != F.col("_hub")).select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
