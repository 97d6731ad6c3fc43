"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeledger.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b`` of any one type).

    Each step merges every node into the one of its neighbours, or itself, that
    comes first in a random order, and then into the one that this was merged
    into.  That leaves a fraction of the nodes; a star of any size collapses at
    once.  Steps repeat until no links are left.  All
    tables stay distributed.

    Returns ``node`` and ``component``, one of the component's nodes.
    """
    both = links.where("a != b")
    both = materialize(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    nodes, step = None, 0
    while not both.isEmpty():
        step += 1
        rank = lambda c: F.struct(F.xxhash64(F.lit(step), c).alias("rank"), c.alias("id"))
        into = both.groupBy("a").agg(F.min(rank(F.col("b"))).alias("best")).select("a", F.least("best", rank(F.col("a")))["id"].alias("into"))
        into = materialize(into, "merged")
        further = into.select(F.col("a").alias("into"), F.col("into").alias("further"))
        into = materialize(into.join(further, "into", "left").select("a", F.coalesce("further", "into").alias("into")), "merged")
        moved = into.select(F.col("a").alias("component"), "into")
        nodes = (
            into.select(F.col("a").alias("node"), F.col("into").alias("component"))
            if nodes is None
            else nodes.join(moved, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
        )
        nodes = materialize(nodes, "components")
        ends = both.join(into, "a").select(F.col("into").alias("a"), "b").join(into.select(F.col("a").alias("b"), F.col("into").alias("to")), "b")
        both = materialize(ends.select("a", F.col("to").alias("b")).where("a != b").distinct(), "links")
    return nodes if nodes is not None else both.select(F.col("a").alias("node"), F.col("b").alias("component"))
