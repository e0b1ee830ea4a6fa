"""Connected components of a table of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwise.llm.storage import broadcast_if_small, saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; root is the component's smallest node.

    In each pass every node points to the smallest node next to it, itself
    included, and links are carried over to the nodes pointed at. A star
    collapses in one pass and a chain shrinks by a constant factor, so few passes
    are needed. A link from a node to itself only makes it known. Rows with a
    null end are no links. No links give an empty table.
    """
    links = saved(links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b"), "links")
    roots = None
    while roots is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("parent")), "parents")
        near = broadcast_if_small(parents, 64)
        if roots is None:
            roots = parents.select(F.col("a").alias("node"), F.col("parent").alias("root"))
        else:
            roots = roots.join(near, roots["root"] == near["a"], "left").select("node", F.coalesce("parent", "root").alias("root"))
        left = links.join(near, "a").select(F.col("parent").alias("a"), "b")
        right = near.select(F.col("a").alias("b"), F.col("parent").alias("to"))
        moved = left.join(right, "b").where("a <> to").select(F.least("a", "to").alias("a"), F.greatest("a", "to").alias("b"))
        links = saved(moved.distinct(), "links")
    return saved(roots, "roots")
