"""Connected components of a link table, without gathering links or members anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.common import materialize


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node it is connected to.

    In each round every node points to the smallest node that it or a neighbour
    points to, and then to where that one points, so chains shorten by
    half. The links are then drawn between the roots, and those inside one
    root vanish; it ends when none is left.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    roots = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                              .select("node", F.least("node", "near").alias("parent")), "parents")
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        parents = materialize(parents.join(above, "parent").select("node", F.col("grandparent").alias("parent")),
                              "parents")
        if roots is None:
            roots = parents.select("node", F.col("parent").alias("root"))
        else:
            moved = parents.select(F.col("node").alias("root"), "parent")
            roots = materialize(roots.join(moved, "root", "left").select(
                "node", F.coalesce("parent", "root").alias("root")), "roots")
        to = lambda side: parents.select(F.col("node").alias(side), F.col("parent").alias(f"{side}_root"))
        links = materialize(links.join(to("a"), "a").join(to("b"), "b").where("a_root <> b_root").select(
            F.greatest("a_root", "b_root").alias("a"), F.least("a_root", "b_root").alias("b")).distinct(), "links")
    return roots if roots is not None else nodes.select("node", F.col("node").alias("root"))
