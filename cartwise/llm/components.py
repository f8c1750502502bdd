"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component.

    ``links`` has columns ``a`` and ``b``; direction and repeats do not matter.
    Each round ranks the nodes anew by a hash, joins every node to its first
    neighbour, and keeps only links between the resulting groups.  Whatever the
    graph and its ids look like, about half of the linked nodes or fewer are left
    after a round, so rounds grow with the logarithm of the graph's size.  Minima
    are combined before the shuffle, which keeps a node with very many links
    cheap.  Rows with a null end are ignored.  Returns ``node`` and ``component``.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct())
    rounds = []
    while not links.isEmpty():
        ranked = lambda node: F.struct(F.xxhash64(node, F.lit(len(rounds))).alias("rank"), F.col(node).alias("node"))
        both = links.union(links.select("b", "a"))
        first = F.least(F.first(ranked("a")), F.min(ranked("b")))
        heads = stored(both.groupBy("a").agg(first["node"].alias("head")).toDF("node", "head"))
        links = stored(
            links.join(heads.toDF("a", "head_a"), "a").join(heads.toDF("b", "head_b"), "b")
            .select(F.least("head_a", "head_b").alias("a"), F.greatest("head_a", "head_b").alias("b"))
            .filter("a <> b").distinct()
        )
        rounds.append(heads)
    if not rounds:
        return links.toDF("node", "component")
    labels = rounds.pop()
    while rounds:
        later = labels.toDF("head", "last")
        labels = rounds.pop().join(later, "head", "left").select("node", F.coalesce("last", "head").alias("head"))
    labels = stored(labels)
    smallest = labels.groupBy("head").agg(F.min("node").alias("component"))
    return labels.join(smallest, "head").select("node", "component")
