"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomscan.llm.common import cut_lineage


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node, and the node itself, to the smallest of them.

    The smallest neighbour is a partial aggregate, so a node with very many
    links is combined before the shuffle.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sides = both if larger_only else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = sides.where("b > a") if larger_only else sides
    linked = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        linked = linked.union(smallest.select("a", F.col("least").alias("b")))
    return linked.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links to
    itself do not matter, and nulls are left out.  Returns ``node`` and
    ``component`` for the nodes that have a link.  Large-star and small-star
    steps alternate until every node hangs on its smallest; their number grows
    with the logarithm of the nodes.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        after = cut_lineage(_star(_star(links, larger_only=True), larger_only=False))
        # Both stars leave a finished graph as it is.
        if after.count() == links.count() and after.exceptAll(links).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links = after
