"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.session import cut_lineage


def _relink(edges: DataFrame, small: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node.

    The small step looks at smaller neighbours only, the large step links
    only larger ones, so both keep what is connected.
    """
    turned = edges.select(F.col("low").alias("high"), F.col("high").alias("low"))
    seen = edges if small else edges.unionByName(turned)
    least = cut_lineage(seen.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")))
    # Written, so that the edges of a node with very many can be split in the join.
    linked = seen.join(least, F.col("high") == F.col("node"))
    if small:
        links = linked.select(F.col("low").alias("high"), F.col("least").alias("low")).where("high > low")
        links = links.unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    else:
        links = linked.where("low > high").select(F.col("low").alias("high"), F.least("node", "least").alias("low"))
    return links.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node but the smallest of its component.

    `edges` has integer columns high > low. `component` is the smallest node
    reachable. Each round makes every component shallower, and each is
    written to the shared folder; the number of rounds grows with the
    logarithm of the longest path. No node's edges need fit in a task.
    """
    def mark(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()

    edges = cut_lineage(edges.distinct())
    before = mark(edges)
    while before[0]:
        edges = cut_lineage(_relink(_relink(edges, small=False), small=True))
        now = mark(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
