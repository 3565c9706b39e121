"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.staging import written


def contracted(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them.

    ``links`` go from a node to a smaller one. With ``both_ways`` a node's larger neighbours are
    linked to its smallest neighbour, otherwise the node itself and its smaller neighbours are.
    """
    near = links
    if both_ways:
        near = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = near.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    moved = near.join(least, "node")
    if both_ways:
        moved = moved.where(F.col("other") > F.col("node")).select(
            F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        moved = moved.where(F.col("other") != F.col("least")).select(
            F.col("other").alias("node"), F.col("least").alias("other")).union(
            least.select("node", F.col("least").alias("other")))
    return moved.distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node that is linked to a smaller one, from (node, other) links.

    The root is the smallest node reachable. Links may point either way, repeat or name a node
    twice; no links give no rows.
    """
    stars = written(links.select(F.greatest("node", "other").alias("node"),
                                 F.least("node", "other").alias("other"))
                    .where(F.col("node") != F.col("other")).distinct(), "links")
    state = None
    while True:
        after = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
                          ).first()
        if after == state:
            return stars.select("node", F.col("other").alias("root"))
        state = after
        stars = written(contracted(contracted(stars, both_ways=True), both_ways=False), "links")
