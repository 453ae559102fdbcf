"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): ``root`` is the smallest node it reaches.

    Each round points every node at its smallest neighbour below it, follows those pointers to their
    ends, and links the ends; at least half of the nodes that still have links drop out, so the number
    of rounds grows with the logarithm of the largest component."""
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    roots = stored(nodes.withColumn("root", F.col("node")), "roots")
    while links.take(1):
        up = stored(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")), "pointers")
        while True:  # halve the length of every chain of pointers until all end at a node that has none
            further = up.select(F.col("node").alias("root"), F.col("root").alias("further"))
            step = stored(up.join(further, "root", "left").select("node", F.coalesce("further", "root").alias("root"),
                                                                  F.col("further").isNotNull().alias("moved")), "pointers")
            up = step.select("node", "root")
            if not step.where("moved").take(1):
                break
        ends = up.select(F.col("node").alias("old"), F.col("root").alias("end"))
        roots = stored(roots.join(ends, F.col("root") == F.col("old"), "left").select(
            "node", F.coalesce("end", "root").alias("root")), "roots")
        for side in ("a", "b"):
            links = links.join(ends, F.col(side) == F.col("old"), "left").withColumn(side, F.coalesce("end", side)).drop("old", "end")
        links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    return roots
