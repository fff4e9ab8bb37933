"""Connected components of an edge table, by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterflow.session import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for edges (a, b) of longs: the smallest node that each one reaches.

    Each round takes the smallest label among a node's neighbours, combined before
    the shuffle, then the label of that label, so long chains close quickly. Every
    step is written to the shared folder. Both joins thus read plain tables, and Spark
    can split the partition of a label that very many nodes share. Loops and repeated
    edges do no harm.
    """
    edges = stored(edges.select("a", "b").distinct(), "edges")
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    labels = stored(labels.select("node", F.least("node", "component").alias("component")),
                    "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a")
                .agg(F.min("component").alias("near")))
        closer = stored(labels.join(near, labels.node == near.a)
                        .select("node", F.col("component").alias("old"),
                                F.least("component", "near").alias("next")), "closer")
        jump = closer.select(F.col("node").alias("via"), F.col("next").alias("jump"))
        moved = stored(closer.join(jump, closer.next == jump.via)
                       .select("node", "old", F.least("next", "jump").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where(F.col("component") < F.col("old")).isEmpty():
            return labels
