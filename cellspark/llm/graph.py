"""Connected components by label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.session import shared_dir


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    In each round a node takes the smallest label among its neighbours, and then
    the label of its label, so that long chains shrink by half. Every round is
    checkpointed, since the next one reads it several times.
    """
    shared_dir(links.sparkSession)
    edges = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")).checkpoint()
    while True:
        near = (edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(near, labels.node == near.a)
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("label")))
        roots = labels.select(F.col("node").alias("label"), F.col("component").alias("root"))
        jumped = lower.join(roots, "label").select("node", "old", F.least("label", "root").alias("component")).checkpoint()
        labels = jumped.select("node", "component")
        if jumped.where("component <> old").isEmpty():
            return labels
