"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is connected with: node, root.

    Nodes take the smallest root among their neighbours, then the root of that
    root, until nothing changes; long chains thus shrink by a power each round.
    Each round is checkpointed, so lost executors cost one round at most. An
    empty graph has no nodes.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    roots = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root")).withColumnRenamed("a", "node").checkpoint()
    while True:
        near = (
            both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
            .join(roots, F.col("a") == F.col("node")).select("node", F.col("root").alias("old"), F.least("near", "root").alias("root"))
        )
        hops = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        new = near.join(hops, "root", "left").select("node", "old", F.least(F.coalesce("next", "root"), "root").alias("root")).checkpoint()
        roots = new.select("node", "root")
        if new.where("root <> old").isEmpty():
            return roots
