"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``); a component is named by its least node.

    Each step replaces every node by the least of itself and its neighbours and drops the links that thereby become
    loops.  At least half of the nodes of a component vanish in a step, so a component of n nodes takes at most
    log2(n) steps, however long its chains are.  Links may repeat and may join a node to itself.
    """
    links = stored(links.where(F.col("a") != F.col("b")).distinct())
    labels = None
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")))
        if labels is None:
            labels = nearest.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            step = nearest.withColumnRenamed("a", "component")
            labels = labels.join(step, "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
            labels = stored(labels)
        links = stored(
            links.join(nearest, "a")
            .select(F.col("to").alias("a"), "b")
            .join(nearest.select(F.col("a").alias("b"), F.col("to").alias("other")), "b")
            .select(F.least("a", "other").alias("a"), F.greatest("a", "other").alias("b"))
            .where(F.col("a") != F.col("b"))
            .distinct()
        )
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
