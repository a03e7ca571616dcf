"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (``a``, ``b``; equal types) to the smallest node it can reach.

    Every pass points each node at its smallest neighbour and merges the nodes
    with the same target, which at least halves the nodes that still have
    links.  The number of passes therefore grows with the logarithm of the
    longest chain.  All steps are joins and partial aggregations, so a node
    with very many links needs no task of its own.

    Returns ``node`` and ``component``.  Links with a null end and links from
    a node to itself are ignored; an empty table gives an empty result.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    targets = None
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(
            both.groupBy("a").agg(F.min("b").alias("b"))
            .select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "targets")
        to_a = step.select(F.col("node").alias("a"), F.col("component").alias("new_a"))
        to_b = step.select(F.col("node").alias("b"), F.col("component").alias("new_b"))
        links = stored(
            links.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "links")
        if targets is None:
            targets = step
        else:
            later = step.select(F.col("node").alias("component"),
                                F.col("component").alias("new_component"))
            targets = stored(
                targets.join(later, "component", "left")
                .select("node", F.coalesce("new_component", "component").alias("component")),
                "components")
    if targets is None:
        targets = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return targets
