"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; root is the component's smallest node.

    Each round points every node at its smallest neighbour, follows the pointers
    two steps further, and replaces the nodes of all links by where they point.
    Links inside one merged group vanish. Chains shrink by a constant factor a
    round, so the rounds grow with the logarithm of the longest chain.
    """
    links = settle(links.where("a <> b").select("a", "b").distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    roots = settle(nodes.select("node", F.col("node").alias("root")), "roots")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = settle(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")), "steps")
        for _ in range(2):
            onward = step.select(F.col("a").alias("to"), F.col("to").alias("next"))
            step = step.join(onward, "to", "left").select("a", F.coalesce("next", "to").alias("to"))
        step = settle(step, "pointers")
        end = step.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        links = settle(
            links.join(step, "a").join(end, "b").where("to <> b_to")
            .select(F.col("to").alias("a"), F.col("b_to").alias("b")).distinct(), "links")
        roots = settle(
            roots.join(step.withColumnRenamed("a", "root"), "root", "left")
            .select("node", F.coalesce("to", "root").alias("root")), "roots")
    return roots
