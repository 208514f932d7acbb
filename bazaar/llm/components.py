"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import cut


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a and b, 64-bit).

    Every round points each node at the neighbour that comes first in a random
    order, or at itself, and then treats nodes with one pointer as one.  That
    removes a fixed share of the nodes on average, whatever the graph's shape,
    so the number of rounds grows with the logarithm of its size.
    """
    steps: list[DataFrame] = []
    live = cut(edges.select("a", "b").where("a <> b").distinct(), "edges")
    while not live.isEmpty():
        order = F.xxhash64("b", F.lit(len(steps)))
        both = live.unionAll(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        both = both.unionAll(live.select("a", F.col("a").alias("b"))).unionAll(live.select("b", "b"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(order.alias("o"), "b"))["b"].alias("root"))
        step = cut(step, "roots")
        steps.append(step)
        to_a = step.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        to_b = step.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        live = live.join(to_a, "a").join(to_b, "b").where("root_a <> root_b")
        live = cut(live.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "edges")

    def follow(later: DataFrame, step: DataFrame) -> DataFrame:
        later = later.select(F.col("node").alias("root"), F.col("root").alias("_end"))
        return step.join(later, "root", "left").select("node", F.coalesce("_end", "root").alias("root"))

    if not steps:
        return live.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return reduce(follow, reversed(steps[:-1]), steps[-1])
