"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_refinery.llm.storage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge: columns ``node``, ``root``.

    ``edges`` has two long columns ``a`` and ``b``. Each round hangs the larger neighbours of
    every node, then its smaller ones, below the smallest neighbour, until every edge points at
    the root of its component. Rounds grow with the logarithm of the longest path. Each round is
    cut from its lineage with a checkpoint, so a lost executor costs one round at most.
    """
    edges = (
        edges.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .transform(checkpointed)
    )
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        upward = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        upward = upward.distinct()
        smallest = upward.groupBy("a").agg(F.min("b").alias("root"))
        downward = upward.join(smallest, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = downward.union(smallest).distinct().transform(checkpointed)
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
    return roots.union(edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple[int, int]:
    """Number of edges and an order-free checksum of them."""
    return tuple(edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first())
