"""Connected components of graphs, small ones in memory and large ones on the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_roots(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``nodes - 1`` with edges (a[i], b[i]): the smallest node of each one's component."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for side in (a, b):
            np.minimum.at(root, side, low)
            np.minimum.at(root, before[side], low)
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            return root


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: node and component (its smallest node).

    ``edges`` has two columns of whole numbers; loops and repeated edges do no
    harm. Neighbours are linked to their smallest common neighbour, in turn
    among the larger and the smaller ones, until every component is a star. That
    takes few steps even for long chains, and a node with very many edges only
    sends the smallest of them through a shuffle. Every step is checkpointed.
    """
    a, b = (F.col(c) for c in edges.columns)
    current = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct().checkpoint()
    seen = None
    while True:
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            break
        seen = state
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("least"))
        moved = larger.join(lowest, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = moved.union(lowest.select("a", F.col("least").alias("b"))).distinct().checkpoint()
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
