"""Connected components of a link table, as a sequence of joins.

Alternates the large-star and small-star steps: every node points its larger
neighbours, then its smaller ones, at the smallest neighbour it knows, until the
links form stars around each component's smallest id. Links stay in tables under
the shared folder, so no step needs more than a partition in memory and a lost
executor costs only its own tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage_table

# Tables of up to so many rows, of at most 100 bytes each, are broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def join_small(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner", weight: str = "1") -> DataFrame:
    """Join, without moving ``left`` if ``right`` is proven small.

    ``weight`` is SQL for how many rows of 100 bytes a row of ``right`` counts for.
    """
    rows = right.agg(F.sum(F.expr(weight))).first()[0] or 0
    return left.join(F.broadcast(right) if rows <= MAX_BROADCAST_ROWS else right, on, how)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links between ids by as few links that connect the same ids."""
    ids, flat = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = flat[:len(a)], flat[len(a):]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        for side in (left, right):
            np.minimum.at(root, before[side], low)
            np.minimum.at(root, side, low)
        root = root[root]
        if np.array_equal(root, before):
            child = np.flatnonzero(root != np.arange(len(ids)))
            return ids[child], ids[root[child]]


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    if larger:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        # a's larger neighbours point at the smallest id around a
        return sides.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    both = links.join(low, "a")
    moved = both.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link; component is its smallest reachable id.

    ``a`` and ``b`` name the id columns of ``links``. Links to null or to the node
    itself count for nothing; repeated links are harmless.
    """
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))).distinct()
    links = stage_table(links, "links")
    while True:
        # Done when every node has one link and no node that is linked to has a link of its own.
        nodes = links.groupBy("a").agg(F.count("*").alias("n")).select("a", "n")
        loose = nodes.where("n > 1").select("a").limit(1).unionByName(
            links.join(nodes.select(F.col("a").alias("b")), "b", "left_semi").select("a").limit(1))
        if loose.isEmpty():
            break
        links = stage_table(_stars(_stars(links, larger=True), larger=False), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
