"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moraflow.llm.storing import stored


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _pair(node: str, root: str) -> Column:
    return F.struct(F.col(node).alias("node"), F.col(root).alias("root"))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one root, which has no root of its own."""
    ends = F.array(F.struct(F.col("node"), F.lit(1).alias("roots")), F.struct(F.col("root").alias("node"), F.lit(0).alias("roots")))
    seen = links.select(F.inline(ends)).groupBy("node").agg(F.sum("roots").alias("roots"), F.min("roots").alias("least"))
    return seen.where("roots > 1 or (roots > 0 and least = 0)").isEmpty()


def connected(links: DataFrame, node: str = "node", head: str = "head") -> DataFrame:
    """The smallest node that each node can reach: columns ``node`` and ``root``.

    Union-find for tables: each round hangs a node's larger neighbours, then
    its smaller ones, on the smallest of them, until every component is a star
    around its smallest node.  Rounds grow with the logarithm of a component's
    diameter.  Only minima per node are aggregated, so a node with very many
    links is combined before the shuffle, and joins on it can be split.  A
    component's smallest node itself and nodes without links have no row.  Node
    columns may be of any type that Spark can order; null nodes are ignored.
    """
    links = links.select(
        F.greatest(node, head).alias("node"), F.least(node, head).alias("root")
    ).where(F.col(node).isNotNull() & F.col(head).isNotNull() & (F.col("node") != F.col("root")))
    links = stored(links.distinct())
    while not _are_stars(links):
        both = links.select(F.inline(F.array(_pair("node", "root"), _pair("root", "node"))))
        far = (
            both.join(_nearest(both), "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("least", "node").alias("root"))
            .distinct()
        )
        near = far.join(_nearest(far), "node")
        hung = F.array(_pair("node", "least"), _pair("root", "least"))
        links = stored(near.select(F.inline(hung)).where("node != root").distinct())
    return links


def reachable(count: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The smallest position that each can reach over the given pairs, for links that fit one task."""
    root = np.arange(count)
    while True:
        least = root.copy()
        np.minimum.at(least, first, root[second])
        np.minimum.at(least, second, root[first])
        least = least[least]
        if np.array_equal(least, root):
            return root
        root = least


def spread(linked: np.ndarray) -> np.ndarray:
    """The smallest position that each can reach, for a symmetric matrix of who is linked with whom."""
    root = np.arange(len(linked))
    left = np.ones(len(linked), dtype=bool)
    for first in range(len(linked)):
        due = [first] if left[first] else []
        left[first] = False
        while due:
            found = np.flatnonzero(linked[due.pop()] & left)
            left[found] = False
            root[found] = first
            due += found.tolist()
    return root
