"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import checkpoint_root


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links to one (node, smallest node) link per non-smallest node of each component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        rx, ry = root[x], root[y]
        open_ = rx != ry
        if not open_.any():
            break
        x, y, rx, ry = x[open_], y[open_], rx[open_], ry[open_]
        np.minimum.at(root, np.maximum(rx, ry), np.minimum(rx, ry))
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); component is the smallest node reachable.

    Each turn replaces every node's links by links to the smallest neighbour, first
    for the larger neighbours, then for the smaller ones, until nothing changes: the
    number of turns grows with the logarithm of the longest chain. Links with a null
    end and links of a node to itself are ignored; without links the result is empty.
    Every turn is written to the checkpoint folder, so a lost executor costs one turn.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    seen = _digest(links)
    while seen[0]:
        both = links.union(links.select("b", "a"))
        links = _star(both, F.col("b") > F.col("a")).checkpoint()
        links = _star(links, F.lit(True)).checkpoint()
        now = _digest(links)
        if now == seen:
            break
        seen = now
    top = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        top.select("node", F.col("node").alias("component")))


def _star(links: DataFrame, wanted) -> DataFrame:
    """Link the wanted neighbours b of each node a, and a itself, to the smallest of a and its neighbours."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = links.where(wanted).join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = least.select("a", F.col("low").alias("b"))
    return moved.union(own).where("a <> b").distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
