"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import save


def group_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` items with links ``a[i]``-``b[i]``, the first item of each one's group."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        known = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (known == root).all():
            return root


def _hook(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Move each link's far end to the smallest neighbour of its near end."""
    return (
        edges.join(smallest, "a")
        .where(F.col("b") != F.col("low"))
        .select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b"))
    )


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node``, ``component`` (its smallest reachable node) for every node that has a link.

    ``links`` holds pairs of whole numbers in columns ``a`` and ``b``; direction, repeats,
    loops and nulls don't matter. Each step replaces links by links to smaller nodes: first
    those to a node's larger neighbours, then those to its smaller ones. It ends when every
    node links to its component's smallest node only. Groups are reduced to their minimum
    before a join, so a node with very many links is never gathered in one place.
    """
    edges = links.select(F.greatest(a, b).cast("long").alias("a"), F.least(a, b).cast("long").alias("b"))
    edges = save(edges.where("a > b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        edges = save(_hook(larger, low).distinct(), "links")
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = save(_hook(edges, low).union(low).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
