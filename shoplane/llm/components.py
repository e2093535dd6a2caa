"""Connected groups of linked nodes, in one task and over a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.storage import saved


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the groups of a[i] and b[i]; parent[x] is the smallest member known of x's group."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        apart = low != high
        if not apart.any():
            return parent
        np.minimum.at(parent, high[apart], low[apart])
        while (next_up := parent[parent]).tolist() != parent.tolist():
            parent = next_up


def chains(parent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link from each member of a group to the next, so that no member has many links."""
    order = np.argsort(parent, kind="stable")
    same = parent[order[1:]] == parent[order[:-1]]
    return order[:-1][same], order[1:][same]


def connected(links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its group, for every node of the links (a, b; both long).

    Each pass hangs every node's larger neighbours, and then its smaller ones, on the
    smallest node next to it, until each group is a star. The number of passes grows
    with the logarithm of the longest chain. Links with a null end are left out.
    """
    edges = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        smallest = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "smallest-neighbours")
        edges = saved(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct(), "links")
        smallest = saved(edges.groupBy("a").agg(F.min("b").alias("root")), "smallest-neighbours")
        lower = edges.join(smallest, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = saved(lower.union(smallest).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct()
    )
