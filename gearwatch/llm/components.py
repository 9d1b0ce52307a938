"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.session import materialize


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between ``a`` and ``b`` reduced to one link per node, to the
    smallest node of its component. A task sends these instead of all pairs."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new != new[new]).any():
            new = new[new]
        if (new == root).all():
            moved = np.flatnonzero(root != np.arange(len(nodes)))
            return nodes[moved], nodes[root[moved]]
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has two columns of one orderable type. Returns node and
    component, the smallest node that can be reached. Links to itself and links
    with a null are ignored, repeated links count once.

    Each round makes every node point to the smallest neighbour, first among
    its larger and then among its smaller neighbours, until nothing changes;
    the number of rounds grows with the logarithm of the nodes. The smallest
    neighbour is found by an aggregate that combines before the shuffle, and a
    node with very many neighbours is split by the skew handling of the join.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = materialize(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                        .distinct(), "links")
    state = None
    while True:
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("root").alias("component")).unionByName(
                edges.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct())
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        large = (both.where("root > node").join(smallest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
                 .distinct())
        smallest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(smallest, "node")
        edges = materialize(
            small.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
            .unionByName(smallest.select("node", F.col("low").alias("root"))).distinct(), "links")
