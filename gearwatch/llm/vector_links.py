"""Near-duplicate embeddings, found with a forest of random projection trees."""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist, fmean

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.llm.components import connected_components, spanning_links
from gearwatch.session import materialize

TREES = 16
LEAF = 512
SPILL = 0.05
# Vectors whose trees one task grows. Above it, Spark makes the first splits.
CELL = 20_000
# Share of the pairs just at the threshold that the first splits may part in every tree.
MISSED = 0.02


def _leaves(x: np.ndarray, rng: np.random.Generator, leaf: int) -> list[np.ndarray]:
    """One tree: rows are split at the median of a random projection until at
    most ``leaf`` remain. Rows close to a split go to both sides."""
    leaves, open_nodes = [], [np.arange(len(x))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= leaf:
            leaves.append(rows)
            continue
        order = rows[np.argsort(x[rows] @ rng.standard_normal(x.shape[1]), kind="stable")]
        half, both = len(rows) // 2, int(len(rows) * SPILL)
        open_nodes += [order[:half + both], order[half - both:]]
    return leaves


def link_vectors(x: np.ndarray, weight: np.ndarray, threshold: float, elsewhere: np.ndarray | None = None, leaf: int = LEAF,
                 trees: int = TREES, seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links among the unit vectors ``x`` with a cosine of at least ``threshold``:
    the summed weight of each row's partners, and links that span the components.

    Rows are compared within the leaves of each tree. A pair counts only where it
    meets first, so no list of all pairs is kept. ``elsewhere`` holds other cells
    of each row, filled up with -1; pairs that share one are counted there.
    """
    rng = np.random.default_rng(seed)
    links, a_all, b_all, met = np.zeros(len(x), dtype=np.int64), [], [], []
    for _ in range(trees):
        leaves = _leaves(x, rng, leaf)
        inside = np.zeros((len(x), len(leaves)), dtype=bool)
        for i, rows in enumerate(leaves):
            a, b = np.nonzero(np.triu(x[rows] @ x[rows].T >= threshold, 1))
            a, b = rows[a], rows[b]
            new = ~(inside[a] & inside[b]).any(axis=1)
            for bits in met:
                new &= ~(bits[a] & bits[b]).any(axis=1)
            a, b = a[new], b[new]
            for cells in elsewhere.T if elsewhere is not None else ():
                new = (cells[a] < 0) | (elsewhere[b] != cells[a][:, None]).all(axis=1)
                a, b = a[new], b[new]
            np.add.at(links, a, weight[b])
            np.add.at(links, b, weight[a])
            inside[rows, i] = True
            a, b = spanning_links(a, b)
            a_all.append(a)
            b_all.append(b)
        met.append(np.packbits(inside, axis=1))
        if len(leaves) == 1:
            break
    return links, *spanning_links(np.concatenate(a_all), np.concatenate(b_all))


def _units(embeddings: pd.Series) -> np.ndarray:
    """The vectors at length one."""
    x = np.stack(embeddings).astype(np.float64)
    return x / np.sqrt((x * x).sum(axis=1))[:, None]


def _parted(threshold: float) -> float:
    """The chance that a split with its overlap leaves two vectors, whose cosine
    is ``threshold``, without a common side."""
    if threshold >= 1:
        return 0.0
    normal, steps = NormalDist(), 1000
    edge, side = normal.inv_cdf(0.5 + SPILL), 0.5 - SPILL
    below = [normal.inv_cdf((i + 0.5) / steps * side) for i in range(steps)]
    return 2 * side * fmean(1 - normal.cdf((edge - threshold * at) / math.sqrt(1 - threshold**2)) for at in below)


def _cells(nodes: DataFrame, largest: int, cell: int, threshold: float) -> DataFrame:
    """The cells of at most about ``cell`` vectors in which each of ``nodes`` lies:
    its key columns and ``cells``, one or more numbers for each tree.

    Every tree halves its cells along random directions. The median of a cell is
    found by an aggregate over all its rows, and the rows near it go to both
    sides. All of this stays in tables: only the number of levels, which follows
    from the ``largest`` label, is known to the driver.
    """
    depth = math.ceil(math.log(largest / cell) / -math.log(0.5 + SPILL))
    apart = 1 - (1 - _parted(threshold)) ** depth
    trees = max(2, math.ceil(math.log(MISSED) / math.log(apart))) if apart > 0 else 2

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                at = _units(rows["embedding"]) @ np.random.default_rng(11).standard_normal((size, trees * depth))
                # A tiny term tells vectors of one direction apart, or no split could part them.
                mixed = rows["hash"].to_numpy()[:, None] * np.arange(1, 2 * trees * depth, 2) * 0x1E3779B97F4A7C15
                yield rows.drop(columns="embedding").assign(at=list(at + mixed * 2.0**-103))

    form = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema if f.name != "embedding")
    at = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.slice("at", t * depth + 1, depth))
    keys = [c for c in nodes.columns if c != "embedding"]
    rows = materialize(nodes.mapInPandas(project, f"{form}, at array<double>")
                       .select(*keys, F.posexplode(at).alias("tree", "at"), F.lit(1).cast("long").alias("cell")), "cells")
    for level in range(depth):
        place = F.col("at")[level]
        cuts = materialize(
            rows.groupBy("label", "size", "tree", "cell").agg(
                F.count("*").alias("count"), F.percentile_approx(place, [0.5 - SPILL, 0.5 + SPILL]).alias("cut"))
            .where(F.col("count") > cell).drop("count"), "cuts")
        sides = F.array(F.when(place <= F.col("cut")[1], 2 * F.col("cell")), F.when(place >= F.col("cut")[0], 2 * F.col("cell") + 1))
        rows = materialize(
            rows.join(cuts, ["label", "size", "tree", "cell"], "left").select(
                *keys, "tree", "at", F.explode(F.when(F.col("cut").isNull(), F.array("cell")).otherwise(F.array_compact(sides))).alias("cell")),
            "cells")
    return rows.groupBy(*keys).agg(F.collect_list(F.col("cell") * trees + F.col("tree")).alias("cells"))


def group_vectors(vectors: DataFrame, threshold: float = 0.93, cell: int = CELL) -> DataFrame:
    """The near-duplicates of each of ``vectors`` (vec_id, embedding, label).

    Vectors are linked if their labels are equal and their cosine in double
    precision is at least ``threshold``. Returns vec_id, n_links, component_id
    (the smallest vec_id that links reach) and kept (whether that is its own).
    A link can be missed if its ends never share a leaf; none is wrong. A label
    too large for one task is first split into overlapping cells, by several trees.

    Equal vectors are compared once and counted as often as they occur. A vector
    that is null, zero, or holds a null or a non-finite number has no links, nor
    has one with a null label or with another length than its partner.
    """
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0).cast("double"), lambda s, v: s + v.cast("double") * v.cast("double")))
    usable = F.coalesce(fine & (norm > 0) & F.col("label").isNotNull(), F.lit(False))
    good = vectors.where(usable).select("vec_id", "label", "embedding")
    nodes = materialize(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")),
                        "distinct-vectors")
    sized = nodes.withColumn("size", F.size("embedding"))
    counts = materialize(sized.groupBy("label", "size").count(), "label-sizes")
    largest = counts.agg(F.max("count")).first()[0] or 0
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        ids, weight = group["node"].to_numpy(), group["weight"].to_numpy()
        cells = [c[c < group["cell"].iloc[0]] for c in group["cells"]]
        elsewhere = np.full((len(group), max(map(len, cells))), -1, dtype=np.int64)
        for row, earlier in zip(elsewhere, cells):
            row[:len(earlier)] = earlier
        links, a, b = link_vectors(_units(group["embedding"]), weight, threshold, elsewhere)
        root = pd.Series(ids).copy()
        root[a] = ids[b]
        return pd.DataFrame({"node": ids, "root": root, "links": links})[links > 0]

    # A label that fits into one task is a single cell.
    placed = sized.withColumn("cells", F.array(F.lit(0).cast("long")))
    if largest > cell:
        large = counts.where(F.col("count") > cell).select("label", "size")
        keyed = sized.withColumn("hash", F.xxhash64("embedding"))
        many = keyed.join(large, ["label", "size"], "left_semi")
        keys = ["label", "size", "node", "hash"]
        placed = placed.join(large, ["label", "size"], "left_anti").unionByName(
            many.join(_cells(many.select(*keys, "embedding"), largest, cell, threshold), keys).drop("hash"))
    found = placed.withColumn("cell", F.explode("cells")).groupBy("label", "size", "cell").applyInPandas(
        compare, f"node {kind}, root {kind}, links long")
    found = materialize(found, "vector-links")
    component = connected_components(found.select("node", "root"))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    results = nodes.join(totals, "node", "left").join(component, "node", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    linked = good.join(results, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
