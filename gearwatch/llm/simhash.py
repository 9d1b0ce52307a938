"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from gearwatch.llm.components import connected_components, spanning_links
from gearwatch.session import materialize

SEED = 42
BLOCK = 1 << 16
FANOUT = 8
# Fingerprints that one task compares; a group with more is split further.
LEAF = 8192


def fingerprint(text: str | None, shingle: int) -> int:
    """The text's 64-bit SimHash over runs of ``shingle`` words, as a signed
    number. A bit is set if more than half of the runs' XXH64 hashes set it."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(begins), BLOCK):
        hashes = b"".join([xxh64_digest(joined[i:j], SEED) for i, j in zip(begins[at:at + BLOCK], ends[at:at + BLOCK])])
        ones += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(begins)).view(">i8")[0])


def _gray_rank(values: np.ndarray) -> np.ndarray:
    """The position of each value in the order in which neighbours differ by one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_pairs(members: np.ndarray, visitors: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (visitor, member) of all fingerprints within ``distance`` bits.

    The members are sorted by Gray rank and grouped, ``FANOUT`` to a node and
    again upwards. A node holds the bits on which all below it agree, without
    those that its parent holds already. A visitor adds up its differences on
    the way down and leaves out every node that takes it beyond the distance.
    """
    order = np.argsort(_gray_rank(members))
    values, agreed = [members[order]], [np.full(len(members), ~np.uint64(0))]
    while len(values[-1]) > FANOUT:
        begins = np.arange(0, len(values[-1]), FANOUT)
        first = values[-1][begins]
        differ = np.bitwise_or.reduceat(values[-1] ^ np.repeat(first, FANOUT)[:len(values[-1])], begins)
        agreed.append(np.bitwise_and.reduceat(agreed[-1], begins) & ~differ)
        values.append(first)
    own = [low & ~np.repeat(high, FANOUT)[:len(low)] for low, high in zip(agreed, agreed[1:])] + agreed[-1:]
    pairs = []
    for at in range(0, len(visitors), 4096):
        some = visitors[at:at + 4096]
        who, node = (x.ravel() for x in np.indices((len(some), len(values[-1]))))
        spent = np.zeros(len(who), dtype=np.uint8)
        for level in reversed(range(len(values))):
            spent = spent + np.bitwise_count((some[who] ^ values[level][node]) & own[level][node])
            near = spent <= distance
            who, node, spent = who[near], node[near], spent[near]
            if level:
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = node < len(values[level - 1])
                who, spent, node = np.repeat(who, FANOUT)[inside], np.repeat(spent, FANOUT)[inside], node[inside]
        pairs.append((who + at, order[node]))
    who, member = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, int), np.zeros(0, int))
    return who, member


def _route(rows: DataFrame, depth: int, bits: int, distance: int) -> DataFrame:
    """Send each fingerprint to the groups below its present one in which a
    partner can lie. ``prefix`` is the group's pattern of leading bits, and
    ``spent`` counts where the fingerprint differs from it. A pair is looked for
    in one of its two groups only, the later one."""
    flips = [sum(1 << b for b in some) for n in range(distance + 1) for some in combinations(range(bits), n)]
    shift = 64 - depth - bits
    own = F.shiftleft("prefix", bits).bitwiseOR(F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << bits) - 1))
    routed = rows.withColumn("own", own).withColumn("flip", F.explode(F.array(*(F.lit(f).cast("long") for f in flips))))
    return routed.select(
        "node", "fingerprint", (F.col("visitor") | (F.col("flip") != 0)).alias("visitor"), F.lit(depth + bits).alias("depth"),
        F.col("own").bitwiseXOR(F.col("flip")).alias("prefix"), (F.col("spent") + F.bit_count("flip")).alias("spent"), "own",
    ).where((F.col("spent") <= distance) & (rows["visitor"] | (F.col("prefix") >= F.col("own")))).drop("own")


def near_links(nodes: DataFrame, distance: int, leaf: int = LEAF) -> DataFrame:
    """Links that connect all of ``nodes`` (node, fingerprint; fingerprints
    distinct) that differ in at most ``distance`` bits.

    The leading bits of the Gray order form the upper levels of the index:
    groups of at most ``leaf`` fingerprints, where a crowded group is split by
    further bits. Each task then searches one group.
    """
    depth, bits = 0, min(20, max(1, math.ceil(math.log2(max(1, nodes.count()) / leaf)) + 2))
    rows = nodes.select("node", "fingerprint", F.lit(False).alias("visitor"), F.lit(0).alias("depth"),
                        F.lit(0).cast("long").alias("prefix"), F.lit(0).alias("spent"))
    rows, depth = _route(rows, depth, bits, distance), bits
    leaves = []
    while depth <= 56:
        crowded = materialize(rows.where("not visitor").groupBy("prefix").count().where(F.col("count") > leaf)
                              .select("prefix"), "crowded-groups")
        if crowded.isEmpty():
            break
        leaves.append(rows.join(crowded, "prefix", "left_anti"))
        rows, depth = _route(rows.join(crowded, "prefix", "left_semi"), depth, 6, distance), depth + 6
    for part in leaves:
        rows = rows.unionByName(part)

    def search(group: pd.DataFrame) -> pd.DataFrame:
        prints, ids = group["fingerprint"].to_numpy().view(np.uint64), group["node"].to_numpy()
        members = np.flatnonzero(~group["visitor"].to_numpy())
        who, member = linked_pairs(prints[members], prints, distance) if len(members) else (members, members)
        a, b = ids[who], ids[members[member]]
        a, b = spanning_links(a[a != b], b[a != b])
        return pd.DataFrame({"a": a, "b": b})

    kind = nodes.schema["node"].dataType.simpleString()
    return rows.groupBy("depth", "prefix").applyInPandas(search, f"a {kind}, b {kind}")


def _fingerprint_groups(docs: DataFrame, shingle: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """doc_id, text_hash and fingerprint of each document; and the group (any number)
    and component_id of each fingerprint."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    prints = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), hashed("text").alias("fingerprint")), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = connected_components(near_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), distance))
    groups = nodes.join(found, nodes["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    smallest = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints, groups.drop("first").join(smallest, "group")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Each document's fingerprint (16 hex digits) and component_id, the
    smallest doc_id that links of at most ``distance`` differing bits reach.

    Equal fingerprints are one node of the index, so a text with any number of
    copies is compared once. Null texts and texts without words have
    fingerprint zero and are linked like any other. Equal rows are kept. A
    group in which every doc_id is null has a null component_id. Columns other
    than doc_id and text are ignored.
    """
    prints, groups = _fingerprint_groups(docs, shingle, distance)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the
    smallest doc_id; a null doc_id counts as larger than any other. Texts are told
    apart also where they share a doc_id, and of equal rows one stays."""
    prints, groups = _fingerprint_groups(docs, shingle, distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")).alias("first")
    chosen = materialize(prints.join(groups, "fingerprint").groupBy("group").agg(first).select(
        F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash")), "chosen-documents")
    same = docs["doc_id"].eqNullSafe(chosen["_id"]) & (F.xxhash64(docs["text"]) == chosen["_hash"])
    # The chosen ids grow with the corpus, so they are never broadcast.
    kept = docs.join(chosen.hint("merge"), same, "left_semi")
    repeated = prints.groupBy("doc_id", "text_hash").count().where("count > 1").select("doc_id").distinct()
    if repeated.isEmpty():
        return kept
    again = kept["doc_id"].eqNullSafe(repeated["doc_id"])
    return kept.join(repeated, again, "left_anti").unionByName(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))
