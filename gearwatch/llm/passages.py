"""Removing passages that occur more than once in a corpus, byte for byte."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from gearwatch.llm.suffixes import SEPARATOR, common_prefixes, suffix_order
from gearwatch.session import materialize

GRAM = 16
# Text cut at a time, and text in one suffix array.
BATCH_BYTES = 1 << 20
SHARD_BYTES = 4_000_000
# Distinct text around one anchor above which it is cut further before the search,
# into pieces of at most so many windows.
CROWDED_BYTES = 1_000_000
PIECE_WINDOWS = (64, 8, 1)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 63-bit hash of the ``GRAM`` bytes that begin at each position."""
    words = np.empty(len(data) - 7, dtype=np.uint64)
    for i in range(min(8, len(words))):
        part = np.frombuffer(data, dtype="<u8", offset=i, count=(len(data) - i) // 8)
        words[i::8] = part
    h = words[:len(data) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h >> np.uint64(1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchored_runs(data: bytes, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows of ``length`` bytes with the same anchor, the
    smallest hash in the window: first and last window, anchor, and whether the
    anchor's bytes occur again nearby. Equal windows have equal anchors wherever
    they are. No window crosses one of ``bounds``, which begin with 0 and end
    with the data's length."""
    hashes = _gram_hashes(np.frombuffer(data, dtype=np.uint8))
    anchors = _sliding_minimum(hashes, length - GRAM + 1)
    valid = np.zeros(len(anchors) + 1, dtype=np.int8)
    begins, ends = bounds[:-1], np.maximum(bounds[1:] - length + 1, bounds[:-1])
    some = ends > begins
    valid[begins[some]] = 1
    valid[ends[some]] -= 1
    valid = np.cumsum(valid[:-1]) > 0
    cut = np.append(True, anchors[1:] != anchors[:-1])
    cut[begins[some]] = True
    first = np.flatnonzero(cut & valid)
    stop = np.append(np.flatnonzero(cut | ~valid), len(anchors))
    last = stop[np.searchsorted(stop, first, side="right")] - 1
    anchor = anchors[first]
    low = hashes[hashes <= anchor.max(initial=0)]
    values, counts = np.unique(low, return_counts=True)
    again = counts[np.searchsorted(values, anchor)] > 1 if len(anchor) else np.zeros(0, dtype=bool)
    return first, last, anchor.view(np.int64), again


def _fragments(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    def cut(pieces: list[tuple[object, int, int, bytes]]) -> pd.DataFrame:
        data = b"".join(p[3] for p in pieces)
        bounds = np.cumsum([0, *(len(p[3]) for p in pieces)])
        if len(data) < length:
            bounds = bounds[:1]
        first, last, anchor, again = anchored_runs(data, bounds, length) if len(bounds) > 1 else (np.zeros(0, int),) * 4
        piece = np.searchsorted(bounds, first, side="right") - 1
        shift = np.array([p[2] for p in pieces], dtype=np.int64) - bounds[:-1] if len(bounds) > 1 else np.zeros(0, int)
        return pd.DataFrame({
            "doc_id": pd.Series([pieces[i][0] for i in piece], dtype=object), "text_hash": [pieces[i][1] for i in piece],
            "anchor": anchor, "digest": np.frombuffer(b"".join(
                [xxh3_64_digest(data[a:b + length]) for a, b in zip(first.tolist(), last.tolist())]), dtype=">i8").astype(np.int64),
            "begin": first + (shift[piece] if len(piece) else 0), "size": last - first + length, "again": again.astype(bool)})

    for batch in batches:
        pieces, held = [], 0
        for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"]):
            data = text.encode("utf-8", "replace") if text else b""
            for at in range(0, max(0, len(data) - length + 1), BATCH_BYTES):
                pieces.append((doc_id, text_hash, at, data[at:at + BATCH_BYTES + length - 1]))
                held += len(pieces[-1][3])
                if held >= BATCH_BYTES:
                    yield cut(pieces)
                    pieces, held = [], 0
        if pieces:
            yield cut(pieces)


def _repeated_windows(texts: list[bytes], copied: np.ndarray, length: int) -> list[list[tuple[int, int]]]:
    """For each text, the byte ranges covered by windows that occur anywhere else.
    A text that stands for several copies shares every window with these."""
    joined = np.frombuffer(b"".join(t + bytes([SEPARATOR]) for t in texts), dtype=np.uint8)
    before, shared = common_prefixes(joined, suffix_order(joined))
    ends = np.cumsum([len(t) + 1 for t in texts])
    room = np.repeat(ends - 1, np.diff(ends, prepend=0)) - np.arange(len(joined))
    found = (shared >= length) & (room >= length)
    again = found | (np.repeat(copied, np.diff(ends, prepend=0)) & (room >= length))
    again[before[found]] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]]).astype(np.int8)))
    ranges: list[list[tuple[int, int]]] = [[] for _ in texts]
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        at = int(np.searchsorted(ends, a, side="right"))
        start = int(ends[at]) - len(texts[at]) - 1
        ranges[at].append((a - start, b - 1 + length - start))
    return ranges


def _pieces(batches: Iterator[pd.DataFrame], length: int, width: int) -> Iterator[pd.DataFrame]:
    """Each text around an anchor, cut into pieces of up to ``width`` windows whose
    distance to the anchor falls into the same step. All such windows share the
    bytes in their middle, whose hash is the piece's ``core``."""
    for batch in batches:
        data, sizes = b"".join(batch["data"]), batch["data"].map(len).to_numpy()
        ends = np.cumsum(sizes)
        row = np.repeat(np.arange(len(batch)), sizes)
        hashes = _gram_hashes(np.frombuffer(data, dtype=np.uint8)).view(np.int64)
        here = np.arange(len(hashes))
        anchored = np.where(hashes == batch["anchor"].to_numpy()[row[:len(hashes)]], here, len(data))
        anchored = np.minimum.accumulate(anchored[::-1])[::-1]
        starts = here[here + length <= ends[row[:len(hashes)]]]
        anchored, row = anchored[starts], row[starts]
        step = (anchored - starts) // width
        new = np.flatnonzero(np.append(True, (np.diff(anchored) != 0) | (np.diff(step) != 0) | (np.diff(row) != 0)))
        first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
        middle = anchored[new] - step[new] * width
        texts = [data[i:j + length] for i, j in zip(first.tolist(), last.tolist())]
        cores = [xxh3_64_intdigest(data[i:i - width + 1 + length]) - (1 << 63) for i in middle.tolist()]
        origin = batch.iloc[row[new]]
        yield pd.DataFrame({
            "anchor": origin["anchor"].to_numpy(), "digest": origin["digest"].to_numpy(), "copied": origin["copied"].to_numpy(),
            "data": texts, "begin": origin["begin"].to_numpy() + first - (ends - sizes)[row[new]],
            "core": cores, "piece": [xxh3_64_intdigest(t) - (1 << 63) for t in texts]})


def _search_crowded(fragments: DataFrame, length: int, search: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The repeated ranges of ``fragments`` (anchor, digest, copied, data) whose
    anchors have too much distinct text for one task.

    Equal windows lie in pieces with equal cores, so only those have to meet.
    Equal pieces are merged, and a core that occurs once is done. Where a core
    still has too much text, its pieces are cut again; a piece of one window is
    all core, so in the end nothing distinct is left to crowd.
    """
    rest, found = fragments.withColumn("begin", F.lit(0).cast("long")), []
    for width in PIECE_WINDOWS:
        pieces = materialize(rest.mapInPandas(
            lambda batches, width=width: _pieces(batches, length, width),
            "anchor long, digest long, copied boolean, data binary, begin long, core long, piece long"), "pieces")
        merged = materialize(pieces.groupBy("core", "piece").agg(
            (F.max("copied") | (F.count("*") > 1)).alias("copied"), F.first("data").alias("data")), "distinct-pieces")
        cores = materialize(merged.groupBy("core").agg(
            F.count("*").alias("rows"), F.max("copied").alias("copied"), F.sum(F.length("data")).alias("size"))
            .where("rows > 1 or copied").select("core", ((F.col("size") > CROWDED_BYTES) & F.lit(width > 1)).alias("heavy")), "cores")
        ranges = search(merged.join(cores.where("not heavy"), "core", "left_semi").select(
            F.col("core").alias("anchor"), F.col("piece").alias("digest"), "copied", "data"))
        ranges = materialize(ranges.select(F.col("anchor").alias("core"), F.col("digest").alias("piece"), "ranges"), "repeated-pieces")
        found.append(pieces.join(ranges, ["core", "piece"]).select("anchor", "digest", _moved("ranges", "begin").alias("ranges")))
        heavy = cores.where("heavy")
        if heavy.isEmpty():
            break
        rest = pieces.join(heavy, "core", "left_semi").select("anchor", "digest", "copied", "data", "begin")
    return reduce(DataFrame.unionByName, found).groupBy("anchor", "digest").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def _moved(ranges: str, by: str) -> Column:
    return F.transform(ranges, lambda r: F.struct((r["begin"] + F.col(by)).alias("begin"), (r["end"] + F.col(by)).alias("end")))


def repeated_ranges(docs: DataFrame, length: int = 200) -> DataFrame:
    """The byte ranges of each of ``docs`` (doc_id, text_hash, text) that are
    covered by strings of ``length`` bytes that also start elsewhere: one row per
    document that has any, with ``ranges`` (begin, end), which may overlap.

    Documents are cut into overlapping fragments so that two equal strings always
    lie in fragments with the same anchor. Only fragments whose anchor occurs
    again are looked at further. Equal ones, which share anchor and digest (127
    bits), become one row with its number of copies. Its text goes to a shard
    chosen by the anchor, where a suffix array shows which strings repeat. A
    passage in many different surroundings makes many distinct fragments with one
    anchor. Beyond ``CROWDED_BYTES`` these are cut into smaller pieces, so that the
    suffix arrays of many tasks share them.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    key = f"doc_id {id_type}, text_hash long"
    fragments = materialize(docs.select("doc_id", "text_hash", "text").mapInPandas(
        lambda batches: _fragments(batches, length),
        f"{key}, anchor long, digest long, begin long, size long, again boolean"), "fragments")
    common = fragments.groupBy("anchor").agg(F.count("*").alias("rows"), F.max("again").alias("again"),
                                            (F.sum("size") > CROWDED_BYTES).alias("heavy")).where("rows > 1 or again")
    suspects = materialize(fragments.drop("again").join(common.select("anchor", "heavy"), "anchor"), "suspect-fragments")
    crowded = materialize(suspects.where("heavy").select("anchor", "digest", "size").distinct().groupBy("anchor")
                          .agg(F.sum("size").alias("size")).where(F.col("size") > CROWDED_BYTES).select("anchor"), "crowded-anchors")
    chosen = suspects.groupBy("anchor", "digest").agg(
        (F.count("*") > 1).alias("copied"), F.min(F.struct("doc_id", "text_hash", "begin", "size")).alias("one")
    ).select("anchor", "digest", "copied", "one.*")
    wanted = chosen.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("anchor", "digest", "copied", "begin", "size")).alias("wanted"))
    with_text = docs.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}).join(
        wanted, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash"))).select("text", "wanted")
    shards = max(1, (suspects.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES)

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, parts in zip(batch["text"], batch["wanted"]):
                data = text.encode("utf-8", "replace")
                rows += [(p["anchor"], p["digest"], p["copied"], data[p["begin"]:p["begin"] + p["size"]]) for p in parts]
            yield pd.DataFrame(rows, columns=["anchor", "digest", "copied", "data"])

    def search(group: pd.DataFrame) -> pd.DataFrame:
        ranges = _repeated_windows(group["data"].tolist(), group["copied"].to_numpy(), length)
        found = [(a, d, [{"begin": i, "end": j} for i, j in r]) for a, d, r in zip(group["anchor"], group["digest"], ranges) if r]
        return pd.DataFrame(found, columns=["anchor", "digest", "ranges"])

    def search_shards(some: DataFrame) -> DataFrame:
        sharded = some.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
        return sharded.repartition(shards, "shard").groupBy("shard").applyInPandas(
            search, "anchor long, digest long, ranges array<struct<begin: long, end: long>>")

    found = with_text.mapInPandas(texts, "anchor long, digest long, copied boolean, data binary")
    if crowded.isEmpty():
        repeated = search_shards(found)
    else:
        found = materialize(found, "fragment-texts")
        repeated = search_shards(found.join(crowded, "anchor", "left_anti")).unionByName(
            _search_crowded(found.join(crowded, "anchor", "left_semi"), length, search_shards))
    repeated = materialize(repeated, "repeated-fragments").dropDuplicates(["anchor", "digest"])
    return (suspects.join(repeated, ["anchor", "digest"]).select("doc_id", "text_hash", _moved("ranges", "begin").alias("ranges"))
            .groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("ranges")).alias("ranges")))


def remove_ranges(data: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``data`` without the ranges, and how many separate runs that removes."""
    kept, at, runs = [], 0, 0
    for begin, end in sorted(ranges):
        if begin > at or not runs:
            kept.append(data[at:begin])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, data[at:]]), runs


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Each of ``docs`` (doc_id, text) without the bytes that lie in a string of
    ``length`` bytes occurring more than once in the corpus, in the same or
    another document. All occurrences go, the first one too.

    Returns doc_id, n_bytes, n_removed, n_spans (separate removed runs) and kept,
    the remaining bytes. As a cut can fall inside a character, these are binary.
    Null texts are empty; equal rows are copies of each other, so both lose what
    is long enough; strings do not run across documents. Other columns are ignored.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    ranges = repeated_ranges(keyed, length).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "ranges")
    joined = keyed.join(ranges, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["ranges"]):
                data = text.encode("utf-8", "replace") if text else b""
                kept, runs = remove_ranges(data, [(r["begin"], r["end"]) for r in found] if found is not None else [])
                rows.append((doc_id, len(data), len(data) - len(kept), runs, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "ranges").mapInPandas(
        remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
