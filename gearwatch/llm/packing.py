"""Packing documents into training sequences of a fixed token capacity."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwatch.llm.tokens import encoder, read_vocabulary
from gearwatch.session import materialize

# Pieces that share one numbering window; more pieces get more windows.
ROWS_PER_WINDOW = 200_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Each document's token ids, closed by ``end_id`` and cut into pieces of
    ``capacity`` tokens, the first of which may be shorter.

    Returns doc_id, piece, start, length and ids_crc32 (over little-endian
    32-bit ids). The name of a special token in a text gives that token. A null or
    empty text is the closing id alone.
    """
    vocabulary = read_vocabulary(tokenizer)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = bpe.encode(text, allowed_special="all") if text else []
                ids.append(end_id)
                data = memoryview(np.asarray(ids, dtype="<u4").tobytes())
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(data[4 * a:4 * b]))
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How to fill bins with ``counts[length]`` pieces of each length: a list of
    (number of bins, lengths in each of them).

    At most two pieces longer than a third of the capacity fit into a bin
    together with a third one, so these are matched greedily: each takes the
    longest partner that fits. Shorter pieces then go, longest first, into the
    fullest bin that still has room. All equal pieces and bins are handled
    together, so the work depends on the capacity and not on the corpus.
    """
    left = {size: n for size, n in counts.items() if n}
    large = sorted(size for size in left if 3 * size > capacity)
    open_bins: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    while large:
        size = large[-1]
        at = bisect_left(large, capacity - size + 1) - 1
        if at < 0:
            bins, lengths = left[size], (size,)
        elif large[at] == size:
            bins, lengths = (left[size] // 2, (size, size)) if left[size] > 1 else (1, (size,))
            if left[size] == 1 and at > 0:
                lengths = (size, large[at - 1])
        else:
            bins, lengths = min(left[size], left[large[at]]), (size, large[at])
        for used in lengths:
            left[used] -= bins
        large = [x for x in large if left[x]]
        open_bins.setdefault(capacity - sum(lengths), []).append((bins, lengths))

    gaps = sorted(open_bins)
    for size in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        n = left[size]
        while n:
            at = bisect_left(gaps, size)
            if at == len(gaps):
                open_bins[capacity] = [(-(-n // (capacity // size)), ())]
                gaps.append(capacity)
            gap = gaps[at]
            bins, lengths = open_bins[gap].pop()
            each = min(gap // size, n)
            filled = min(bins, n // each)
            n -= filled * each
            if bins > filled:
                open_bins[gap].append((bins - filled, lengths))
            if not open_bins[gap]:
                del open_bins[gap], gaps[at]
            rest = gap - each * size
            if rest not in open_bins:
                open_bins[rest] = []
                insort(gaps, rest)
            open_bins[rest].append((filled, lengths + (size,) * each))
    return [group for gap in sorted(open_bins) for group in open_bins[gap]]


def _places(bins: list[tuple[int, tuple[int, ...]]]) -> pd.DataFrame:
    """For runs of equal pieces, numbered from 0 within their length: where the
    run begins, how many of them share a bin, the first bin and the offset."""
    rows, used, first_bin = [], {}, 0
    for n, lengths in bins:
        offset = 0
        for size in dict.fromkeys(lengths):
            each = lengths.count(size)
            rows.append((size, used.get(size, 0), each, first_bin, offset))
            used[size] = used.get(size, 0) + n * each
            offset += size * each
        first_bin += n
    return pd.DataFrame(rows, columns=["length", "begin", "each", "bin", "offset"]).sort_values(["length", "begin"])


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any other columns) with the
    sequence_id and offset of each piece's place.

    Only the number of pieces of each length goes to the driver. Pieces of one
    length are interchangeable, so each is numbered within its length, in many
    windows if the length is common, and looks up its place in the plan.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_bins(counts, capacity))
    step = max(counts.values(), default=0) + 1
    begins = (places["length"] * step + places["begin"]).to_numpy(np.int64)
    begin, each, first_bin, offset = (places[c].to_numpy(np.int64) for c in ("begin", "each", "bin", "offset"))
    columns = pieces.columns

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number = (batch["_before"] + batch["_row"] - 1).to_numpy(np.int64)
            length = batch["length"].to_numpy(np.int64)
            at = np.searchsorted(begins, length * step + number, side="right") - 1
            number = number - begin[at]
            yield batch[columns].assign(sequence_id=first_bin[at] + number // each[at],
                                        offset=offset[at] + number % each[at] * length)

    windows = max(1, sum(counts.values()) // ROWS_PER_WINDOW)
    dealt = pieces.withColumn("_window", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(windows)))
    before = (dealt.groupBy("length", "_window").count()
              .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_window")) - F.col("count"))
              .drop("count"))
    numbered = dealt.withColumn(
        "_row", F.row_number().over(Window.partitionBy("length", "_window").orderBy("doc_id", "piece"))
    ).join(before, ["length", "_window"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return numbered.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into as few sequences of ``capacity``
    tokens as large-item matching finds, one row per piece of a document.

    Pieces lie in a sequence without gaps from offset 0. No document is dropped:
    an empty or null text takes one token, equal rows take a place each, and an
    empty table gives no rows. Columns other than doc_id and text are ignored.
    """
    return pack_pieces(materialize(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces"), capacity)
