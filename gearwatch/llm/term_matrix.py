"""A corpus as a sparse document-term matrix in shards.

A shard holds the rows of some megabytes of text in compressed sparse row form. It
first numbers its own words, in the order of their hashes. Ranges of hashes are then
dealt over the tasks, which give each word its number in one dictionary. So a word
takes one entry per shard that has it, not one per document.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwatch.session import materialize

SHARD_BYTES = 8 << 20
RANGE_WORDS = 500_000  # entries, on average, in one range of hashes
SMALL, LARGE = np.dtype("<i4"), np.dtype("<i8")


class TermMatrix(NamedTuple):
    """``shards`` has rows (each document's other columns as JSON, in order), starts
    (where each row begins, and the end), columns (its words), times (how often each
    occurs) and numbers, from which ``word_numbers`` tells what the columns mean.
    ``vocabulary`` has words, separated by spaces, and the number of the first; the
    others follow it without gaps."""

    shards: DataFrame
    vocabulary: DataFrame


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), dtype=np.uint32, count=len(words))


class _Shard:
    """Rows gathered so far, with words numbered as they come."""

    def __init__(self):
        self.number = defaultdict(count().__next__)
        self.rows, self.sizes, self.columns, self.times, self.bytes = [], [0], [], [], 0

    def add(self, row: str, text: bytes) -> None:
        # bytes.split() cuts at the six ASCII white-space characters.
        found = Counter(text.split())
        self.rows.append(row)
        self.sizes.append(len(found))
        self.columns.append(np.fromiter(map(self.number.__getitem__, found), dtype=SMALL, count=len(found)))
        self.times.append(np.fromiter(found.values(), dtype=SMALL, count=len(found)))
        self.bytes += len(text) + 100

    def frame(self) -> pd.DataFrame:
        words = list(self.number)
        order = np.argsort(_hashes(words), kind="stable")
        place = np.empty(len(words), dtype=SMALL)
        place[order] = np.arange(len(words), dtype=SMALL)
        return pd.DataFrame({"rows": [self.rows], "starts": [np.cumsum(self.sizes, dtype=LARGE).tobytes()],
                             "columns": [place[np.concatenate(self.columns)].tobytes()], "times": [np.concatenate(self.times).tobytes()],
                             "words": [b" ".join([words[i] for i in order])], "n": [len(words)]})


def _local_shards(docs: DataFrame) -> DataFrame:
    """Shards whose columns are places in the shard's own ``words``."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = _Shard()
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                shard.add(row, text or b"")
                if shard.bytes >= SHARD_BYTES:
                    yield shard.frame()
                    shard = _Shard()
        if shard.rows:
            yield shard.frame()

    given = F.to_json(F.struct(*[c for c in docs.columns if c != "text"])).alias("row")
    return docs.select(given, F.col("text").cast("binary").alias("text")).mapInPandas(
        build, "rows array<string>, starts binary, columns binary, times binary, words binary, n long")


def _deal(local: DataFrame, ranges: int) -> DataFrame:
    """Each shard's words cut by ``ranges`` equal ranges of their hashes."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, joined in zip(batch["shard"], batch["words"]):
                words = joined.split()
                part = (_hashes(words).astype(np.int64) * ranges) >> 32
                begins = np.flatnonzero(np.diff(part, prepend=-1))
                yield pd.DataFrame({"shard": shard, "part": part[begins],
                                    "words": [b" ".join(words[a:b]) for a, b in zip(begins, [*begins[1:], len(words)])]})

    return local.select("shard", "words").mapInPandas(cut, "shard long, part long, words binary")


def _encode(dealt: DataFrame) -> DataFrame:
    """The words' numbers within their range, by shard; and of each range, in a row
    without shard, its ``words`` in the order of their numbers. A task holds one
    range's different words at a time."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = None, defaultdict(count().__next__)

        def entry(shard, numbers=None):
            words = b" ".join(number) if shard is None else None
            return pd.DataFrame({"shard": pd.array([shard], dtype="Int64"), "part": [part], "numbers": [numbers], "words": [words], "n": [len(number)]})

        for batch in batches:
            for shard, now, joined in batch.itertuples(index=False):
                if now != part:
                    if number:
                        yield entry(None)
                    part, number = now, defaultdict(count().__next__)
                yield entry(shard, np.fromiter(map(number.__getitem__, joined.split()), dtype=SMALL).tobytes())
        if number:
            yield entry(None)

    by_range = dealt.repartition("part").sortWithinPartitions("part")
    return by_range.mapInPandas(encode, "shard long, part long, numbers binary, words binary, n long")


def term_matrix(docs: DataFrame) -> TermMatrix:
    """The matrix of all ``docs`` (text and any other columns), one row each.

    Words are the longest runs without ASCII white space, and differ by case. A null
    or empty text is a row without entries.
    """
    local = materialize(_local_shards(docs).withColumn("shard", F.monotonically_increasing_id()), "local-shards")
    ranges = 1 + (local.agg(F.sum("n")).first()[0] or 0) // RANGE_WORDS
    encoded = materialize(_encode(_deal(local, ranges)), "encoded-words")
    found = encoded.where("shard is null")
    before = found.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))
    parts = encoded.where("shard is not null").join(before, "part").groupBy("shard").agg(
        F.array_sort(F.collect_list(F.struct("part", "first", "numbers"))).alias("numbers"))

    shards = local.join(parts, "shard", "left").select("rows", "starts", "columns", "times", "numbers")
    return TermMatrix(shards, found.join(before, "part").select("words", "first"))


def word_numbers(columns: bytes, numbers: list | None) -> np.ndarray:
    """The numbers in the vocabulary of the words that a shard's ``columns`` mean."""
    known = [np.frombuffer(p["numbers"], dtype=SMALL) + LARGE.type(p["first"]) for p in numbers or ()]
    return np.concatenate([*known, np.zeros(0, LARGE)])[np.frombuffer(columns, dtype=SMALL)]


def row_totals(matrix: TermMatrix, schema: str) -> DataFrame:
    """Each document's other columns, as ``schema`` names them, with n_words (its row
    sum) and n_distinct (the number of its row's entries)."""
    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, starts, times in batch.itertuples(index=False):
                starts, times = np.frombuffer(starts, dtype=LARGE), np.frombuffer(times, dtype=SMALL)
                before = np.concatenate([[0], np.cumsum(times, dtype=LARGE)])[starts]
                yield pd.DataFrame({"row": list(rows), "n_words": np.diff(before), "n_distinct": np.diff(starts)})

    counted = matrix.shards.select("rows", "starts", "times").mapInPandas(total, "row string, n_words long, n_distinct long")
    return counted.select(F.from_json("row", schema).alias("row"), "n_words", "n_distinct").select("row.*", "n_words", "n_distinct")
