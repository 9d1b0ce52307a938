"""Writing a corpus as fixed-length token sequences in shuffled training order."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearwatch.llm.tokens import encoder, read_vocabulary
from gearwatch.session import materialize

ROUNDS = 4
# How a table of files is cut into tasks, by its size alone.
SCAN_SETTINGS = {"spark.sql.files.minPartitionNum": "1000", "spark.sql.files.maxPartitionBytes": "128MB", "spark.sql.files.openCostInBytes": "4MB"}


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The keyed place of each index in a permutation of 0..size-1.

    A Feistel network permutes the smallest range of 4**k numbers that holds
    ``size``. A result beyond ``size`` is sent through it again until it falls
    inside, which keeps the mapping one to one on the smaller range.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = _mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key % 2**64))
    out = np.asarray(index, dtype=np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for round_key in keys:
            left, right = right, left ^ (_mix(right ^ round_key) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


@contextmanager
def scans_cut_by_size(spark: SparkSession) -> Iterator[None]:
    """Within this block, a scan's partitions don't depend on the number of cores."""
    before = {key: spark.conf.get(key, None) for key in SCAN_SETTINGS}
    for key, value in SCAN_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def token_sequences(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 50256) -> DataFrame:
    """The token stream of each input partition cut into sequences.

    Every document is followed by ``end_id``; the last sequence of a partition
    is filled up with it. Ids are little-endian, 16-bit if ``end_id`` and the
    vocabulary fit and else 32-bit. Returns part and number (the sequence's
    place in its partition), n_tokens (without filling), doc_ids (documents
    with tokens in it) and ids.
    """
    vocabulary = read_vocabulary(tokenizer)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, part, number = encoder(vocabulary), TaskContext.get().partitionId(), 0
        kind = np.dtype("<u2" if max(end_id, bpe.max_token_value) < 2**16 else "<u4")
        held, held_ids, n_held = [], [], 0

        def row(ids, doc_ids, used):
            return part, number, used, doc_ids, ids.tobytes()

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = bpe.encode_ordinary(text) if text else []
                ids.append(end_id)
                ids, at = np.asarray(ids, dtype=kind), 0
                while at < len(ids):
                    take = min(length - n_held, len(ids) - at)
                    held.append(ids[at:at + take])
                    held_ids.append(doc_id)
                    at, n_held = at + take, n_held + take
                    if n_held == length:
                        rows.append(row(np.concatenate(held), held_ids, length))
                        held, held_ids, n_held, number = [], [], 0, number + 1
            yield pd.DataFrame(rows, columns=["part", "number", "n_tokens", "doc_ids", "ids"])
        if n_held:
            filled = np.concatenate([*held, np.full(length - n_held, end_id, dtype=kind)])
            yield pd.DataFrame([row(filled, held_ids, n_held)], columns=["part", "number", "n_tokens", "doc_ids", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"part int, number long, n_tokens int, doc_ids array<{kind}>, ids binary")


def training_slot(index: Column, size: int, key: int) -> Column:
    """The keyed place in the training order of sequence ``index`` of ``size``."""

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), size, key))

    return slot(index)


def write_training_order(docs: DataFrame, path: str, tokenizer: str, key: int = 17, length: int = 2048,
                         end_id: int = 50256, shard_rows: int = 16_384) -> int:
    """Write all documents as shuffled token sequences under ``path`` and
    return how many there are.

    Sequence ``slot`` is row ``slot % shard_rows`` of the folder ``shard=slot //
    shard_rows``; every row holds the same number of bytes. A trainer reads the
    shards in order, and after a stop goes on from its slot (``read_from``).
    For documents read from files, sequences and order depend on the files and
    ``key`` alone, not on the cluster.

    A null or empty text is one ``end_id``; equal rows are all kept; an empty
    table writes no shard.
    """
    with scans_cut_by_size(docs.sparkSession):
        staged = materialize(token_sequences(docs, tokenizer, length, end_id), "token-sequences")
    parts = staged.groupBy("part").count()
    before = parts.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    size = staged.count()
    shards = max(1, -(-size // shard_rows))
    slots = staged.join(F.broadcast(before), "part").select(
        training_slot(F.col("before") + F.col("number"), size, key).alias("slot"), "n_tokens", "doc_ids", "ids")
    (slots.withColumn("shard", F.expr(f"cast(slot div {shard_rows} as int)"))
     .repartitionById(shards, F.col("shard"))
     .sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").option("compression", "zstd").parquet(path))
    return size


def read_from(spark: SparkSession, path: str, doc_id_type: str = "long", slot: int = 0,
              shard_rows: int = 16_384) -> DataFrame:
    """The written sequences from ``slot`` on. Earlier shards are not opened."""
    schema = f"slot long, n_tokens int, doc_ids array<{doc_id_type}>, ids binary, shard int"
    return spark.read.schema(schema).parquet(path).where(
        (F.col("shard") >= slot // shard_rows) & (F.col("slot") >= slot))
