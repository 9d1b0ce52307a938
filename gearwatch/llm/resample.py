"""Drawing the documents that look most like a target collection of texts.

Each document is weighed by how much more common its runs of words are in the
target than in the corpus. A random part added to the weight turns "take the
highest" into drawing without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from operator import methodcaller
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.llm.numbering import number_rows
from gearwatch.session import materialize

# Maps A-Z to a-z and every other ASCII character but letters and digits to a space.
TO_WORDS = bytes(b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
SPACES = regex.compile(rb" {2,}")
BUCKET_TYPE = np.dtype("<u4")


def ngram_scanner(max_words: int) -> regex.Pattern:
    """A pattern whose overlapping matches, one at each word of a spaced text,
    capture the runs of ``max_words`` words down to one that begin there."""
    runs = [rb"(?=([^ ]++(?: [^ ]++){%d})?+)" % more for more in range(max_words - 1, 0, -1)]
    return regex.compile(rb"(?<= )" + b"".join(runs) + rb"([^ ]++)(?= )")


def ngram_buckets(text: bytes | None, scanner: regex.Pattern, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 text, and the bucket of each run of words."""
    spaced = SPACES.sub(b" ", b" " + (text or b"").translate(TO_WORDS) + b" ")
    matches = scanner.finditer(spaced, overlapped=True)
    runs = filter(None, chain.from_iterable(map(methodcaller("groups"), matches)))
    hashes = np.fromiter(map(crc32, runs), dtype=BUCKET_TYPE)
    return spaced.count(b" ") - 1, hashes % BUCKET_TYPE.type(buckets)


def hashed_ngrams(docs: DataFrame, max_words: int = 3, buckets: int = 10_000) -> DataFrame:
    """doc_id, n_words and the ``buckets`` of all runs of 1 to ``max_words`` words
    of each whole text, as little-endian numbers. A null text has none."""
    small = np.dtype("<u2") if buckets <= 2**16 else BUCKET_TYPE

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = ngram_scanner(max_words)
        for batch in batches:
            found = [ngram_buckets(text, scanner, buckets) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": [n for n, _ in found],
                                "buckets": [b.astype(small).tobytes() for _, b in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        scan, f"doc_id {kind}, n_words long, buckets binary")


def bucket_counts(ngrams: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs. Tasks and driver hold one number per bucket."""
    small = np.dtype("<u2") if buckets <= 2**16 else BUCKET_TYPE

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for some in batch["buckets"]:
                total += np.bincount(np.frombuffer(some, dtype=small), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, dtype=np.int64)
    for row in ngrams.select("buckets").mapInPandas(add_up, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm, rounded down, of how much more common each bucket
    is in the target, with one occurrence added to every bucket."""
    all_corpus, all_target, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def random_part(doc_id: Column, seed: int) -> Column:
    """A draw from the Gumbel distribution that depends on seed and id alone,
    times 1000 and rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, max_words: int = 3,
             buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Weigh every document by its likeness to the ``target`` texts, and draw
    ``percent`` in a hundred of those with at least ``min_words`` words.

    Returns doc_id, n_features (runs of words), weight, score and rank: 1 for the
    document drawn first, null for those not drawn. Of equal scores the smaller id
    is drawn first. All rows are kept, equal ones too, each with a rank of its own.
    A null or empty text has no features and the weight 0; a null id counts as an
    empty one. An empty target makes all texts that are unlike the corpus heavy.
    """
    ngrams = materialize(hashed_ngrams(docs, max_words, buckets), "ngrams")
    gains = bucket_gains(bucket_counts(ngrams, buckets), bucket_counts(hashed_ngrams(target.select(F.lit(0).alias("doc_id"), "text"), max_words, buckets), buckets))
    small = np.dtype("<u2") if buckets <= 2**16 else BUCKET_TYPE

    @F.pandas_udf("n_features long, weight long")
    def weigh(some: pd.Series) -> pd.DataFrame:
        found = [np.frombuffer(b, dtype=small) for b in some]
        return pd.DataFrame({"n_features": [len(f) for f in found], "weight": [int(gains[f].sum()) for f in found]})

    weighed = ngrams.select("doc_id", "n_words", weigh("buckets").alias("_w")).select(
        "doc_id", F.col("_w.n_features"), F.col("_w.weight"), (F.col("n_words") >= min_words).alias("eligible"))
    scored = materialize(weighed.withColumn("score", F.col("weight") + random_part(F.col("doc_id"), seed)), "scores")
    drawn = scored.where("eligible").count() * percent // 100
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    ranked = number_rows(scored.repartitionByRange(*order).sortWithinPartitions(*order), "rank", "ranks")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") < drawn, F.col("rank") + 1).alias("rank"))
