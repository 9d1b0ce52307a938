"""Finding benchmark passages in a corpus. Everything runs as built-in Spark
expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.session import materialize

# Windows sent to every executor at a time, about 200 bytes each. A larger
# benchmark is searched for in several blocks.
WINDOWS_PER_BLOCK = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text: runs of digits, lower-cased ASCII letters and
    non-ASCII characters. A null text has none."""
    cut = F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS)
    return F.coalesce(F.array_remove(cut, ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Every run of ``size`` words of ``items`` (item_id, text) once, with the
    items it occurs in. A shorter item is one window; one without words has none."""
    found = items.select("item_id", words(F.col("text")).alias("words")).where("size(words) > 0")
    begins = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1))
    return (found.select("item_id", "words", F.explode(begins).alias("begin"))
            .groupBy(F.slice("words", F.col("begin"), F.lit(size)).alias("window"))
            .agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))


def _rarest_word(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """``windows`` with the word of each that is rarest in all ``texts``, and its place."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = (texts.select(F.explode("words").alias("word")).join(F.broadcast(vocabulary), "word")
              .groupBy("word").count())
    placed = windows.select("window", "items", F.posexplode("window").alias("place", "word"))
    rank = F.struct(F.coalesce("count", F.lit(0)), "word", "place")
    return (placed.join(counts, "word", "left").groupBy("window").agg(
        F.first("items").alias("items"), F.min(rank).alias("rarest"))
        .select("window", "items", F.col("rarest.word").alias("word"), F.col("rarest.place").alias("place")))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each of ``docs`` (doc_id, text) repeats ``items`` (item_id, text).

    A document word is hit if it lies in an occurrence of any window of
    ``window`` consecutive item words. Returns doc_id, n_words, n_hit, n_items
    (items with an occurring window), items_sha256 (over their sorted,
    comma-joined ids), contaminated (n_hit > 0) and text_hash (xxhash64), which tells
    rows apart that share a doc_id.

    A window can only occur where its rarest word does, so only that word is
    joined. What remains must fit into the document at that place and is then
    compared word by word. The corpus itself is never shuffled.

    Null texts and items have no words; equal rows are all returned; without
    items nothing is hit. Other columns are ignored.
    """
    key = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    texts = docs.select(*key, words(F.col("text")).alias("words"))
    windows = materialize(item_windows(items, window), "item-windows")
    blocks = max(1, -(-windows.count() // WINDOWS_PER_BLOCK))
    hits = []
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        keyed = materialize(_rarest_word(part, texts), "rarest-words")
        begin = F.col("at") - F.col("place")
        hits.append(
            texts.select("doc_id", "text_hash", "words", F.posexplode("words").alias("at", "word"))
            .join(F.broadcast(keyed), "word")
            .where((begin >= 0) & (begin + F.size("window") <= F.size("words")))
            .where(F.slice("words", begin + 1, F.size("window")) == F.col("window"))
            .select("doc_id", "text_hash", "items", F.struct(begin.alias("begin"), (begin + F.size("window")).alias("end")).alias("span")))
    covered = """aggregate(array_sort(spans), named_struct('n', 0L, 'until', 0),
        (a, s) -> named_struct('n', a.n + greatest(0, s.end - greatest(s.begin, a.until)), 'until', greatest(a.until, s.end)),
        a -> a.n)"""
    found = reduce(DataFrame.unionByName, hits).groupBy("doc_id", "text_hash").agg(
        F.collect_set("span").alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    ).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.expr(covered).alias("n_hit"), "items")
    sizes = texts.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"))
    joined = sizes.join(found, sizes["doc_id"].eqNullSafe(found["_id"]) & (sizes["text_hash"] == found["_hash"]), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return joined.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "text_hash")
