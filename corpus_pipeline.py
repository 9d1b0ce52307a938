"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with their columns; the last returns the places of their pieces in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm.decontaminate import find_contamination
from gearwatch.llm.jobs import default_tokenizer
from gearwatch.llm.language import UNDETERMINED, fit_language_model, identify_language
from gearwatch.llm.packing import pack_documents
from gearwatch.llm.simhash import keep_one_per_group
from gearwatch.llm.surrogates import replace_personal_data
from gearwatch.session import materialize
from gearwatch.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told, with ``lang`` as predicted. Null
    texts and texts without a letter go."""
    judged = identify_language(docs, fit_language_model(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return judged.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return keep_one_per_group(docs, shingle=3, distance=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no run of ten words of a benchmark item."""
    judged = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    hit = materialize(judged.where("contaminated").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(hit["_id"]) & (F.xxhash64(docs["text"]) == hit["_hash"])
    return docs.join(hit, same, "left_anti")


def replace_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with stand-ins for personal data and, if there is a column
    ``n_chars``, the new length in it."""
    replaced = replace_personal_data(docs, key="corpus")
    if "n_chars" not in docs.columns:
        return replaced
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to what the one before wrote."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
