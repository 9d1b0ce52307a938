"""Named corpus jobs: each reads the tables in a folder and applies one
operator of this package to all their rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm.archives import read_archives, write_archives
from gearwatch.llm.decontaminate import find_contamination
from gearwatch.llm.filter_audit import audit_filters
from gearwatch.llm.language import fit_language_model, identify_language
from gearwatch.llm.main_text import extract_main_text
from gearwatch.llm.packing import pack_documents
from gearwatch.llm.passages import remove_repeated_passages
from gearwatch.llm.resample import resample
from gearwatch.llm.simhash import near_duplicate_groups
from gearwatch.llm.surrogates import replace_personal_data
from gearwatch.llm.training_order import read_from, write_training_order
from gearwatch.llm.url_filter import judge_urls, page_links
from gearwatch.llm.vector_links import group_vectors
from gearwatch.session import scratch_path
from gearwatch.sources.tables import read_table

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def materialize_training_order(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as shuffled token sequences; returns each
    sequence's place, documents and checksum, read back from the shards."""
    path = scratch_path(spark, "training-order")
    write_training_order(read_table(spark, root, "documents"), path, default_tokenizer())
    return read_from(spark, path).select("slot", "shard", "n_tokens", "doc_ids", F.crc32("ids").alias("ids_crc32"))


def pack_training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents"), default_tokenizer())


def identify_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, predicted from its text by a model that
    learned from three quarters of the labelled ones; ``held_out`` marks the
    rest, on which its accuracy can be measured."""
    docs = read_table(spark, root, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit_language_model(docs.where("not held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat a benchmark item."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether every web page may be used, by the rules and its aliases."""
    pages = read_table(spark, root, "pages")
    return judge_urls(pages.select("page_id", "url"), URL_RULES, page_links(pages)).drop("url")


def replace_document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with personal data replaced by consistent stand-ins."""
    return replace_personal_data(read_table(spark, root, "documents"), key="corpus")


def extract_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def group_similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's near-duplicates of the same label."""
    return group_vectors(read_table(spark, root, "embeddings"))


def remove_corpus_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a checksum of the rest."""
    cut = remove_repeated_passages(read_table(spark, root, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def draw_benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and which twentieth of the
    corpus is drawn by it."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """All web pages written as WARC archives, and what reading them back gives."""
    pages = read_table(spark, root, "pages")
    path = scratch_path(spark, "warc")
    write_archives(pages, path)

    def page_id(record: str) -> Column:
        return F.regexp_extract(record, "^urn:page:([^:]*):", 1).try_cast(pages.schema["page_id"].dataType)

    return read_archives(spark, path).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to").alias("refers_to"))


def audit_document_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove by language, in every order of them."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
