"""How document filters interact: what each removes, by the order they run in."""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.llm.term_matrix import row_totals, term_matrix
from gearwatch.session import materialize

FILTERS = {
    "A": "fewer than 100 words",
    "B": "distinct words make up less than 80 in a hundred",
    "C": "capital letters A-Z make up more than 10 in a hundred characters",
    "D": "holds one of the characters # $ % & * |",
    "E": "the same text has a smaller doc_id elsewhere",
}


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, lang and ``fails``: the letters of all ``FILTERS`` that a document of
    ``docs`` (doc_id, text, lang) fails. A null text counts as empty. A null doc_id
    counts as larger than any other."""
    text = F.coalesce(F.col("text"), F.lit(""))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    rows = docs.select("doc_id", "lang", F.sha2(text, 256).alias("digest"), (100 * capitals > 10 * F.length(text)).alias("C"),
                       text.rlike("[#$%&*|]").alias("D"), "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, digest string, C boolean, D boolean"
    counted = materialize(row_totals(term_matrix(rows), schema), "document-flags")
    # Ids and digests of first documents are unique, so copies never meet in this join.
    first = counted.groupBy(F.col("digest").alias("known")).agg(F.min("doc_id").alias("first"))
    same = (F.col("digest") == F.col("known")) & F.col("doc_id").eqNullSafe(F.col("first"))
    judged = counted.join(first, same, "left").select(
        "doc_id", "lang", (F.col("n_words") < 100).alias("A"), (100 * F.col("n_distinct") < 80 * F.col("n_words")).alias("B"),
        "C", "D", F.col("known").isNull().alias("E"))
    return judged.select("doc_id", "lang", F.concat(*[F.when(F.col(f), f).otherwise("") for f in FILTERS]).alias("fails"))


def removals_by_order(profiles: DataFrame, filters: str) -> DataFrame:
    """For every order of ``filters`` and each step in it, how many documents the
    step's filter removes, by part.

    ``profiles`` has part, fails, n, good and toxic: how many documents of a part
    fail exactly the filters in ``fails``, and how many of them are labelled so.
    """
    def total(where: Column, of: str = "n") -> Column:
        return F.sum(F.when(where, F.col(of)).otherwise(0)).cast("long")

    # A document is removed by whichever of its filters comes first, so over all
    # orders each of k filters removes it equally often.
    orders = F.get(F.array(*[F.lit(factorial(len(filters)) // k) for k in range(1, len(filters) + 1)]), F.length("fails") - 1)
    run = F.explode(F.array(*[F.lit("".join(p)) for p in permutations(filters)]))
    steps = profiles.withColumn("filter_order", run).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    letter = F.substring(F.col("filter_order"), F.col("step"), F.lit(1))
    fails_this = F.col("fails").contains(letter)
    gone_before = F.expr("translate(fails, substring(filter_order, 1, step - 1), '') != fails")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails_this & ~gone_before).alias("kept"),
        total(fails_this & ~gone_before).alias("removed"),
        total(fails_this & gone_before).alias("redundant"),
        total(F.col("fails") == letter).alias("unique_fails"),
        total(fails_this & ~gone_before, "good").alias("good_lost"),
        total(fails_this & ~gone_before, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails_this, F.col("n") * orders).otherwise(0)).cast("long").alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What the five ``FILTERS`` remove from ``docs`` (doc_id, text, lang), in each of
    their 120 orders and for every value of lang; a null lang is the part ''.

    Returns one row per part, filter_order and step: kept (documents left after the
    step), removed (by it), redundant (failing its filter, but removed before),
    unique_fails (failing no other filter), good_lost and toxic_lost (removed, with
    quality or toxic 1 in ``labels``) and shapley (its filter's removals summed over
    all orders). Several labels of one document count as one that has each 1 they
    have. Equal rows count as several documents. No documents give no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = failed_filters(docs).join(marks, "doc_id", "left")
    profiles = marked.groupBy(F.coalesce("lang", F.lit("")).alias("part"), "fails").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    return removals_by_order(materialize(profiles, "filter-profiles"), "".join(FILTERS))
