"""Gapless numbers for the rows of a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwatch.session import materialize

ROW_BITS = 33  # monotonically_increasing_id holds the partition above this many bits


def number_rows(rows: DataFrame, name: str, purpose: str = "numbered") -> DataFrame:
    """``rows`` with a column ``name`` that counts 0, 1, 2... in their order:
    first by partition, then as they lie in it.

    The rows are written once, so that no lost task can number them anew. Only the
    number of rows of each partition is brought together.
    """
    placed = materialize(rows.withColumn(name, F.monotonically_increasing_id()), purpose)
    part = F.shiftright(name, ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_before"))
    within = F.col(name).bitwiseAND((1 << ROW_BITS) - 1)
    return placed.join(F.broadcast(before), part == F.col("_part")).withColumn(name, F.col("_before") + within).drop("_part", "_before")
