"""Parquet tables and dimension folders.

A dimension is a small unpartitioned Parquet folder that is replaced whole.
Jobs resolve dimensions once, when they start, so a running stream keeps the
snapshot it started with; publish a new fleet to a new folder, or while the
consumers are stopped, and restart them from their checkpoints.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from gearwatch import schemas

# Schemas of the tables gearwatch reads by name from a folder of tables.
TABLE_SCHEMAS = {
    "car_models": schemas.CAR_MODELS_SCHEMA,
    "car_colors": schemas.CAR_COLORS_SCHEMA,
    "cars": schemas.CARS_SCHEMA,
    "sensor_messages": schemas.SENSOR_MESSAGES_SCHEMA,
    "drive_messages": schemas.SENSOR_MESSAGES_SCHEMA,
    "health_messages": schemas.SENSOR_MESSAGES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside the folder of tables ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` from the folder of tables ``root``.

    Known tables are read with their declared schema, so a folder with extra
    or reordered columns still yields the columns the jobs expect.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Scan a published dimension folder (any Hadoop URI)."""
    return spark.read.parquet(path)


def write_dimension(df: DataFrame, path: str, rows_per_file: int = 5_000_000) -> None:
    """Replace the dimension at ``path`` with ``df`` as unpartitioned Parquet.

    Files hold up to about ``rows_per_file`` rows: a small lookup becomes one
    file, which keeps listings and footers cheap for every consumer, while a
    large fleet is still written by many tasks in parallel.
    """
    files = max(1, math.ceil(df.count() / rows_per_file))
    df.coalesce(files).write.mode("overwrite").parquet(path)


def publish_dimension(df: DataFrame, path: str) -> DataFrame:
    """Write a dimension and return it as later jobs will read it back."""
    write_dimension(df, path)
    return read_dimension(df.sparkSession, path)


def holds(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether ``folder`` has anything whose name matches the glob ``name``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def append_new(df: DataFrame, folder: str, key: str, partition: str) -> DataFrame:
    """Add the rows of ``df`` whose ``key`` is not yet in the Parquet ``folder``,
    partitioned by ``partition``, and return the whole folder. ``df`` has each key
    once. Stored rows never change, so a run can be repeated, also after a failure;
    two runs at a time would both add the same rows."""
    stored = df.sparkSession.read.schema(df.schema)
    if holds(df.sparkSession, folder, f"{partition}=*"):
        df = df.join(stored.parquet(folder).select(key), key, "left_anti").select(*df.columns)
    df.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(folder)
    return stored.parquet(folder).select(*df.columns)
