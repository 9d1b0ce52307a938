"""Session helpers: a local session for command-line runs and tests, and the
shared folder that jobs use for checkpoints and intermediate tables."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every gearwatch job relies on. Event times carry no zone and ingest
# times are UTC, so the session clock is pinned to UTC.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep streaming state (seen event ids, per-car and per-window totals) in
    # RocksDB on local disk instead of the JVM heap, so it can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Streaming session windows: merge sessions inside each task before the
    # shuffle, so a car with a large share of readings sends few rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def local_session(app_name: str = "gearwatch", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for command-line runs and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("GEARWATCH_DRIVER_MEMORY", "8g"))
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Whether driver and tasks share one machine."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``. A local session that
    names none gets a fresh local folder. On a cluster that would put files
    where other machines cannot see them, so there the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="gearwatch-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/gearwatch/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str = "rows") -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return a frame
    that reads it back, with its lineage cut.

    Used where a job reads the same intermediate rows in several branches, so
    the expensive input (JSON parsing, joins, de-duplication) runs once. Each
    branch reads only the columns it needs, and the rows survive the loss of
    the executors that computed them.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
