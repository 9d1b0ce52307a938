"""The input tables of a job and the frames derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gearwatch.functions.rules import DEFAULT_BAND
from gearwatch.operators.alerts import detect_alerts
from gearwatch.operators.decode import decode_messages
from gearwatch.operators.enrich import enrich, enrich_with_flags
from gearwatch.sources.tables import read_table


# A scan of more partitions than this, about 8 GB, is never shuffled for spreading.
SPREAD_MAX_PARTITIONS = 64


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-distribute ``df`` over every core when its scan yields fewer
    partitions than the cluster has cores (one large row group, a single
    file), so parsing is not left to one task. A larger scan is returned
    unchanged, unshuffled, also on a cluster with more cores than partitions."""
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's layout.
        return df
    if partitions < min(target, SPREAD_MAX_PARTITIONS):
        return df.repartition(target, key)
    return df


class Inputs:
    """Lazily scanned tables under ``root`` plus the decoded, enriched and
    alert frames built on them. Building a frame runs no Spark job except the
    row counts that guard broadcasts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def messages(self) -> DataFrame:
        return spread(self.table("sensor_messages"), "msg_offset")

    @cached_property
    def cars(self) -> DataFrame:
        return self.table("cars")

    @cached_property
    def models(self) -> DataFrame:
        return self.table("car_models")

    @cached_property
    def colors(self) -> DataFrame:
        return self.table("car_colors")

    def decoded(self, keep: tuple[str, ...] = ("msg_offset", "ingest_time")) -> DataFrame:
        return decode_messages(self.messages, keep=keep)

    def enriched(self, keep: tuple[str, ...] = (), band: int = DEFAULT_BAND) -> DataFrame:
        readings = self.decoded(keep=tuple(dict.fromkeys(("msg_offset", "ingest_time") + keep)))
        return enrich(readings, self.cars, self.models, self.colors, band=band, keep=keep)

    def enriched_with_flags(self, keep: tuple[str, ...] = ()) -> DataFrame:
        readings = self.decoded(keep=tuple(dict.fromkeys(("msg_offset", "ingest_time") + keep)))
        return enrich_with_flags(readings, self.cars, self.models, self.colors, keep=keep)

    def alerts(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return detect_alerts(self.enriched(keep=keep))
