"""Warning of alerts before they come, learnt from past drives."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwatch.functions.eventtime import duration_micros, ntz_epoch_micros
from gearwatch.functions.rules import expected_gear
from gearwatch.operators.alerts import is_alert
from gearwatch.session import materialize

SIGNS = ("speed", "rpm", "gear", "off_gear", "speed_change", "rpm_change", "recent_alerts")


def with_signs(readings: DataFrame, horizon: str = "60 seconds", chunk: str = "10 minutes") -> DataFrame:
    """``readings`` with speed, rpm and gear known, with what may announce an alert, and
    whether one follows within ``horizon``.

    Returns event_id, car_id, event_ts, _at (its microseconds), alerting, leads and the
    ``SIGNS``: the reading's own values, how far the gear is from the expected one, and
    against the ``horizon`` before it, the change of speed and rpm and the number of
    alerts. Cars are cut into chunks of time; a reading near a border is also sent to
    the chunk beyond it, so no task holds more than a chunk of one car.
    """
    span, width = duration_micros(horizon), duration_micros(chunk)
    r = readings.where("speed IS NOT NULL AND rpm IS NOT NULL AND gear IS NOT NULL").withColumn("expected_gear", expected_gear(F.col("speed")))
    r = r.select("event_id", "car_id", "event_ts", ntz_epoch_micros(F.col("event_ts")).alias("_at"), "speed", "rpm", "gear",
                 (F.col("gear") - F.col("expected_gear")).alias("off_gear"), is_alert().alias("alerting"))
    seen_from = F.sequence(F.floor((F.col("_at") - span) / F.lit(width)), F.floor((F.col("_at") + span) / F.lit(width)))
    r = r.withColumn("_chunk", F.explode(seen_from))
    near = Window.partitionBy("car_id", "_chunk").orderBy("_at")
    before, after = near.rangeBetween(-span, -1), near.rangeBetween(1, span)
    alerts = F.count_if("alerting")
    return r.select(
        "*", (alerts.over(after) > 0).alias("leads"), alerts.over(before).alias("recent_alerts"),
        *[F.coalesce(F.col(c) - F.avg(c).over(before), F.lit(0.0)).alias(f"{c}_change") for c in ("speed", "rpm")],
    ).where(F.col("_chunk") == F.floor(F.col("_at") / F.lit(width))).select("event_id", "car_id", "event_ts", "_at", "alerting", "leads", *SIGNS)


def alert_risks(readings: DataFrame, horizon: str = "60 seconds", cutoff: dt.datetime | None = None, learn_rows: int = 2_000_000) -> DataFrame:
    """The chance that each reading from ``cutoff`` on leads to an alert of its car
    within ``horizon``: event_id, car_id, event_time and risk. Alerting readings are
    not rated.

    A random forest learns from the readings whose ``horizon`` ends before ``cutoff``,
    by default midway between the first and last reading. Of more than ``learn_rows``
    it takes a random share of about that many. If none or all of them lead to an
    alert, every risk is their share (0 without any).
    """
    rows = materialize(with_signs(readings, horizon), "signs")
    if cutoff is None:
        first, last = rows.agg(F.min("_at"), F.max("_at")).first()
        begin = -(-((first or 0) + (last or 0)) // 2)
    else:
        begin = (cutoff - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    calm = rows.where("NOT alerting")
    past = calm.where(F.col("_at") < begin - duration_micros(horizon))
    share = min(1.0, learn_rows / max(1, past.count()))
    learnt = past.where(F.pmod(F.xxhash64("event_id"), F.lit(1_000_000)) < 1_000_000 * share)
    known, led = learnt.agg(F.count(F.lit(1)), F.count_if("leads")).first()
    rated = calm.where(F.col("_at") >= begin)
    if 0 < led < known:
        signs = VectorAssembler(inputCols=list(SIGNS), outputCol="_signs")
        forest = RandomForestClassifier(featuresCol="_signs", labelCol="_leads", probabilityCol="_chance", predictionCol="_guess", rawPredictionCol="_votes",
                                        numTrees=50, maxDepth=8, minInstancesPerNode=20, seed=1)
        model = forest.fit(signs.transform(learnt.withColumn("_leads", F.col("leads").cast("double"))))
        risk = vector_to_array("_chance")[1]
        rated = model.transform(signs.transform(rated))
    else:
        risk = F.lit(led / known if known else 0.0)
    return rated.select("event_id", "car_id", F.col("event_ts").alias("event_time"), risk.alias("risk"))
