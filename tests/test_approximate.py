"""Approximate jobs checked against exact answers computed in pandas from the
exact Spark inputs: each quantile must be an actual value whose rank is
within 1% of the target rank, and distinct counts within their error bound."""

import numpy as np
import pytest

from gearwatch.operators.quality import arrival_lag_seconds
from gearwatch.plans import fleet, quality
from gearwatch.plans.inputs import Inputs
from gearwatch.functions.eventtime import event_timestamp
from pyspark.sql import functions as F


def _rank_ok(values: np.ndarray, got, q: float) -> bool:
    values = np.sort(values)
    n = len(values)
    lo = np.searchsorted(values, got, side="left") + 1
    hi = np.searchsorted(values, got, side="right")
    if hi < lo:
        return False
    target = q * n
    # Some rank held by the value lies within 1% of n of the target rank; a
    # group under 100 values allows one rank, as no integer rank may lie
    # closer than that to q * n.
    slack = max(0.01 * n, 1.0)
    return not (hi < target - slack or lo > target + slack)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_rpm_quantiles_rank_error(spark, data_dir, root_name):
    root = f"{data_dir}/{root_name}"
    got = fleet.approx_rpm_quantiles_by_gear(spark, root).toPandas()
    d = Inputs(spark, root).decoded(keep=()).select("gear", "rpm").dropna().toPandas()
    assert sorted(got.gear) == sorted(d.gear.unique())
    for r in got.itertuples():
        vals = d.loc[d.gear == r.gear, "rpm"].to_numpy()
        assert r.readings == len(vals)
        assert r.p50_rpm <= r.p90_rpm <= r.p99_rpm
        for q, v in ((0.5, r.p50_rpm), (0.9, r.p90_rpm), (0.99, r.p99_rpm)):
            assert _rank_ok(vals, v, q), (r.gear, q, v)


def test_ingest_lag_quantiles_rank_error(spark, sf_mid):
    got = quality.approx_ingest_lag_quantiles(spark, sf_mid).toPandas()
    d = Inputs(spark, sf_mid).decoded()
    d = d.withColumn("event_ts", event_timestamp(F.col("event_time"))).filter("event_ts IS NOT NULL")
    d = d.select(
        F.window("ingest_time", "1 hour").start.alias("window_start"),
        arrival_lag_seconds(F.col("ingest_time"), F.col("event_ts")).alias("lag"),
    ).toPandas()
    assert len(got) == d.window_start.nunique()
    for r in got.itertuples():
        vals = d.loc[d.window_start == r.window_start, "lag"].to_numpy()
        assert r.messages == len(vals)
        assert r.p50_lag_s <= r.p90_lag_s <= r.p99_lag_s
        for q, v in ((0.5, r.p50_lag_s), (0.9, r.p90_lag_s), (0.99, r.p99_lag_s)):
            assert _rank_ok(vals, v, q), (r.window_start, q, v)


@pytest.mark.parametrize("root_name", ["sf0.01", "sf0.1"])
def test_approx_distinct_alerting_cars_within_bound(spark, data_dir, root_name):
    root = f"{data_dir}/{root_name}"
    exact = fleet.exact_distinct_alerting_cars_per_hour(spark, root).toPandas()
    approx = fleet.approx_distinct_alerting_cars_per_hour(spark, root).toPandas()
    m = exact.merge(approx, on=["window_start", "window_end", "alerts"], suffixes=("_x", "_a"))
    assert len(m) == len(exact) == len(approx)
    for r in m.itertuples():
        bound = 2 if r.alerting_cars_x < 40 else 0.05 * r.alerting_cars_x
        assert abs(r.alerting_cars_a - r.alerting_cars_x) <= bound
        assert 0 <= r.alerting_cars_a <= r.alerts


def test_heavy_hitters_cover_every_hot_car(spark, sf_mid):
    got = fleet.approx_heavy_hitter_cars(spark, sf_mid).toPandas()
    d = Inputs(spark, sf_mid).decoded(keep=()).select("car_id").toPandas()
    share = d.car_id.value_counts(dropna=True) / len(d)
    must = set(share[share >= 0.02].index)
    never = set(share[share < 0.01].index)
    assert must <= set(got.car_id)
    assert not (never & set(got.car_id))
    for r in got.itertuples():
        assert abs(r.approx_share - share[r.car_id]) <= 0.005
