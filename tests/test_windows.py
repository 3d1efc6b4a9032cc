"""Chunked market windows and as-of lookups equal their unchunked form; small worked examples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courierflow.operators.asof import asof_join, same_time_last, time_lags
from courierflow.operators.windows import rolling_load_features
from courierflow.plans import timeseries
from courierflow.plans.common import table
from tests.helpers import tables_dir

T0 = dt.datetime(2025, 1, 6, 12, 0, 0)


def _rows(df, key="delivery_id"):
    return {r[key]: tuple(r) for r in df.collect()}


def _assert_close(a, b):
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-9, abs=1e-9), (k, a[k], b[k])
            else:
                assert x == y, (k, a[k], b[k])


@pytest.mark.parametrize("chunk", [300, 3600])
def test_rolling_chunks_equal_plain_window(spark, chunk):
    rows = timeseries.market_rows(spark, tables_dir("sf0.01"))
    plain = rolling_load_features(rows, chunk_seconds=10**9)
    chunked = rolling_load_features(rows, chunk_seconds=chunk)
    cols = sorted(plain.columns)
    _assert_close(_rows(plain.select(*cols)), _rows(chunked.select(*cols)))


@pytest.mark.parametrize("chunk", [120, 7200])
def test_time_lags_chunks_equal_plain(spark, chunk):
    rows = timeseries.market_rows(spark, tables_dir("sf0.01"))
    cols = ["total_outstanding_orders", "total_busy_dashers"]
    plain = time_lags(rows, "market_id", "created_at", "delivery_id", cols, [5, 15, 30], chunk_seconds=10**9)
    chunked = time_lags(rows, "market_id", "created_at", "delivery_id", cols, [5, 15, 30], chunk_seconds=chunk)
    names = sorted(plain.columns)
    _assert_close(_rows(plain.select(*names)), _rows(chunked.select(*names)))


def test_asof_chunks_equal_plain(spark):
    td = tables_dir("sf0.01")
    left = table(spark, td, "deliveries").dropDuplicates(["delivery_id"]).select("delivery_id", "market_id", "created_at")
    snaps = (table(spark, td, "market_snapshots").dropDuplicates(["snapshot_id"]).where(F.col("market_id").isNotNull())
             .select("snapshot_id", "market_id", "observed_at", F.col("total_busy_dashers").alias("snap_busy")))
    args = (left, snaps, "market_id", "created_at", "observed_at", "snapshot_id", ["snap_busy"], 900)
    plain = asof_join(*args, chunk_seconds=10**9)
    chunked = asof_join(*args, chunk_seconds=600)
    assert plain.count() == left.count()
    _assert_close(_rows(plain), _rows(chunked.select(*plain.columns)))


def _market(spark, values, minutes=None):
    minutes = minutes or list(range(len(values)))
    data = [(i + 1, "1", T0 + dt.timedelta(minutes=m), float(v), float(v), float(v))
            for i, (m, v) in enumerate(zip(minutes, values))]
    df = spark.createDataFrame(data, "delivery_id long, market_id string, created_at timestamp_ntz, "
                                     "total_onshift_dashers double, total_busy_dashers double, total_outstanding_orders double")
    from courierflow.operators.features import clipped_load_ratios
    return clipped_load_ratios(df)


def test_rolling_worked_example(spark):
    out = rolling_load_features(_market(spark, [2, 4, 9]), chunk_seconds=60).orderBy("delivery_id").collect()
    assert [r["load_roll_busy_mean"] for r in out] == pytest.approx([2, 3, 5])
    assert [r["load_roll_busy_std"] for r in out] == pytest.approx([0, 1.414214, 3.605551], abs=1e-6)
    assert [r["load_recent_order_count"] for r in out] == [1, 2, 3]
    assert [r["load_demand_momentum"] for r in out] == pytest.approx([0, 1, 2.333333], abs=1e-6)
    assert [r["total_busy_dashers_roll10_std"] for r in out] == [0, 0, 0]


def test_lag_worked_example(spark):
    df = _market(spark, [10, 20, 30, 40], minutes=[0, 4, 4, 20])
    same = same_time_last(df, "market_id", "created_at", "delivery_id", ["total_outstanding_orders"])
    assert [r["total_outstanding_orders_same_ts"] for r in same.orderBy("delivery_id").collect()] == [10, 30, 30, 40]
    shifted = timeseries.burst_columns(
        time_lags(df, "market_id", "created_at", "delivery_id", timeseries.COUNTERS, [15], chunk_seconds=60))
    rows = shifted.orderBy("delivery_id").collect()
    assert [r["total_outstanding_orders_tlag_15min"] for r in rows] == [None, None, None, 30]
    assert [r["demand_spike_15m"] for r in rows] == [0, 0, 0, 10]


def test_asof_tolerance_is_inclusive(spark):
    left = spark.createDataFrame([(1, "a", T0), (2, "a", T0), (3, None, T0), (4, "b", T0)],
                                 "delivery_id long, market_id string, created_at timestamp_ntz")
    right = spark.createDataFrame(
        [(10, "a", T0 - dt.timedelta(minutes=15), 1.0), (11, "a", T0 - dt.timedelta(minutes=16), 2.0),
         (12, "b", T0 - dt.timedelta(minutes=15, seconds=1), 3.0)],
        "snapshot_id long, market_id string, observed_at timestamp_ntz, v double")
    out = {r["delivery_id"]: r["snapshot_id"] for r in
           asof_join(left, right, "market_id", "created_at", "observed_at", "snapshot_id", ["v"], 900).collect()}
    assert out == {1: 10, 2: 10, 3: None, 4: None}


def test_chunks_follow_the_busiest_market(spark):
    """One market with a row a second among a hundred that have one row a minute."""
    from courierflow.operators.windows import chunk_of, chunk_seconds_for

    rows = spark.range(6000).selectExpr("'hot' m", "timestamp_seconds(id) t").union(
        spark.range(10000).selectExpr("string(id % 100) m", "timestamp_seconds(id div 100 * 60) t"))
    seconds = chunk_seconds_for(rows, "t", "m", rows_per_chunk=500)
    assert rows.groupBy("m", chunk_of("t", seconds)).count().selectExpr("max(count)").first()[0] <= 501


def test_rolling_features_find_the_last_order_of_the_same_time(spark):
    rows = _market(spark, [2, 3, 4, 7, 8, 9], [0, 0, 1, 3, 3, 3]).withColumn("market_id", F.when(F.col("delivery_id") % 5 > 0, F.col("market_id")))
    columns = ["total_outstanding_orders", "load_busy_ratio"]
    pick = lambda df: {r[0]: r[1:] for r in df.select("delivery_id", *(f"{c}_same_ts" for c in columns)).collect()}
    found = pick(rolling_load_features(rows, chunk_seconds=60, same_time=columns))
    assert found and found == pick(same_time_last(rows, "market_id", "created_at", "delivery_id", columns))
