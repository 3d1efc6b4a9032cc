"""Shortage episodes across chunk limits, exact group quantiles and promised delivery times."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courierflow.operators.episodes import shortage_episodes, with_order_delays
from courierflow.operators.group_quantiles import group_quantiles
from courierflow.plans.blending import promised_times


@pytest.mark.parametrize("chunk_seconds", [60, 100_000])
def test_episodes_of_two_markets(spark, chunk_seconds):
    # Made-up snapshots: minute and shortfall. Market b is short until its last snapshot.
    at = lambda minute: F.timestamp_add("MINUTE", minute, F.lit("2025-01-06 10:00:00").cast("timestamp_ntz"))
    counts = {"a": [(0, 0), (1, 2), (2, 5), (2, 1), (7, -1), (8, 3), (8, 0), (8, 4), (9, 0)], "b": [(0, 1), (5, 1)]}
    rows = [(k, market, minute, float(short)) for market in "ab" for k, (minute, short) in enumerate(counts[market], 20 * (market == "b"))]
    snapshots = spark.createDataFrame(rows, "snapshot_id long, market_id string, minute int, shortfall double").withColumn("observed_at", at(F.col("minute")))
    orders = spark.createDataFrame([("a", 0, 10.0), ("a", 1, 40.0), ("a", 6, 60.0), ("a", 7, 20.0), ("a", 8, 90.0), ("b", 5, 7.0), ("c", 1, 1.0)],
                                   "market_id string, minute int, took double").withColumn("created_at", at(F.col("minute")))
    found = with_order_delays(shortage_episodes(snapshots, chunk_seconds), orders, "took", chunk_seconds)
    minute = lambda name: F.minute(name).alias(name)
    got = found.select("first_snapshot_id", minute("started_at"), minute("ended_at"), "n_snapshots", "largest_shortfall", "n_orders", "extra_seconds")
    assert sorted(map(tuple, got.collect())) == [(1, 1, 7, 3, 5.0, 2, 35.0), (5, 8, 8, 1, 3.0, 0, None), (7, 8, 9, 1, 4.0, 1, 75.0), (20, 0, 5, 2, 1.0, 0, None)]


def test_group_quantiles(spark):
    rng = np.random.default_rng(4)
    values = {"even": np.repeat(3.0, 9), "one": np.array([2.0]), "skewed": np.exp(rng.normal(size=2000) * 4), "close": 1 + np.arange(5) * 2.0**-52}
    rows = [(name, float(x)) for name, xs in values.items() for x in xs] + [("even", None), (None, 1.0), ("none", None)]
    df = spark.createDataFrame(rows, "name string, x double").repartition(4)
    found = {r.name: r for r in group_quantiles(df, ["name"], "x", [0, 0.25, 0.9, 1], buckets=8).select(F.col("name"), "n", "quantiles").collect()}
    assert {name: r.n for name, r in found.items()} == {name: len(xs) for name, xs in values.items()}
    for name, xs in values.items():
        assert found[name].quantiles == pytest.approx(np.quantile(xs, [0, 0.25, 0.9, 1]), rel=1e-12)
    assert group_quantiles(df.limit(0), ["name"], "x", [0.5]).count() == 0


def test_promised_times(spark):
    rng = np.random.default_rng(6)
    rows = [(k, "valid" if k < 300 else "test", int(k % 3) if k < 300 else int(k % 4), float(rng.exponential(900)), 800.0) for k in range(400)]
    found = {r.delivery_id: r for r in promised_times(spark.createDataFrame(rows, "delivery_id long, split string, hour int, y double, pred_stack double")).collect()}
    over = {hour: [y - p for _, split, h, y, p in rows if split == "valid" and hour in (h, 3)] for hour in range(4)}
    assert sorted(found) == list(range(300, 400))
    for k, _, hour, y, predicted in rows[300:]:
        assert found[k].promised_seconds == pytest.approx(predicted + np.quantile(over[hour], 0.9))
        assert (found[k].actual_seconds, found[k].kept) == (y, int(y <= found[k].promised_seconds))
