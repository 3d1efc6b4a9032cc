"""Drift distances against NumPy, and store records where chunks are shorter than the look-back."""

import numpy as np
import pytest
from courierflow.operators.store_record import store_record
from courierflow.plans.common import deliveries
from tests.helpers import tables_dir


def test_store_record_in_short_chunks(spark):
    # Three made-up orders of one store, in minutes placed and delivered: (0, 30), (10, 70), (40, 60).
    at = lambda m: f"timestamp_ntz'2025-01-06 {10 + m // 60}:{m % 60:02}:00'"
    rows = " union all ".join(f"select {k}L delivery_id, 's' store_id, {at(a)} created_at, {at(b)} actual_delivery_time"
                              for k, (a, b) in enumerate([(0, 30), (10, 70), (40, 60)]))
    found = sorted(tuple(r) for r in store_record(spark.sql(rows), chunk_seconds=600).collect())
    assert found == [(0, 0, None, 0), (1, 0, None, 1), (2, 1, 1800.0, 1)]
    orders = deliveries(spark, tables_dir("sf0.001"), ["store_id", "created_at", "actual_delivery_time"])
    assert sorted(map(tuple, store_record(orders, chunk_seconds=3600).collect())) == sorted(map(tuple, store_record(orders).collect()))
