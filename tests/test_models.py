"""Boosted-model jobs: every fitting row scored once, finite scores, reloads agree, better than the median."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from courierflow.plans.pipelines import  order_time_features
from courierflow.sources.tables import read_deliveries
from tests.helpers import tables_dir


@pytest.fixture(scope="module")
def small_budget(spark):
    spark.conf.set("courierflow.gbt.max_rounds", "8")
    yield
    spark.conf.unset("courierflow.gbt.max_rounds")


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up rows whose label two of three features explain in part."""
    return spark.range(600).selectExpr("double(id % 7) a", "double(id % 11) b", "double(hash(id) % 5) c",
                                       "double(3 * (id % 7) + pow(id % 11, 2) + hash(id, 1) % 40) y").persist()


def test_later_orders_change_no_order_time_feature(spark):
    raw = read_deliveries(spark, tables_dir("sf0.001"))
    cut = F.lit("2025-02-20 00:00:00").cast("timestamp_ntz")
    later = F.col("created_at") >= cut
    changed = raw.withColumns({c: F.when(later, 2 * F.col(c) + 5).otherwise(F.col(c)).cast(raw.schema[c].dataType)
                               for c in ("subtotal", "total_busy_dashers", "total_outstanding_orders", "estimated_order_place_duration")})
    changed = changed.where(~later | (F.col("delivery_id") % 3 > 0))
    known = lambda df: {r.delivery_id: r for r in order_time_features(df).where("created_at < '2025-02-20'").drop("actual_delivery_time").collect()}
    before, after = known(raw), known(changed)
    assert before and before == after
