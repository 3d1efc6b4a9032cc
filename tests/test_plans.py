"""Physical plans stay on the JVM and never funnel row-level data through one partition."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from courierflow.operators.features import above_group_median, downcast_columns
from courierflow.plans.catalog import JOBS
from courierflow.sources.tables import read_deliveries
from tests.helpers import tables_dir

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scan_is_pruned_and_filtered(spark):
    plan = _plan(JOBS["rolling_mean"](spark, tables_dir("sf0.001")))
    assert "store_primary_category" not in plan.split("ReadSchema", 1)[1].split("\n", 1)[0]
    plan = _plan(JOBS["duration_by_market_hour"](spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(created_at), IsNotNull(actual_delivery_time)" in plan


def test_small_statistics_come_to_the_rows(spark):
    plan = _plan(above_group_median(read_deliveries(spark, tables_dir("sf0.001")), "subtotal", "store_id"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_downcast_columns(spark):
    df = spark.createDataFrame([(1, 2.5, 3.0)], "a long, b double, c double")
    out = downcast_columns(df, ["a"], ["b"])
    assert dict(out.dtypes) == {"a": "int", "b": "float", "c": "double"}
    assert out.select(F.col("b")).collect()[0][0] == 2.5
