"""Inputs shared by the jobs: de-duplicated deliveries and the cleaned delivery table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.functions.columns import local_time
from courierflow.operators.clean import duration_target
from courierflow.sources.tables import distinct_deliveries, read_deliveries, read_table


def deliveries(spark: SparkSession, tables_dir: str, columns: list[str] | None = None, where=None) -> DataFrame:
    """Raw deliveries with repeated rows counted once.

    ``columns`` (the id is always kept) and ``where`` are applied before repeated rows are
    removed; copies are identical, so the result is the same, and the filter reaches the scan.
    """
    df = read_deliveries(spark, tables_dir)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select("delivery_id", *[c for c in columns if c != "delivery_id"])
    return distinct_deliveries(df)


def durations(spark: SparkSession, tables_dir: str, out: str = "d", columns: list[str] | None = None) -> DataFrame:
    """Distinct deliveries with both times and a non-negative duration ``out`` in seconds."""
    both = F.col("created_at").isNotNull() & F.col("actual_delivery_time").isNotNull()
    cols = None if columns is None else sorted(set(columns) | {"created_at", "actual_delivery_time"})
    return duration_target(deliveries(spark, tables_dir, cols, both), out=out)


def local_hour(ts: str = "created_at"):
    return F.hour(local_time(ts)).cast("int")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)
