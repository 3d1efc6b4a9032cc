"""Profiling jobs over the delivery tables: the data behind the exploratory charts, as tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.functions.columns import local_time, seconds_between
from courierflow.operators import profile
from courierflow.plans.common import deliveries, durations, table
from courierflow.sources.tables import NUMERIC_COLUMNS, read_deliveries


def missing_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count per column of the raw deliveries table, columns without NULLs left out."""
    return profile.missing_counts(read_deliveries(spark, tables_dir))


def column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, non-NULL and exact distinct counts per raw column, with the table's shape."""
    return profile.column_profile(read_deliveries(spark, tables_dir))


def describe_numeric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum, quartiles and maximum of each numeric delivery column."""
    return profile.describe_numeric(deliveries(spark, tables_dir, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty equal-width bins of delivery duration, empty bins included."""
    return profile.histogram(durations(spark, tables_dir, columns=[]).select("d"), "d", 50)


def kernel_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian density of ln(1 + duration) on a 200-point grid."""
    return profile.kernel_density(durations(spark, tables_dir, columns=[]).select("d"), F.log1p("d"), 200)


def box_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of duration per market."""
    df = durations(spark, tables_dir, columns=["market_id"]).where(F.col("market_id").isNotNull()).select("market_id", "d")
    return profile.box_stats(df, "market_id", "d")


def value_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per order protocol, NULL counted as a value."""
    return profile.value_counts(deliveries(spark, tables_dir, ["order_protocol"]), "order_protocol")


def distinct_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rounded sine/cosine pairs of the local hour and weekday that occur."""
    t = local_time("created_at")
    df = read_deliveries(spark, tables_dir).where(F.col("created_at").isNotNull()).select(
        F.hour(t).alias("h"), F.weekday(t).alias("w"))
    hour = df.select(F.lit("hour").alias("kind"),
                     F.round(F.sin(2 * math.pi * F.col("h") / 24), 6).alias("sin_value"),
                     F.round(F.cos(2 * math.pi * F.col("h") / 24), 6).alias("cos_value"))
    dow = df.select(F.lit("dow").alias("kind"),
                    F.round(F.sin(2 * math.pi * F.col("w") / 7), 6).alias("sin_value"),
                    F.round(F.cos(2 * math.pi * F.col("w") / 7), 6).alias("cos_value"))
    return hour.unionByName(dow).distinct()


def entity_volume_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stores and the distribution of their order counts."""
    return profile.entity_volume_summary(deliveries(spark, tables_dir, ["store_id"]), "store_id")


def correlation_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the numeric columns and the duration."""
    df = deliveries(spark, tables_dir, [*NUMERIC_COLUMNS, "created_at", "actual_delivery_time"]).select(
        *NUMERIC_COLUMNS, seconds_between("created_at", "actual_delivery_time").alias("duration_seconds"))
    return profile.correlation_matrix(df, NUMERIC_COLUMNS + ["duration_seconds"])


def approx_duration_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th duration percentiles per market, with exact counts."""
    df = durations(spark, tables_dir, columns=["market_id"]).where(F.col("market_id").isNotNull()).select("market_id", "d")
    return profile.grouped_approx_quantiles(df, ["market_id"], "d", [0.1, 0.5, 0.9], ["p10", "p50", "p90"])


def approx_distinct_stores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, and approximate distinct stores and cuisines, per market and UTC week."""
    df = read_deliveries(spark, tables_dir).where(F.col("market_id").isNotNull() & F.col("created_at").isNotNull())
    day = F.to_date("created_at")
    # Monday 00:00 of the week, by date arithmetic on the zone-less value (no session time zone involved)
    df = df.withColumn("week_start", F.date_sub(day, F.weekday(day)).cast("timestamp_ntz"))
    return df.groupBy("market_id", "week_start").agg(
        F.count_distinct("delivery_id").alias("n_orders"),
        profile.approx_distinct("store_id").alias("approx_stores"),
        profile.approx_distinct("store_primary_category").alias("approx_categories"))


def snapshot_freshness_by_market_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry delay per market and day: counts, late count, maximum and approximate p50 / p99."""
    snaps = (table(spark, tables_dir, "market_snapshots").dropDuplicates(["snapshot_id"])
             .where(F.col("market_id").isNotNull())
             .select("market_id", F.to_date("observed_at").alias("day"),
                     seconds_between("observed_at", "received_at").alias("delay")))
    q = F.percentile_approx("delay", [0.5, 0.99], 1000)
    agg = snaps.groupBy("market_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("delay") > 300).alias("n_late"),
        F.max("delay").alias("max_delay"), q.alias("_q"))
    return agg.select("market_id", "day", "n", F.col("n_late").cast("long").alias("n_late"), "max_delay",
                      F.col("_q")[0].alias("p50_delay"), F.col("_q")[1].alias("p99_delay"))
