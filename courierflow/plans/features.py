"""Row-feature jobs: local time, calendar and cyclical encodings, order and load features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courierflow.functions.columns import clip_lower, local_time, seconds_between
from courierflow.operators.binning import quantile_bins
from courierflow.operators.features import (
    above_group_median,
    clipped_load_ratios,
    fixed_bins,
    interaction_features,
    item_metrics,
    load_ratios,
    log_transform,
    store_features,
)
from courierflow.operators.ranking import top_bottom_k, top_category_filter, volume_by
from courierflow.operators.temporal import calendar_features, cyclical_encoding
from courierflow.plans.common import deliveries
from courierflow.sources.tables import COUNTERS


def with_calendar(df: DataFrame, ts: str = "created_at") -> DataFrame:
    return cyclical_encoding(calendar_features(df.withColumn("_local", local_time(ts)), "_local")).drop("_local")


def convert_timezone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and delivery times shown as US/Pacific wall-clock times."""
    return deliveries(spark, tables_dir, ["created_at", "actual_delivery_time"]).select(
        "delivery_id", local_time("created_at").alias("created_local"),
        local_time("actual_delivery_time").alias("delivered_local"))


def calendar_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local hour, weekday, month, weekend and rush flags, minute of day and half-hour bucket."""
    df = deliveries(spark, tables_dir, ["created_at"]).select("delivery_id", local_time("created_at").alias("t"))
    return calendar_features(df, "t").select(
        "delivery_id", "time_hour", "time_day_of_week", "time_month", "time_is_weekend",
        "time_is_rush_hour", "time_minute_of_day", "time_bucket_48")


def cyclical_encoding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sine and cosine of the local hour and weekday of the order."""
    df = with_calendar(deliveries(spark, tables_dir, ["created_at"]))
    return df.select("delivery_id", "time_hour_sin", "time_hour_cos", "time_dow_sin", "time_dow_cos")


def item_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average item price, price range and distinct-item share after clipping negative prices."""
    df = deliveries(spark, tables_dir, ["total_items", "num_distinct_items", "subtotal", "min_item_price", "max_item_price"])
    df = df.select("delivery_id", "total_items", "num_distinct_items",
                   *[clip_lower(c).cast("int").alias(c) for c in ["subtotal", "min_item_price", "max_item_price"]])
    out = item_metrics(df, "subtotal", "total_items", "num_distinct_items", "min_item_price", "max_item_price")
    return out.select("delivery_id", "order_avg_item_price", "order_item_price_range", "order_percent_distinct_items")


def fixed_bins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item count in five right-closed bins."""
    df = deliveries(spark, tables_dir, ["total_items"])
    return fixed_bins(df, "total_items", "order_total_items_bucket").select("delivery_id", "order_total_items_bucket")


def quantile_bins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtotal and distinct-item count in quartile bins with data-driven edges."""
    df = deliveries(spark, tables_dir, ["subtotal", "num_distinct_items"])
    out = quantile_bins(df, {"subtotal": "order_subtotal_bucket", "num_distinct_items": "order_distinct_items_bucket"}, 4)
    return out.select("delivery_id", "order_subtotal_bucket", "order_distinct_items_bucket")


def load_ratios_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy share, demand-to-supply ratio and orders per busy courier at order time."""
    df = deliveries(spark, tables_dir, COUNTERS).select("delivery_id", *[clip_lower(c).cast("double").alias(c) for c in COUNTERS])
    return load_ratios(df).select("delivery_id", "load_busy_ratio", "load_demand_supply_ratio",
                                  "load_orders_per_busy_dasher")


def log_transform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(1 + x) of the duration and of outstanding orders."""
    df = deliveries(spark, tables_dir, ["created_at", "actual_delivery_time", "total_outstanding_orders"]).select(
        "delivery_id", seconds_between("created_at", "actual_delivery_time").alias("d"), "total_outstanding_orders")
    out = log_transform(df, {"d": "log_duration", "total_outstanding_orders": "log_outstanding"})
    return out.select("delivery_id", "log_duration", "log_outstanding")


def interaction_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products of the preset feature pairs that need no fitted encoder."""
    df = deliveries(spark, tables_dir, ["created_at", "total_items", *COUNTERS])
    df = with_calendar(clipped_load_ratios(df)).withColumnRenamed("total_items", "order_total_items")
    pairs = [("order_total_items", "load_busy_ratio"), ("time_hour_sin", "load_demand_supply_ratio")]
    out = interaction_features(df, pairs)
    return out.select("delivery_id", *[f"interaction__{a}__x__{b}" for a, b in pairs])


def above_group_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for orders whose clipped subtotal is strictly above their store's median."""
    df = deliveries(spark, tables_dir, ["store_id", "subtotal"]).select("delivery_id", "store_id", clip_lower("subtotal").cast("int").alias("subtotal"))
    return above_group_median(df, "subtotal", "store_id").select("delivery_id", "order_high_value")


def store_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's store mean estimates and store order count."""
    df = deliveries(spark, tables_dir, ["store_id", "estimated_order_place_duration",
                                                  "estimated_store_to_consumer_driving_duration"])
    out = store_features(df, "store_id", "estimated_order_place_duration", "estimated_store_to_consumer_driving_duration")
    return out.select("delivery_id", "store_avg_order_place_duration", "store_avg_drive_duration", "store_order_volume")


def top_bottom_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest- and ten lowest-volume stores."""
    vols = volume_by(deliveries(spark, tables_dir, ["store_id"]), "store_id")
    return top_bottom_k(vols, "store_id", "n_orders", 10)


def top_category_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose cuisine is among the twenty most frequent."""
    df = deliveries(spark, tables_dir, ["store_primary_category"])
    return top_category_filter(df, "store_primary_category", 20)
