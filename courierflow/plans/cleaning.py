"""Cleaning jobs: dropping unusable rows, imputation, the duration target and outlier rules."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.functions.columns import clip_lower, local_time
from courierflow.operators.clean import (
    chronological_split,
    drop_missing,
    duration_target,
    iqr_filter,
    kfold_assign,
    sample_rows,
)
from courierflow.operators.impute import (
    constant_impute,
    flag_and_clip_telemetry,
    group_modes_impute,
    hierarchical_median_impute,
    telemetry_impute,
)
from courierflow.plans.common import deliveries
from courierflow.operators.lineage import cut_lineage
from courierflow.session import new_run_dir
from courierflow.sources.reports import write_report
from courierflow.sources.sinks import write_parquet
from courierflow.sources.tables import COUNTERS, DELIVERY_COLUMNS, ESTIMATES

log = logging.getLogger(__name__)


@dataclass
class CleanReport:
    """Row counts at each filter of the cleaning steps and the target's outlier bounds."""

    rows_in: int = 0
    dropped_missing_times: int = 0
    dropped_negative_target: int = 0
    dropped_target_outliers: int = 0
    rows_out: int = 0
    target_lower: float | None = None
    target_upper: float | None = None
    extra: dict = field(default_factory=dict)


def fill_categories(df: DataFrame) -> DataFrame:
    """Market and cuisine from the store's commonest value, else 'unknown'; protocol 'unknown'."""
    filled = group_modes_impute(df, ["market_id", "store_primary_category"], "store_id", "unknown")
    return constant_impute(filled, "order_protocol", "unknown")


def clean_frame(raw: DataFrame, multiplier: float = 3.0, report: CleanReport | None = None,
                target: str = "target_seconds", flag: str = "telemetry_missing") -> DataFrame:
    """The cleaning steps in order, each statistic over the rows surviving the earlier steps.

    Drop rows without both times; impute categories, estimates (store, market, global medians)
    and clipped telemetry; add the duration target, drop negatives, then drop target outliers
    by the interquartile rule with ``multiplier``. Repeated rows count once. ``report`` gets all but the
    counts that need the result itself, which isn't written here.
    """
    base = raw.dropDuplicates(["delivery_id"])
    timed = drop_missing(base)
    cats = cut_lineage(fill_categories(timed))
    # Estimates and clipped counters share the store -> market -> global fallback, so one pass fills all five.
    flagged = flag_and_clip_telemetry(cats, COUNTERS, flag)
    tele = cut_lineage(hierarchical_median_impute(flagged, ESTIMATES + COUNTERS, ["store_id", "market_id"]))
    with_target = duration_target(tele, out=target)
    kept, bounds = iqr_filter(with_target, target, multiplier)
    if report is not None:
        report.rows_in = base.count()
        n_timed, n_target = tele.agg(F.count("*"), F.count_if(F.col("actual_delivery_time") >= F.col("created_at"))).first()
        report.dropped_missing_times = report.rows_in - n_timed
        report.dropped_negative_target = n_timed - n_target
        report.target_lower, report.target_upper = bounds.lower, bounds.upper
    return kept.select(*DELIVERY_COLUMNS, flag, target)


# ---------------------------------------------------------------- jobs over a tables folder


def dedupe_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivery_id, every column unchanged."""
    return deliveries(spark, tables_dir, DELIVERY_COLUMNS).select(*DELIVERY_COLUMNS)


def drop_missing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that have both an order time and a delivery time."""
    return drop_missing(deliveries(spark, tables_dir, ["created_at", "actual_delivery_time"]))


def clip_lower_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative prices and telemetry counts raised to zero, NULLs kept."""
    cols = ["min_item_price", "max_item_price", "subtotal"] + COUNTERS
    df = deliveries(spark, tables_dir, cols)
    types = dict(df.dtypes)
    return df.select("delivery_id", *[clip_lower(c).cast(types[c]).alias(c) for c in cols])


def duration_target_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery duration in seconds, rows with a missing or negative duration dropped."""
    return duration_target(deliveries(spark, tables_dir, ["created_at", "actual_delivery_time"]), out="target_seconds").select("delivery_id", "target_seconds")


def iqr_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose item count lies within the wide (m = 15) interquartile bounds, with the bounds."""
    df = deliveries(spark, tables_dir, ["total_items"])
    kept, b = iqr_filter(df, "total_items", 15.0)
    kept = cut_lineage(kept)
    write_report(spark, "iqr_filter", {"column": "total_items", "multiplier": 15.0, "lower": b.lower, "upper": b.upper,
                                       "p25": b.p25, "p75": b.p75, "rows_before": df.count(), "rows_after": kept.count()})
    return kept.select("delivery_id", "total_items",
                       F.lit(b.lower).cast("double").alias("lower_bound"),
                       F.lit(b.upper).cast("double").alias("upper_bound"))


def chronological_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train / valid / test by the 70% and 85% quantiles of the order time."""
    df = deliveries(spark, tables_dir, ["created_at"], F.col("created_at").isNotNull())
    return chronological_split(df).select("delivery_id", "split")


def sample_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible 5,000-delivery sample without replacement."""
    df = deliveries(spark, tables_dir, ["created_at", "actual_delivery_time", "market_id", "store_id"])
    return sample_rows(df, 5000, seed=42)


def kfold_assign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five reproducible shuffled folds by a hash of the delivery id."""
    return kfold_assign(deliveries(spark, tables_dir, []))


def hierarchical_median_impute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration estimates filled from store, then market, then global medians."""
    df = deliveries(spark, tables_dir, ["store_id", "market_id", *ESTIMATES])
    return hierarchical_median_impute(df, ESTIMATES, ["store_id", "market_id"]).select("delivery_id", *ESTIMATES)


def group_mode_impute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market and cuisine filled from the store's commonest value, else 'unknown'."""
    df = deliveries(spark, tables_dir, ["store_id", "market_id", "store_primary_category"])
    out = group_modes_impute(df, ["market_id", "store_primary_category"], "store_id", "unknown")
    return out.select("delivery_id", "market_id", "store_primary_category")


def constant_impute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order protocol with NULL replaced by 'unknown'."""
    df = deliveries(spark, tables_dir, ["order_protocol"])
    return constant_impute(df, "order_protocol", "unknown")


def telemetry_impute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-missing telemetry flag, counters clipped and filled by store, market and global medians."""
    df = deliveries(spark, tables_dir, ["store_id", "market_id", *COUNTERS])
    df = group_modes_impute(df, ["market_id"], "store_id", "unknown")
    out = telemetry_impute(df, ["store_id", "market_id"], COUNTERS, flag="telemetry_missing")
    return out.select("delivery_id", "telemetry_missing", *COUNTERS)


def clean_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned delivery table, written as Parquet and read back; filter counts are logged."""
    from courierflow.sources.tables import read_deliveries
    report = CleanReport()
    cleaned = clean_frame(read_deliveries(spark, tables_dir), report=report)
    path = new_run_dir(spark, "clean_deliveries")
    write_parquet(cleaned, path)
    written = spark.read.parquet(path)
    report.rows_out = written.count()
    report.dropped_target_outliers = report.rows_in - report.dropped_missing_times - report.dropped_negative_target - report.rows_out
    log.info("clean_deliveries %s", report)
    write_report(spark, "clean_deliveries", {k: v for k, v in vars(report).items() if k != "extra"})
    return written


def duration_by_market_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and median duration per market and local hour once cleaned."""
    from courierflow.operators.impute import group_mode_impute
    both = F.col("created_at").isNotNull() & F.col("actual_delivery_time").isNotNull()
    df = deliveries(spark, tables_dir, ["market_id", "store_id", "created_at", "actual_delivery_time"], both)
    df = group_mode_impute(df, "market_id", "store_id", "unknown")
    df = duration_target(df, out="d")
    kept, _ = iqr_filter(df, "d", 3.0)
    return (kept.withColumn("hour", F.hour(local_time("created_at")).cast("int"))
            .groupBy("market_id", "hour")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("d").alias("mean_seconds"),
                 F.median("d").alias("median_seconds")))


