"""The delivery preset: raw deliveries -> processed table -> feature matrices.

``preprocess`` runs the ordered cleaning and feature steps; each statistic sees only the rows
that survive the earlier steps. ``feature_matrices`` also splits the cleaned rows by time, fits
the target encoders on the training period (out of fold for training rows) and adds the
interaction columns. Rows are encoded before they get their market features, so that the joins move
few columns and wide rows are written once. Lineage is cut at the statistic barriers so plans stay small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.functions.columns import clip_lower, fold_of, local_time
from courierflow.operators.binning import quantile_bins
from courierflow.operators.clean import iqr_bounds, drop_missing, duration_target, iqr_filter, split_by_cuts, time_cuts
from courierflow.operators.encoding import ENCODED_FEATURES, target_encode_fit, target_encode_oof
from courierflow.operators.features import (
    ESTIMATE_RENAMES,
    ORDER_RENAMES,
    above_group_median,
    fixed_bins,
    interaction_features,
    item_metrics,
    load_ratios,
    store_features,
)
from courierflow.operators.impute import (
    constant_impute,
    flag_and_clip_telemetry,
    group_modes_impute,
    hierarchical_median_impute,
)
from courierflow.operators.lineage import cut_lineage, passing_cuts
from courierflow.operators.preparation import Preparation
from courierflow.operators.store_history import store_history
from courierflow.operators.temporal import calendar_features, cyclical_encoding
from courierflow.operators.windows import rolling_load_features
from courierflow.plans.timeseries import SIGNALS, burst_columns, lag_columns, velocity_columns
from courierflow.session import work_dir
from courierflow.sources.sinks import write_parquet
from courierflow.sources.tables import COUNTERS, distinct_deliveries, path_exists, read_deliveries

TARGET = "target_delivery_seconds"
IDENTIFIERS = ["market_id", "store_id", "store_primary_category", "order_protocol"]
TIMESTAMPS = ["created_at", "actual_delivery_time"]


def preprocess(raw: DataFrame, shift_lags: bool = False, drop_outliers: bool = True, steps: dict[str, DataFrame] | None = None,
               label: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Raw deliveries (repeated rows once) to the processed table of cleaned rows and derived features.

    ``shift_lags`` chooses true time lags for the lag, burst and velocity features; by default
    the lags are the telemetry of the same market and time (the lag acts only as a tolerance).
    ``drop_outliers`` removes extreme durations and item counts; models keep them, to score every delivery.
    ``steps`` takes up the tables that ``Preparation.fit`` needs. ``label`` may add columns to the cleaned rows, which it gets as a
    written table before the market features make them wide. The result isn't written yet: cut its lineage to read it twice.
    """
    steps = {} if steps is None else steps
    df = distinct_deliveries(raw).withColumnsRenamed(ESTIMATE_RENAMES)
    df = steps["before_modes"] = cut_lineage(drop_missing(df))
    df = group_modes_impute(df, ["market_id", "store_primary_category"], "store_id", "unknown")
    df = constant_impute(df, "order_protocol", "unknown")
    # Estimates and clipped counters share the store -> market -> global fallback: one pass fills all five.
    df = steps["before_medians"] = flag_and_clip_telemetry(df, COUNTERS, "load_telemetry_missing")
    df = cut_lineage(hierarchical_median_impute(df, list(ESTIMATE_RENAMES.values()) + COUNTERS, ["store_id", "market_id"]))
    df = duration_target(df, out=TARGET)
    if drop_outliers:
        df, _ = iqr_filter(df, TARGET, 3.0)
    # order features: clip prices, rename, store-median flag and quartile bins (before the item filter)
    df = df.withColumns({c: clip_lower(c).cast("int") for c in ["subtotal", "min_item_price", "max_item_price"]})
    df = df.withColumnsRenamed(ORDER_RENAMES)
    df = above_group_median(df, "order_subtotal", "store_id")
    df = quantile_bins(df, {"order_subtotal": "order_subtotal_bucket",
                            "order_num_distinct_items": "order_distinct_items_bucket"}, 4)
    steps["orders"] = df
    if drop_outliers:
        df, _ = iqr_filter(df, "order_total_items", 15.0)
    df = store_features(df)
    df = load_ratios(df)
    stores = steps["stores"] = df if label is None else cut_lineage(df)
    df = rolling_load_features(stores if label is None else label(stores), same_time=() if shift_lags else SIGNALS)
    df = lag_columns(df, shift=shift_lags)
    df = burst_columns(df, lag_prefix="_lag")
    df = velocity_columns(df, lag_prefix="_lag")
    df = quantile_bins(df, {"time_estimated_store_to_consumer_driving_duration": "bucket_distance",
                            "total_onshift_dashers": "bucket_dashers"}, 4, fit_on=stores)
    # What a row's own items and time tell comes last, so that no step has to carry it.
    df = fixed_bins(item_metrics(df), "order_total_items", "order_total_items_bucket")
    return cyclical_encoding(calendar_features(df.withColumn("_local", local_time("created_at")), "_local")).drop("_local")


def order_time_features(raw: DataFrame, steps: dict[str, DataFrame] | None = None) -> DataFrame:
    """What is known of every delivery when it is ordered: its own row, earlier orders of its market and earlier days of its store.

    Nothing is learned from the whole table, so later orders change no feature of an earlier one, and no feature
    comes from a delivery time. Missing values stay missing. Only deliveries with a duration are returned, but all
    of them count as earlier orders. ``steps`` takes up the written table of all orders, before they get the features of others.
    """
    steps = {} if steps is None else steps
    df = distinct_deliveries(raw).where(F.col("created_at").isNotNull()).withColumn("_local", local_time("created_at"))
    df = cyclical_encoding(calendar_features(df, "_local")).drop("_local")
    df = flag_and_clip_telemetry(df.withColumnsRenamed(ESTIMATE_RENAMES), COUNTERS, "load_telemetry_missing")
    df = df.withColumns({c: clip_lower(c).cast("int") for c in ["subtotal", "min_item_price", "max_item_price"]})
    df = fixed_bins(item_metrics(df.withColumnsRenamed(ORDER_RENAMES)), "order_total_items", "order_total_items_bucket")
    df = df.withColumns({"market_code": F.col("market_id").try_cast("int"), "protocol_code": F.col("order_protocol").try_cast("int")})
    df = steps["orders"] = cut_lineage(load_ratios(df))
    df = store_history(df, "order_subtotal", {
        "time_estimated_order_place_duration": "store_avg_order_place_duration",
        "time_estimated_store_to_consumer_driving_duration": "store_avg_drive_duration"})
    df = rolling_load_features(cut_lineage(df))
    df = lag_columns(df, shift=True)
    df = velocity_columns(burst_columns(df, lag_prefix="_lag"), lag_prefix="_lag")
    return duration_target(drop_missing(df), out=TARGET)


def feature_matrices(raw: DataFrame, drop_outliers: bool = True, smoothing: float = 10.0, folds: int = 5, seed: int = 42) -> DataFrame:
    """``preprocess``, split by time (0.70 / 0.85), with the four categories encoded and the interactions.

    Training rows get out-of-fold (unsmoothed) encodings, later rows the smoothed training fit.
    Returns one table with a ``split`` column.
    """
    def encode(cleaned: DataFrame) -> DataFrame:
        df = split_by_time(cleaned)
        train = encoder_rows(df).withColumn("_fold", fold_of("delivery_id", folds, seed))
        enc = target_encode_fit(train, ENCODED_FEATURES, "_duration", smoothing)
        train_enc = target_encode_oof(train, ENCODED_FEATURES, "_duration", "_fold").drop("_fold", "_duration")
        return train_enc.unionByName(enc.transform(df.where(F.col("split") != "train")))

    out = preprocess(raw, drop_outliers=drop_outliers, label=encode)
    labels = ["split", *(f"{c}_encoded" for c in ENCODED_FEATURES)]
    return interaction_features(out.select(*(c for c in out.columns if c not in labels), *labels))


def split_by_time(df: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """``df`` with its ``split``. The cuts are read from ``fit_on``, if it has the same deliveries and is cheaper to read."""
    return df.withColumn("split", split_by_cuts("created_at", time_cuts(df if fit_on is None else fit_on, "created_at", (0.70, 0.85))))


def encoder_rows(df: DataFrame) -> DataFrame:
    """Training rows with the ``_duration`` that encodings learn.

    Durations of days would move the mean of a small store by hours, so they count as the longest usual one.
    """
    train = df.where(F.col("split") == "train")
    return train.withColumn("_duration", F.least(TARGET, F.lit(iqr_bounds(train, TARGET, 3.0).upper)))


def fit_preparation(raw: DataFrame, smoothing: float = 10.0) -> Preparation:
    """Modes, medians, bin edges and encodings that ``preprocess`` and ``feature_matrices`` find in the order history."""
    steps: dict[str, DataFrame] = {}
    processed = cut_lineage(preprocess(raw, steps=steps))
    encoding = target_encode_fit(encoder_rows(split_by_time(processed)), ENCODED_FEATURES, "_duration", smoothing)
    return Preparation.fit(steps, encoding, list(ESTIMATE_RENAMES.values()) + COUNTERS, {
        "order_subtotal_bucket": ("orders", "order_subtotal"), "order_distinct_items_bucket": ("orders", "order_num_distinct_items"),
        "bucket_distance": ("stores", "time_estimated_store_to_consumer_driving_duration"), "bucket_dashers": ("stores", "total_onshift_dashers")})


def prepare_incoming(orders: DataFrame, kept: Preparation) -> DataFrame:
    """New orders with the columns of ``feature_matrices``, each prepared by itself with values ``kept`` from the history.

    Trailing market features are those of an order that is the first of its market, so no order depends on others of its batch.
    """
    df = orders.where(F.col("created_at").isNotNull()).withColumn("_local", local_time("created_at"))
    df = cyclical_encoding(calendar_features(df, "_local")).drop("_local").withColumnsRenamed(ESTIMATE_RENAMES)
    df = kept.fill(flag_and_clip_telemetry(constant_impute(df, "order_protocol", "unknown"), COUNTERS, "load_telemetry_missing"))
    df = df.withColumns({c: clip_lower(c).cast("int") for c in ["subtotal", "min_item_price", "max_item_price"]})
    df = fixed_bins(item_metrics(df.withColumnsRenamed(ORDER_RENAMES)), "order_total_items", "order_total_items_bucket")
    df = df.withColumn("order_high_value", F.coalesce((F.col("order_subtotal") > F.col("_median_subtotal")).cast("int"), F.lit(0)))
    df = kept.bin(load_ratios(df.drop("_median_subtotal")))
    alone = cut_lineage(df.withColumn("_market", F.col("market_id")).withColumn("market_id", F.col("delivery_id").cast("string")))
    alone = lag_columns(rolling_load_features(alone))
    df = velocity_columns(burst_columns(alone, lag_prefix="_lag"), lag_prefix="_lag").withColumn("market_id", F.col("_market")).drop("_market")
    return interaction_features(kept.encode(df))


def model_inputs(df: DataFrame) -> list[str]:
    """Numeric columns other than identifiers, timestamps, the target and the split label."""
    skip = set(IDENTIFIERS + TIMESTAMPS + [TARGET, "delivery_id", "split", "fold", "dataset_split"])
    numeric = {"int", "bigint", "double", "float", "smallint", "tinyint"}
    return [c for c, t in df.dtypes if c not in skip and t in numeric]


def cached_features(spark: SparkSession, tables_dir: str, name: str = "feature_matrices") -> DataFrame:
    """Feature matrices of every delivery with a duration, built once per state of the deliveries table."""
    return stored_once(spark, tables_dir, name, lambda raw: feature_matrices(raw, drop_outliers=False))


def cached_order_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``order_time_features`` with their ``split`` by time, built once per state of the deliveries table."""
    def build(raw: DataFrame) -> DataFrame:
        steps: dict[str, DataFrame] = {}
        feats = order_time_features(raw, steps)
        return split_by_time(feats, fit_on=duration_target(drop_missing(steps["orders"]), out=TARGET))

    return stored_once(spark, tables_dir, "order_time_features", build)


def stored_once(spark: SparkSession, tables_dir: str, name: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``build`` makes of the deliveries, written by split the first time that it's asked for."""
    path = f"{work_dir(spark).rstrip('/')}/cache/{name}-{tables_key(spark, tables_dir)}"
    if not path_exists(spark, path + "/_SUCCESS"):
        with passing_cuts(spark):
            write_parquet(build(read_deliveries(spark, tables_dir)), path, partition_by=["split"])
    return spark.read.parquet(path)


def tables_key(spark: SparkSession, tables_dir: str) -> str:
    """A name for the present state of the deliveries table: its files with their sizes and times."""
    files = (read_deliveries(spark, tables_dir).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
             .distinct().agg(F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))).first()[0])
    return hashlib.md5(f"{tables_dir.rstrip('/')} {files}".encode()).hexdigest()[:12]
