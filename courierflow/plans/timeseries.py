"""Market time-series jobs: trailing windows, lags, bursts, velocities and the snapshot as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.functions.columns import seconds_between
from courierflow.operators.asof import asof_join, same_time_last, time_lags
from courierflow.operators.features import clipped_load_ratios
from courierflow.operators.lineage import cut_lineage
from courierflow.operators.windows import rolling_load_features
from courierflow.plans.common import deliveries, table
from courierflow.sources.tables import COUNTERS

SIGNALS = COUNTERS + ["load_busy_ratio", "load_demand_supply_ratio"]
LAG_MINUTES = [5, 15, 30]


def market_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct deliveries with a market and an order time, counters clipped, load ratios added."""
    keep = F.col("market_id").isNotNull() & F.col("created_at").isNotNull()
    df = deliveries(spark, tables_dir, ["market_id", "created_at", *COUNTERS], keep)
    # Materialised once: the window jobs read these rows in several branches (rows, tails, counts).
    return cut_lineage(clipped_load_ratios(df))


def rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_load_features(market_rows(spark, tables_dir))


def rolling_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing ten-order means of the counters and load ratios per market."""
    return rolling(spark, tables_dir).select(
        "delivery_id", "load_roll_outstanding_mean", "load_roll_onshift_mean", "load_roll_busy_mean",
        "load_roll_busy_ratio_mean", "load_roll_demand_supply_mean")


def rolling_std_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing ten-order sample deviation of outstanding orders and busy couriers."""
    return rolling(spark, tables_dir).select("delivery_id", "load_roll_outstanding_std", "load_roll_busy_std")


def rolling_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in the trailing ten-order frame of the market."""
    return rolling(spark, tables_dir).select("delivery_id", "load_recent_order_count")


def smoothed_momentum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-to-order change of the counters, averaged over three orders."""
    return rolling(spark, tables_dir).select(
        "delivery_id", "load_demand_momentum", "load_supply_momentum", "load_busy_momentum")


def rolling_volatility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-order sample deviation of the five signals, 0 below five values."""
    return rolling(spark, tables_dir).select("delivery_id", *[f"{c}_roll10_std" for c in SIGNALS])


def load_indices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supply stress, utilisation volatility and pressure indices."""
    return rolling(spark, tables_dir).select(
        "delivery_id", "load_supply_stress_index", "load_utilization_volatility", "load_pressure_index")


def lag_columns(df: DataFrame, shift: bool = False) -> DataFrame:
    """The 15 ``<signal>_lag_<n>min`` columns, zero-filled.

    Default: the telemetry of the market's row at the same time with the largest id, for every
    lag (the lag only acts as a tolerance); ``<signal>_same_ts`` columns of ``df`` are taken for it.
    ``shift=True``: the latest row in ``[t - 2L, t - L]``.
    """
    if not shift:
        found = f"{SIGNALS[0]}_same_ts" in df.columns
        picked = df if found else same_time_last(df, "market_id", "created_at", "delivery_id", SIGNALS)
        return picked.withColumns({
            f"{c}_lag_{n}min": F.coalesce(F.col(f"{c}_same_ts"), F.lit(0.0)) for c in SIGNALS for n in LAG_MINUTES
        }).drop(*[f"{c}_same_ts" for c in SIGNALS])
    lagged = time_lags(df, "market_id", "created_at", "delivery_id", SIGNALS, LAG_MINUTES)
    return lagged.withColumns({
        f"{c}_lag_{n}min": F.coalesce(F.col(f"{c}_tlag_{n}min"), F.lit(0.0)) for c in SIGNALS for n in LAG_MINUTES
    }).drop(*[f"{c}_tlag_{n}min" for c in SIGNALS for n in LAG_MINUTES])


def lagged_telemetry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default lag features: the telemetry of the same market's latest-id row at the same time, zero-filled."""
    out = lag_columns(market_rows(spark, tables_dir), shift=False)
    return out.select("delivery_id", *[f"{c}_lag_{n}min" for c in SIGNALS for n in LAG_MINUTES])


def burst_columns(df: DataFrame, lag_prefix: str = "_tlag", lag: int = 15) -> DataFrame:
    """Spike, drop and growth against the given lag columns; zero-filled after all subtractions."""
    spike = F.col("total_outstanding_orders") - F.col(f"total_outstanding_orders{lag_prefix}_{lag}min")
    drop = F.col("total_onshift_dashers") - F.col(f"total_onshift_dashers{lag_prefix}_{lag}min")
    growth = F.col("total_busy_dashers") - F.col(f"total_busy_dashers{lag_prefix}_{lag}min")
    gap = spike - drop
    return df.withColumns({
        "demand_spike_15m": F.coalesce(spike, F.lit(0.0)),
        "supply_drop_15m": F.coalesce(drop, F.lit(0.0)),
        "busy_growth_15m": F.coalesce(growth, F.lit(0.0)),
        "burst_index": F.when(gap > 0, gap).otherwise(F.lit(0.0)),
    })


def burst_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen-minute demand, supply and busy changes per market with true time lags, and a burst index."""
    lagged = time_lags(market_rows(spark, tables_dir), "market_id", "created_at", "delivery_id", COUNTERS, [15])
    return burst_columns(lagged).select("delivery_id", "demand_spike_15m", "supply_drop_15m", "busy_growth_15m",
                                        "burst_index")


def velocity_columns(df: DataFrame, lag_prefix: str = "_tlag") -> DataFrame:
    def ratio(c: str) -> F.Column:
        fast = F.coalesce(F.col(f"{c}{lag_prefix}_5min"), F.lit(0.0))
        slow = F.coalesce(F.col(f"{c}{lag_prefix}_30min"), F.lit(0.0))
        return F.coalesce(F.try_divide(fast, slow + 1), F.lit(0.0))

    return df.withColumns({
        "market_velocity_orders": ratio("total_outstanding_orders"),
        "market_velocity_busy": ratio("total_busy_dashers"),
    })


def velocity_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five- over thirty-minute lagged outstanding orders and busy couriers, with true time lags."""
    cols = ["total_outstanding_orders", "total_busy_dashers"]
    lagged = time_lags(market_rows(spark, tables_dir), "market_id", "created_at", "delivery_id", cols, [5, 30])
    return velocity_columns(lagged).select("delivery_id", "market_velocity_orders", "market_velocity_busy")


def snapshot_asof_enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery with its market's latest telemetry snapshot taken within the 15 minutes before the order."""
    left = deliveries(spark, tables_dir, ["market_id", "created_at"])
    snaps = (table(spark, tables_dir, "market_snapshots").dropDuplicates(["snapshot_id"])
             .where(F.col("market_id").isNotNull())
             .select("snapshot_id", "market_id", "observed_at",
                     F.col("total_onshift_dashers").alias("snap_onshift"),
                     F.col("total_busy_dashers").alias("snap_busy"),
                     F.col("total_outstanding_orders").alias("snap_outstanding")))
    joined = asof_join(left, snaps, "market_id", "created_at", "observed_at", "snapshot_id",
                       ["snap_onshift", "snap_busy", "snap_outstanding"], tolerance_seconds=15 * 60,
                       matched_ts="observed_at")
    return joined.select("delivery_id", "snapshot_id",
                         seconds_between("observed_at", "created_at").alias("lag_seconds"),
                         "snap_onshift", "snap_busy", "snap_outstanding")


def lagged_telemetry_shifted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag features with true time lags: for lag L, the market's latest row in ``[t - 2L, t - L]``, zero-filled."""
    out = lag_columns(market_rows(spark, tables_dir), shift=True)
    return out.select("delivery_id", *[f"{c}_lag_{n}min" for c in SIGNALS for n in LAG_MINUTES])
