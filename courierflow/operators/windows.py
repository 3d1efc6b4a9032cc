"""Trailing row-count windows per market that stay parallel when one market is hot.

A window partitioned by market alone runs each market in one task, and AQE cannot split it.
Here rows are partitioned by ``(market, time chunk)`` and each chunk also receives, as *halo*
rows, the last rows of the preceding chunks it needs for its frame. Results equal the plain
market window: frames see exactly the same preceding rows.

Halo rows come from the tail of each chunk: a ``row_number() <= lookback`` filter, which Spark
evaluates as a per-task group limit before the shuffle, so only ``lookback`` rows per chunk
move. The per-chunk counts form a small table (markets x chunks) from which every chunk finds
the following chunks that still need some of its rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierflow.functions.columns import epoch_micros, safe_ratio

CHUNK = "_chunk"
HALO = "_halo"


def chunk_seconds_for(df: DataFrame, ts: str, partition: str, rows_per_chunk: int = 2_000_000,
                      min_seconds: int = 60) -> int:
    """Chunk length at which the busiest partition has about ``rows_per_chunk`` rows in a chunk.

    One cheap aggregate: rows and time range of each partition.
    """
    each = df.where(F.col(ts).isNotNull()).groupBy(partition).agg(F.count("*").alias("n"), F.min(ts).alias("lo"), F.max(ts).alias("hi"))
    seconds = F.greatest((epoch_micros("hi") - epoch_micros("lo")) / 1e6, F.lit(1.0))
    row = each.agg(F.max(F.col("n") / seconds).alias("rate"), F.max(seconds).alias("span")).first()
    if row["rate"] is None:
        return 86_400
    return int(max(min_seconds, math.ceil(min(rows_per_chunk / row["rate"], row["span"] + 1))))


def chunk_of(ts: str | Column, chunk_seconds: int) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(epoch_micros(t) / F.lit(chunk_seconds * 1_000_000)).cast("long")


def with_row_halo(df: DataFrame, partition: str, ts: str, id_col: str, lookback: int, chunk_seconds: int) -> DataFrame:
    """Rows tagged with ``_chunk`` plus halo copies (``_halo`` true) of the ``lookback`` rows before each chunk."""
    base = df.withColumn(CHUNK, chunk_of(ts, chunk_seconds)).withColumn(HALO, F.lit(False))
    if lookback <= 0:
        return base
    counts = base.groupBy(partition, CHUNK).agg(F.count(F.lit(1)).alias("_cnt"))
    by_chunk = Window.partitionBy(partition).orderBy(CHUNK)
    counts = counts.withColumn("_cum_end", F.sum("_cnt").over(by_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    counts = counts.withColumn(
        "_next", F.collect_list(F.struct(F.col(CHUNK).alias("c"), (F.col("_cum_end") - F.col("_cnt")).alias("start")))
        .over(by_chunk.rowsBetween(1, lookback)))
    tail_order = Window.partitionBy(partition, CHUNK).orderBy(F.col(ts).desc(), F.col(id_col).desc())
    tails = base.withColumn("_rdesc", F.row_number().over(tail_order)).where(F.col("_rdesc") <= lookback)
    halo = (tails.join(counts.select(partition, CHUNK, "_cum_end", "_next"), on=[partition, CHUNK])
            .withColumn("_t", F.explode("_next"))
            .where(F.col("_rdesc") + (F.col("_t.start") - F.col("_cum_end")) <= lookback)
            .withColumn(CHUNK, F.col("_t.c"))
            .withColumn(HALO, F.lit(True))
            .select(*base.columns))
    return base.unionByName(halo)


def with_time_halo(df: DataFrame, ts: str, lookback_seconds: int, chunk_seconds: int) -> DataFrame:
    """Rows tagged with every ``_chunk`` whose rows may look back to them within ``lookback_seconds``."""
    own = chunk_of(ts, chunk_seconds)
    last = chunk_of(F.timestamp_add("SECOND", F.lit(lookback_seconds), F.col(ts)), chunk_seconds)
    out = df.withColumn("_own", own).withColumn(CHUNK, F.explode(F.sequence(own, last)))
    return out.withColumn(HALO, F.col(CHUNK) != F.col("_own")).drop("_own")


def rolling_load_features(df: DataFrame, market: str = "market_id", ts: str = "created_at",
                          id_col: str = "delivery_id", window: int = 10, min_periods: int = 5,
                          chunk_seconds: int | None = None, same_time: Sequence[str] = ()) -> DataFrame:
    """Trailing per-market features over the current and ``window - 1`` preceding orders.

    Expects clipped counters and the two load ratios. Adds rolling means, sample deviations
    (0 below two values), the order count in the frame, smoothed momentum (3-row mean of
    row-to-row changes), the ten-row volatilities (0 below ``min_periods`` values) and the
    stress, volatility and pressure indices. Columns named in ``same_time`` also come as ``<column>_same_ts``,
    as ``same_time_last`` gives them, without another shuffle: orders of the same time share a chunk.
    """
    if chunk_seconds is None:
        chunk_seconds = chunk_seconds_for(df, ts, market)
    lookback = window - 1
    data = with_row_halo(df, market, ts, id_col, lookback, chunk_seconds)
    w = Window.partitionBy(market, CHUNK).orderBy(ts, id_col)
    frame = w.rowsBetween(-lookback, 0)
    out_ = "total_outstanding_orders"
    on_ = "total_onshift_dashers"
    busy = "total_busy_dashers"
    ratios = {"load_busy_ratio": "load_busy_ratio", "load_demand_supply_ratio": "load_demand_supply_ratio"}

    def std0(c: str) -> Column:
        return F.coalesce(F.stddev_samp(c).over(frame), F.lit(0.0))

    def vol(c: str) -> Column:
        return F.when(F.count(c).over(frame) >= min_periods, F.stddev_samp(c).over(frame)).otherwise(F.lit(0.0))

    def change(c: str) -> Column:
        return F.coalesce(F.col(c) - F.lag(c, 1).over(w), F.lit(0.0))

    stage1 = data.withColumns({
        "load_roll_outstanding_mean": F.avg(out_).over(frame),
        "load_roll_onshift_mean": F.avg(on_).over(frame),
        "load_roll_busy_mean": F.avg(busy).over(frame),
        "load_roll_busy_ratio_mean": F.avg(ratios["load_busy_ratio"]).over(frame),
        "load_roll_demand_supply_mean": F.avg(ratios["load_demand_supply_ratio"]).over(frame),
        "load_roll_outstanding_std": std0(out_),
        "load_roll_busy_std": std0(busy),
        "load_recent_order_count": F.count(ts).over(frame).cast("double"),
        "total_onshift_dashers_roll10_std": vol(on_),
        "total_busy_dashers_roll10_std": vol(busy),
        "total_outstanding_orders_roll10_std": vol(out_),
        "load_busy_ratio_roll10_std": vol("load_busy_ratio"),
        "load_demand_supply_ratio_roll10_std": vol("load_demand_supply_ratio"),
        "_chg_demand": change(out_),
        "_chg_supply": change(on_),
        "_chg_busy": change(busy),
    })
    instant = Window.partitionBy(market, CHUNK, ts).orderBy(id_col).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = F.col(market).isNotNull() & F.col(ts).isNotNull()
    stage1 = stage1.withColumns({f"{c}_same_ts": F.when(known, F.last(c).over(instant)) for c in same_time})
    smooth = w.rowsBetween(-2, 0)
    stage2 = stage1.withColumns({
        "load_demand_momentum": F.avg("_chg_demand").over(smooth),
        "load_supply_momentum": F.avg("_chg_supply").over(smooth),
        "load_busy_momentum": F.avg("_chg_busy").over(smooth),
    }).where(~F.col(HALO))
    volatility = F.coalesce(F.try_divide(F.col("load_roll_busy_std"), F.col("load_roll_busy_mean") + 1), F.lit(0.0))
    stage3 = stage2.withColumns({
        "load_supply_stress_index": F.coalesce(F.col("load_busy_ratio") * F.col("load_demand_supply_ratio"), F.lit(0.0)),
        "load_utilization_volatility": volatility,
    }).withColumn("load_pressure_index",
                  F.coalesce(F.col(out_) * F.col("load_utilization_volatility"), F.lit(0.0)))
    return stage3.drop(CHUNK, HALO, "_chg_demand", "_chg_supply", "_chg_busy")


def load_ratio_columns() -> dict[str, Column]:
    return {
        "load_busy_ratio": safe_ratio("total_busy_dashers", "total_onshift_dashers"),
        "load_demand_supply_ratio": safe_ratio("total_outstanding_orders", "total_onshift_dashers"),
    }
