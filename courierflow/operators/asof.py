"""As-of lookups per market: the latest earlier row within a tolerance.

Spark has no as-of join in the DataFrame API. Both forms here are one window pass ordered by
time with ``max_by`` over a range frame, which Spark evaluates incrementally (no pairs are
formed). Partitions are ``(market, time chunk)``; a row is copied into the following chunks
whose rows can still reach it within the look-back, so a hot market spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.functions.columns import epoch_micros
from courierflow.operators.windows import CHUNK, HALO, chunk_seconds_for, with_time_halo

US = 1_000_000


def same_time_last(df: DataFrame, market: str, ts: str, id_col: str, columns: list[str], suffix: str = "_same_ts") -> DataFrame:
    """Values of the row with the same market and time and the largest id (possibly the row itself).

    An aggregate per (market, time) with ``max_by`` is combined in each task before the shuffle,
    and its join back is one AQE can split, so a crowded instant never lands in a single task.
    """
    picked = (df.where(F.col(market).isNotNull() & F.col(ts).isNotNull())
              .groupBy(market, ts)
              .agg(F.max_by(F.struct(*[F.col(c).alias(f"{c}{suffix}") for c in columns]), F.col(id_col)).alias("_pick")))
    picked = picked.select(market, ts, *[F.col(f"_pick.{c}{suffix}") for c in columns])
    return df.join(picked, on=[market, ts], how="left")


def time_lags(df: DataFrame, market: str, ts: str, id_col: str, columns: list[str], lags_minutes: list[int],
              chunk_seconds: int | None = None) -> DataFrame:
    """For each lag L, the values of the market's latest row with time in ``[t - 2L, t - L]`` (ties: largest id).

    Adds ``<col>_tlag_<L>min`` (NULL when there is no such row).
    """
    if chunk_seconds is None:
        chunk_seconds = chunk_seconds_for(df, ts, market)
    reach = 2 * max(lags_minutes) * 60
    data = with_time_halo(df, ts, reach, max(chunk_seconds, reach))
    key = epoch_micros(ts)
    data = data.withColumn("_us", key)
    w = Window.partitionBy(market, CHUNK).orderBy("_us")
    vals = F.struct(F.col("_us").alias("_mt"), *[F.col(c) for c in columns])
    order = F.struct(F.col("_us"), F.col(id_col))
    exprs = {}
    for lag in lags_minutes:
        frame = w.rangeBetween(Window.unboundedPreceding, -lag * 60 * US)
        exprs[f"_lag{lag}"] = F.max_by(vals, order).over(frame)
    data = data.withColumns(exprs).where(~F.col(HALO))
    out = {}
    for lag in lags_minutes:
        ok = F.col(f"_lag{lag}._mt") >= F.col("_us") - F.lit(2 * lag * 60 * US)
        for c in columns:
            out[f"{c}_tlag_{lag}min"] = F.when(ok, F.col(f"_lag{lag}.{c}"))
    return data.withColumns(out).drop("_us", CHUNK, HALO, *[f"_lag{lag}" for lag in lags_minutes])


def asof_join(left: DataFrame, right: DataFrame, by: str, left_ts: str, right_ts: str, right_id: str,
              columns: list[str], tolerance_seconds: int, chunk_seconds: int | None = None,
              matched_ts: str = "_matched_ts") -> DataFrame:
    """Left rows with the right row of the same ``by`` whose time is the largest at or before theirs
    and no more than ``tolerance_seconds`` earlier (ties: largest ``right_id``); NULLs otherwise.

    Left rows with a NULL key or time keep NULL right columns. Adds ``right_id``, ``columns`` and
    ``matched_ts`` from the matched right row.
    """
    if chunk_seconds is None:
        chunk_seconds = chunk_seconds_for(left, left_ts, by)
    chunk_seconds = max(chunk_seconds, tolerance_seconds)
    lcols = left.columns
    probes = (left.withColumn("_t", F.col(left_ts)).withColumn("_side", F.lit(1))
              .withColumn("_payload", F.lit(None).cast(
                  right.select(F.struct(F.col(right_ts).alias("ts"), F.col(right_id).alias("id"),
                                        *[F.col(c) for c in columns])).schema[0].dataType)))
    values = (right.select(F.col(by), F.col(right_ts).alias("_t"),
                           F.struct(F.col(right_ts).alias("ts"), F.col(right_id).alias("id"),
                                    *[F.col(c) for c in columns]).alias("_payload"))
              .withColumn("_side", F.lit(0)))
    for c in lcols:
        if c not in values.columns:
            values = values.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    unmatched = probes.where(F.col(by).isNull() | F.col(left_ts).isNull())
    probes = probes.where(F.col(by).isNotNull() & F.col(left_ts).isNotNull())
    values = values.where(F.col(by).isNotNull() & F.col("_t").isNotNull())
    probes = probes.withColumn(CHUNK, F.floor(epoch_micros("_t") / F.lit(chunk_seconds * US)).cast("long")) \
                   .withColumn(HALO, F.lit(False))
    values = with_time_halo(values, "_t", tolerance_seconds, chunk_seconds)
    both = probes.unionByName(values.select(*probes.columns))
    w = Window.partitionBy(by, CHUNK).orderBy(epoch_micros("_t")).rangeBetween(Window.unboundedPreceding, 0)
    order = F.when(F.col("_side") == 0, F.struct(F.col("_payload.ts"), F.col("_payload.id")))
    matched = both.withColumn("_m", F.max_by(F.col("_payload"), order).over(w)).where(F.col("_side") == 1)
    ok = F.col("_m.ts") >= F.timestamp_add("SECOND", F.lit(-tolerance_seconds), F.col("_t"))
    result = matched.withColumns({
        right_id: F.when(ok, F.col("_m.id")),
        matched_ts: F.when(ok, F.col("_m.ts")),
        **{c: F.when(ok, F.col(f"_m.{c}")) for c in columns},
    })
    keep = lcols + [right_id, matched_ts] + columns
    empty = unmatched.withColumns({right_id: F.lit(None).cast(right.schema[right_id].dataType),
                                   matched_ts: F.lit(None).cast(right.schema[right_ts].dataType),
                                   **{c: F.lit(None).cast(right.schema[c].dataType) for c in columns}})
    return result.select(*keep).unionByName(empty.select(*keep))
