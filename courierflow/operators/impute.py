"""Group-wise imputation: store/market/global medians, store modes and constants.

Statistics are small per-key tables joined back with plain equality, so rows whose key is
NULL fall through to the next level. They are written before the join, so that Spark knows their
size: a small table is broadcast and the rows stay where they are, a large one takes a sort-merge
join whose hot keys AQE's skew handling splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.functions.columns import clip_lower
from courierflow.operators.lineage import join_statistics
from courierflow.operators.quantiles import exact_quantiles
from courierflow.sources.tables import COUNTERS, require_columns


def group_medians(df: DataFrame, key: str, columns: list[str], prefix: str) -> DataFrame:
    """Median of each column's non-NULL values per non-NULL ``key``; one aggregation for all columns."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(*[F.median(c).alias(f"{prefix}{c}") for c in columns]))


def hierarchical_median_impute(df: DataFrame, columns: list[str], levels: list[str],
                               fit_on: DataFrame | None = None) -> DataFrame:
    """Fill NULLs of each column from the first level (in order) that has a median, then the global median.

    All medians come from the values seen before any fill (``fit_on``, default ``df``). Integer
    columns come back as double.
    """
    require_columns(df, columns + levels)
    source = fit_on if fit_on is not None else df
    global_median = exact_quantiles(source, columns, [0.5])
    out = df
    fills: dict[str, list] = {c: [F.col(c).cast("double")] for c in columns}
    for i, level in enumerate(levels):
        prefix = f"_m{i}_"
        stats = group_medians(source, level, columns, prefix)
        out = join_statistics(out, stats, level)
        for c in columns:
            fills[c].append(F.col(f"{prefix}{c}"))
    for c in columns:
        fills[c].append(F.lit(global_median[c][0]).cast("double"))
    out = out.withColumns({c: F.coalesce(*fills[c]) for c in columns})
    return out.drop(*[f"_m{i}_{c}" for i in range(len(levels)) for c in columns])


def group_mode_impute(df: DataFrame, column: str, group: str, default: str | None = None,
                      fit_on: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with the group's most frequent non-NULL value (smallest on ties), else ``default``."""
    if default is None:
        raise ValueError("group_mode_impute needs a default for groups without a value")
    require_columns(df, [column, group])
    source = fit_on if fit_on is not None else df
    stats = (source.where(F.col(column).isNotNull() & F.col(group).isNotNull())
             .groupBy(group)
             .agg(F.mode(column, deterministic=True).alias("_mode")))
    return (join_statistics(df, stats, group)
            .withColumn(column, F.coalesce(F.col(column), F.col("_mode"), F.lit(default)))
            .drop("_mode"))


def group_modes_impute(df: DataFrame, columns: list[str], group: str, default: str,
                       fit_on: DataFrame | None = None) -> DataFrame:
    """``group_mode_impute`` for several columns with one statistics aggregation and one join."""
    require_columns(df, columns + [group])
    source = fit_on if fit_on is not None else df
    stats = (source.where(F.col(group).isNotNull())
             .groupBy(group)
             .agg(*[F.mode(c, deterministic=True).alias(f"_mode_{c}") for c in columns]))
    out = join_statistics(df, stats, group)
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_mode_{c}"), F.lit(default)) for c in columns})
    return out.drop(*[f"_mode_{c}" for c in columns])


def constant_impute(df: DataFrame, column: str, value: str = "unknown") -> DataFrame:
    require_columns(df, [column])
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def flag_and_clip_telemetry(df: DataFrame, counters: list[str] | None = None,
                            flag: str = "load_telemetry_missing") -> DataFrame:
    """Set ``flag`` where every counter is NULL, then raise negative counters to 0 (NULL kept)."""
    counters = counters or COUNTERS
    require_columns(df, counters)
    all_null = F.lit(True)
    for c in counters:
        all_null = all_null & F.col(c).isNull()
    flagged = df.withColumn(flag, F.when(all_null, 1).otherwise(0).cast("int"))
    return flagged.withColumns({c: clip_lower(c).cast("double") for c in counters})


def telemetry_impute(df: DataFrame, levels: list[str] | None = None, counters: list[str] | None = None,
                     flag: str = "load_telemetry_missing") -> DataFrame:
    """Flag rows missing all counters, clip counters at 0, then median-fill them by level."""
    counters = counters or COUNTERS
    levels = levels or ["store_id", "market_id"]
    require_columns(df, counters + levels)
    return hierarchical_median_impute(flag_and_clip_telemetry(df, counters, flag), counters, levels)
