"""Row-wise order, load and interaction features, and per-store attachments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.functions.columns import clip_lower, log1p_safe, safe_ratio
from courierflow.operators.lineage import join_statistics
from courierflow.sources.tables import require_columns

ORDER_RENAMES = {
    "total_items": "order_total_items",
    "subtotal": "order_subtotal",
    "num_distinct_items": "order_num_distinct_items",
    "min_item_price": "order_min_item_price",
    "max_item_price": "order_max_item_price",
}
ESTIMATE_RENAMES = {
    "estimated_order_place_duration": "time_estimated_order_place_duration",
    "estimated_store_to_consumer_driving_duration": "time_estimated_store_to_consumer_driving_duration",
}

# Right-closed item-count bin edges: (0,1], (1,3], (3,5], (5,10], (10,inf)
ITEM_BIN_EDGES = [0, 1, 3, 5, 10]

# Feature pairs multiplied into interaction columns by default.
DEFAULT_INTERACTIONS = [
    ("order_subtotal", "store_id_encoded"),
    ("order_total_items", "load_busy_ratio"),
    ("time_hour_sin", "load_demand_supply_ratio"),
    ("store_id_encoded", "order_avg_item_price"),
]


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    require_columns(df, list(mapping))
    return df.withColumnsRenamed(mapping)


def item_metrics(df: DataFrame, subtotal: str = "order_subtotal", items: str = "order_total_items",
                 distinct: str = "order_num_distinct_items", min_price: str = "order_min_item_price",
                 max_price: str = "order_max_item_price") -> DataFrame:
    """Average item price, price range and distinct-item share (NULL for orders with no items)."""
    require_columns(df, [subtotal, items, distinct, min_price, max_price])
    n = F.col(items)
    d = F.col(distinct)
    return df.withColumns({
        "order_avg_item_price": F.col(subtotal).cast("double") / F.when(n == 0, 1).otherwise(n).cast("double"),
        "order_item_price_range": (F.col(max_price) - F.col(min_price)).cast("int"),
        "order_percent_distinct_items": F.try_divide(F.when(d == 0, 1).otherwise(d).cast("double"),
                                                     F.when(n != 0, n).cast("double")),
    })


def fixed_bins(df: DataFrame, column: str, out: str, edges: list[float] | None = None) -> DataFrame:
    """Right-closed bins ``(e[i], e[i+1]]`` labelled from 0, the last open-ended; ``x <= e[0]`` is NULL."""
    edges = edges or ITEM_BIN_EDGES
    x = F.col(column)
    expr = F.lit(len(edges) - 1)
    for i in range(len(edges) - 1, 0, -1):
        expr = F.when(x <= edges[i], F.lit(i - 1)).otherwise(expr)
    return df.withColumn(out, F.when(x > edges[0], expr).cast("int"))


def load_ratios(df: DataFrame, onshift: str = "total_onshift_dashers", busy: str = "total_busy_dashers",
                outstanding: str = "total_outstanding_orders") -> DataFrame:
    """Busy share, demand-to-supply and orders per busy courier; 0 for a zero or missing side."""
    require_columns(df, [onshift, busy, outstanding])
    return df.withColumns({
        "load_busy_ratio": safe_ratio(busy, onshift),
        "load_demand_supply_ratio": safe_ratio(outstanding, onshift),
        "load_orders_per_busy_dasher": safe_ratio(outstanding, busy),
    })


def clipped_load_ratios(df: DataFrame) -> DataFrame:
    """Counters raised to 0 (NULL kept), then the two ratios the window features use."""
    from courierflow.sources.tables import COUNTERS
    clipped = df.withColumns({c: clip_lower(c).cast("double") for c in COUNTERS})
    return clipped.withColumns({
        "load_busy_ratio": safe_ratio("total_busy_dashers", "total_onshift_dashers"),
        "load_demand_supply_ratio": safe_ratio("total_outstanding_orders", "total_onshift_dashers"),
    })


def log_transform(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``out = ln(1 + x)`` for each ``x -> out``; NULL where x is NULL or not above -1."""
    return df.withColumns({out: log1p_safe(c) for c, out in columns.items()})


def interaction_features(df: DataFrame, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Add ``interaction__<a>__x__<b> = a * b`` as double for each pair."""
    pairs = DEFAULT_INTERACTIONS if pairs is None else pairs
    require_columns(df, sorted({c for p in pairs for c in p}))
    return df.withColumns({
        f"interaction__{a}__x__{b}": F.col(a).cast("double") * F.col(b).cast("double") for a, b in pairs
    })


def above_group_median(df: DataFrame, value: str, group: str, out: str = "order_high_value") -> DataFrame:
    """1 where ``value`` is strictly above its group's median, else 0; never NULL."""
    require_columns(df, [value, group])
    med = df.where(F.col(group).isNotNull()).groupBy(group).agg(F.median(value).alias("_group_median"))
    return (join_statistics(df, med, group)
            .withColumn(out, F.coalesce((F.col(value) > F.col("_group_median")).cast("int"), F.lit(0)))
            .drop("_group_median"))


def store_features(df: DataFrame, store: str = "store_id",
                   place: str = "time_estimated_order_place_duration",
                   drive: str = "time_estimated_store_to_consumer_driving_duration",
                   id_col: str = "delivery_id") -> DataFrame:
    """Attach each store's mean place and drive estimates and its number of distinct deliveries."""
    require_columns(df, [store, place, drive, id_col])
    stats = (df.where(F.col(store).isNotNull()).groupBy(store).agg(
        F.avg(place).alias("store_avg_order_place_duration"),
        F.avg(drive).alias("store_avg_drive_duration"),
        F.count_distinct(id_col).alias("store_order_volume"),
    ))
    return join_statistics(df, stats, store)


def downcast_columns(df: DataFrame, int_columns: list[str] | None = None,
                     float_columns: list[str] | None = None) -> DataFrame:
    """Cast listed columns to 32-bit int and 32-bit float to halve their size in caches and files.

    Use only for storage or model input; statistics are computed in double before this step.
    """
    int_columns, float_columns = int_columns or [], float_columns or []
    require_columns(df, int_columns + float_columns)
    return df.withColumns({**{c: F.col(c).cast("int") for c in int_columns},
                           **{c: F.col(c).cast("float") for c in float_columns}})
