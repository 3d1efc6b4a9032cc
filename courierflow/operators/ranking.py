"""Top and bottom entities by volume, and filters to the most frequent categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def volume_by(df: DataFrame, key: str, id_col: str = "delivery_id", out: str = "n_orders") -> DataFrame:
    """Distinct ids per non-NULL key; a partial aggregate per task keeps hot keys cheap."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count_distinct(id_col).alias(out))


def top_bottom_k(volumes: DataFrame, key: str, value: str, k: int = 10) -> DataFrame:
    """The ``k`` largest and ``k`` smallest rows by ``value`` (ties to the smaller key), ranked from 1.

    Each end is a top-k (``orderBy().limit()``), which Spark runs as a per-partition top-k plus
    one merge of at most ``k`` rows per partition.
    """
    top = volumes.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    bottom = volumes.orderBy(F.col(value).asc(), F.col(key).asc()).limit(k)

    def ranked(part: DataFrame, end: str, order) -> DataFrame:
        w = Window.orderBy(*order)
        return part.select(F.lit(end).alias("end"), F.row_number().over(w).cast("int").alias("rank"), key, value)

    return ranked(top, "top", [F.col(value).desc(), F.col(key).asc()]).unionByName(
        ranked(bottom, "bottom", [F.col(value).asc(), F.col(key).asc()]))


def top_category_filter(df: DataFrame, column: str, k: int = 20, id_col: str = "delivery_id") -> DataFrame:
    """Rows whose ``column`` is among its ``k`` most frequent non-NULL values (ties to the smaller value).

    The top set has at most ``k`` rows, so it is broadcast into a semi join.
    """
    counts = volume_by(df, column, id_col, "_n")
    top = counts.orderBy(F.col("_n").desc(), F.col(column).asc()).limit(k).select(column)
    return df.join(F.broadcast(top), on=column, how="left_semi")
