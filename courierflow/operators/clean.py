"""Row filters, targets and splits: dropping unusable rows, outlier rules, time splits, folds."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.functions.columns import clip_lower, epoch_micros, fold_of, seconds_between
from courierflow.operators.quantiles import exact_quantiles
from courierflow.sources.tables import require_columns

log = logging.getLogger(__name__)

TARGET = "target_delivery_seconds"


def drop_missing(df: DataFrame, columns: list[str] | tuple[str, ...] = ("created_at", "actual_delivery_time")) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL; nothing else is checked."""
    require_columns(df, list(columns))
    return df.dropna(subset=list(columns))


def clip_columns(df: DataFrame, columns: list[str], floor: float = 0) -> DataFrame:
    """Raise values below ``floor`` to ``floor`` in ``columns``, keeping types and NULLs."""
    require_columns(df, columns)
    types = dict(df.dtypes)
    return df.withColumns({c: clip_lower(c, floor).cast(types[c]) for c in columns})


def duration_target(df: DataFrame, start: str = "created_at", end: str = "actual_delivery_time",
                    out: str = TARGET) -> DataFrame:
    """Add ``out`` = end - start in seconds (UTC instants) and keep rows where it is >= 0."""
    require_columns(df, [start, end])
    d = df.withColumn(out, seconds_between(start, end))
    return d.where(F.col(out) >= 0)


@dataclass
class Bounds:
    lower: float | None
    upper: float | None
    p25: float | None
    p75: float | None


def iqr_bounds(df: DataFrame, column: str | Column, multiplier: float = 3.0) -> Bounds:
    """Bounds ``max(p25 - m*IQR, 0)`` and ``p75 + m*IQR`` from exact interpolated quartiles."""
    p25, p75 = exact_quantiles(df, {"x": column}, [0.25, 0.75])["x"]
    if p25 is None:
        return Bounds(None, None, None, None)
    iqr = p75 - p25
    return Bounds(max(p25 - multiplier * iqr, 0.0), p75 + multiplier * iqr, p25, p75)


def iqr_filter(df: DataFrame, column: str, multiplier: float = 3.0, fit_on: DataFrame | None = None,
               report: bool = False) -> tuple[DataFrame, Bounds]:
    """Keep rows with ``lower <= column <= upper`` (NULL dropped); bounds fitted on ``fit_on`` or ``df``.

    With ``report`` the row counts before and after are logged (two extra count jobs).
    """
    require_columns(df, [column])
    bounds = iqr_bounds(fit_on if fit_on is not None else df, column, multiplier)
    if bounds.lower is None:
        kept = df.limit(0)
    else:
        kept = df.where(F.col(column).between(F.lit(bounds.lower), F.lit(bounds.upper)))
    if report:
        before, after = df.count(), kept.count()
        log.info("iqr_filter %s m=%s bounds=[%s, %s] rows %d -> %d", column, multiplier,
                 bounds.lower, bounds.upper, before, after)
    return kept, bounds


def time_cuts(df: DataFrame, ts: str = "created_at", probs: tuple[float, ...] = (0.70, 0.85)) -> list[float]:
    """Quantiles of ``ts`` as epoch microseconds (exact, interpolated, possibly fractional)."""
    return exact_quantiles(df.where(F.col(ts).isNotNull()), {"t": epoch_micros(ts)}, list(probs))["t"]


def split_by_cuts(ts: str, cuts: list[float], labels: tuple[str, ...] = ("train", "valid", "test")) -> Column:
    """Label by time: below the first cut the first label, and so on; equal times share a label."""
    us = epoch_micros(ts).cast("double")
    expr = F.lit(labels[-1])
    for cut, label in reversed(list(zip(cuts, labels))):
        expr = F.when(us < F.lit(cut), F.lit(label)).otherwise(expr)
    return expr


def chronological_split(df: DataFrame, ts: str = "created_at", probs: tuple[float, ...] = (0.70, 0.85),
                        labels: tuple[str, ...] = ("train", "valid", "test"), out: str = "split",
                        fit_on: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the split of each row by the time quantiles of ``fit_on`` (default ``df``)."""
    cuts = time_cuts(fit_on if fit_on is not None else df, ts, probs)
    if cuts[0] is None:
        return df.withColumn(out, F.lit(None).cast("string"))
    return df.withColumn(out, split_by_cuts(ts, cuts, labels))


def kfold_assign(df: DataFrame, k: int = 5, seed: int = 42, id_col: str = "delivery_id", out: str = "fold") -> DataFrame:
    """Add a reproducible shuffled fold in ``[0, k)`` derived from the id alone."""
    return df.withColumn(out, fold_of(id_col, k, seed))


def sample_rows(df: DataFrame, n: int, seed: int = 42, id_col: str = "delivery_id") -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, reproducible for a seed.

    Rows are ranked by a seeded 64-bit hash of the id (ties by id) and the first ``n`` kept;
    Spark runs this as a per-partition top-n followed by one small merge.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    return df.withColumn("_sample_key", key).orderBy("_sample_key", id_col).limit(n).drop("_sample_key")
