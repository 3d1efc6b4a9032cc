"""Data profiles as tables: missing values, column summaries, histograms, densities, box plots, correlations.

Each profile is one or two aggregation passes whose outputs are bounded by the number of
columns, bins, grid points or groups, never by the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.operators.group_quantiles import group_quantiles
from courierflow.operators.lineage import cut_lineage, passing_table
from courierflow.operators.quantiles import exact_quantiles


def missing_counts(df: DataFrame) -> DataFrame:
    """``(column_name, n_missing)`` for every column with at least one NULL."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], df.columns, "column_name", "n_missing")
    return long.where(F.col("n_missing") > 0).withColumn("n_missing", F.col("n_missing").cast("long"))


def column_profile(df: DataFrame) -> DataFrame:
    """Type, non-NULL count and exact distinct count per column, with the table's shape."""
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count(c).alias(f"_nn{i}"), F.count_distinct(c).alias(f"_nd{i}")]
    row = df.agg(*aggs).collect()[0]
    types = dict(df.dtypes)
    data = [(c, types[c], row[f"_nn{i}"], row[f"_nd{i}"], row["_rows"], len(df.columns))
            for i, c in enumerate(df.columns)]
    return spark.createDataFrame(data, "column_name string, data_type string, n_non_null bigint, n_distinct bigint, "
                                       "n_rows bigint, n_columns int")


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum of each column's non-NULL values."""
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0]
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    data = []
    for i, c in enumerate(columns):
        n = row[f"n{i}"]
        data.append((c, n, row[f"m{i}"], row[f"s{i}"] if n and n >= 2 else None, row[f"lo{i}"], *qs[c], row[f"hi{i}"]))
    return spark.createDataFrame(data, "column_name string, n bigint, mean double, std double, min double, p25 double, "
                                       "p50 double, p75 double, max double")


def histogram(df: DataFrame, column: str | Column, bins: int = 50) -> DataFrame:
    """Equal-width counts over ``[min, max]``; the last bin includes the maximum; empty bins kept."""
    spark = df.sparkSession
    x = (F.col(column) if isinstance(column, str) else column).cast("double")
    data = df.select(x.alias("x")).where(F.col("x").isNotNull())
    row = data.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect()[0]
    lo, hi = row["lo"], row["hi"]
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("bin_lower"),
                           F.lit(None).cast("double").alias("bin_upper"), F.lit(0).cast("long").alias("n"))
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    else:
        b = F.lit(0)
    counts = data.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, on="bin", how="left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def kernel_density(df: DataFrame, column: str | Column, points: int = 200, pad: float = 3.0) -> DataFrame:
    """Gaussian kernel density on ``points`` equally spaced grid points, bandwidth ``s * n^(-1/5)``.

    Values are first reduced to ``(value, count)`` pairs; each pair then contributes one kernel
    term per grid point, summed by point. Work grows with distinct values times grid points,
    never with rows, and the result is ``points`` numbers.
    """
    spark = df.sparkSession
    x = (F.col(column) if isinstance(column, str) else column).cast("double")
    data = df.select(x.alias("x")).where(F.col("x").isNotNull())
    st = data.agg(F.count("x").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"),
                  F.max("x").alias("hi")).collect()[0]
    n, s = st["n"], st["s"]
    schema = "point int, x double, density double"
    if not n or s is None or s == 0:
        return spark.createDataFrame([], schema)
    h = s * n ** (-1 / 5)
    lo, hi = st["lo"] - pad * h, st["hi"] + pad * h
    grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
    grid[-1] = hi
    weights = data.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    g = F.when(F.col("point") == points - 1, F.lit(hi)).otherwise(
        F.lit(lo) + F.lit(hi - lo) * F.col("point") / F.lit(points - 1))
    terms = weights.select("x", "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    sums = (terms.groupBy("point")
            .agg(F.sum(F.col("w") * F.exp(-F.pow((g - F.col("x")) / F.lit(h), 2) / 2)).alias("s"))
            .collect())
    by_point = {r["point"]: r["s"] for r in sums}
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return spark.createDataFrame([(i, x, float(by_point[i]) * norm) for i, x in enumerate(grid)], schema)


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, interpolated quartiles, IQR, whiskers at the furthest values within 1.5 IQR, outliers."""
    usable = df.select(group, F.col(value).cast("double").alias(value)).dropna()
    with passing_table(usable) as data:
        q = group_quantiles(data, [group], value, [0.25, 0.5, 0.75])
        q = q.select(group, "n", *(F.col("quantiles")[i].alias(name) for i, name in enumerate(("p25", "median", "p75"))))
        q = q.withColumn("iqr", F.col("p75") - F.col("p25"))
        v = F.col(value)
        # A value lies outside the whiskers exactly when it lies outside the fences, so one pass finds both.
        above, below = v >= F.col("p25") - 1.5 * F.col("iqr"), v <= F.col("p75") + 1.5 * F.col("iqr")
        spread = (data.join(q.select(group, "p25", "p75", "iqr"), on=group)
                  .groupBy(group).agg(F.min(F.when(above, v)).alias("whisker_low"), F.max(F.when(below, v)).alias("whisker_high"),
                                      F.count_if(~above | ~below).alias("n_outliers")))
        return cut_lineage(q.join(spread, on=group).select(
            group, "n", "p25", "median", "p75", "iqr", "whisker_low", "whisker_high",
            F.col("n_outliers").cast("long").alias("n_outliers")))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column``, NULL counted as its own value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


class PairMoments:
    """Counts, means and centred sums of all column pairs, each over the rows that have both values."""

    FIELDS = ("n", "mean", "sxx", "sxy")  # mean[i, j] and sxx[i, j] are of column i where j has a value too

    def __init__(self, n: np.ndarray, mean: np.ndarray, sxx: np.ndarray, sxy: np.ndarray):
        self.n, self.mean, self.sxx, self.sxy = n, mean, sxx, sxy

    @staticmethod
    def of(values: np.ndarray) -> PairMoments:
        """From rows of columns; NaN marks a missing value."""
        there = ~np.isnan(values)
        first = values[there.argmax(axis=0), np.arange(values.shape[1])]
        shift = np.where(np.isnan(first), 0, first)  # a value of the column, so that a constant one has sums of exactly 0
        x, m = np.where(there, values - shift, 0), there.astype(float)
        n, sums = m.T @ m, x.T @ m
        mean = sums / np.maximum(n, 1)
        return PairMoments(n, mean + shift[:, None], (x * x).T @ m - mean * sums, x.T @ x - mean * sums.T)

    def __add__(self, other: PairMoments) -> PairMoments:
        n = self.n + other.n
        share, apart = other.n / np.maximum(n, 1), other.mean - self.mean
        weight = self.n * share
        return PairMoments(n, self.mean + apart * share, self.sxx + other.sxx + apart * apart * weight,
                           self.sxy + other.sxy + apart * apart.T * weight)


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair; NULL below two pairs or for a constant side.

    A few matrix products over each Arrow batch give the sums of all pairs at once. Every task adds up its batches,
    some tasks add up those, and the driver gets a few small matrices.
    """
    k = len(columns)

    def packed(total: PairMoments | None) -> Iterator[pa.RecordBatch]:
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([getattr(total, f).ravel()]) for f in PairMoments.FIELDS], names=PairMoments.FIELDS)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (PairMoments.of(np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in b.columns], axis=1)) for b in batches if len(b))
        yield from packed(total_of(parts))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed(total_of(PairMoments(*(np.reshape(x, (k, k)) for x in row.values())) for b in batches for row in b.to_pylist()))

    schema = ", ".join(f"{f} array<double>" for f in PairMoments.FIELDS)
    sums = df.select(*(F.col(c).cast("double") for c in columns)).mapInArrow(summed, schema)
    rows = sums.repartition(8).mapInArrow(merged, schema).collect()
    total = total_of(PairMoments(*(np.reshape(x, (k, k)) for x in row)) for row in rows)
    data = []
    for i, j in product(range(k), repeat=2):
        r = None
        if total is not None and total.n[i, j] > 1 and total.sxx[i, j] > 0 and total.sxx[j, i] > 0:
            r = 1.0 if i == j else max(-1.0, min(1.0, float(total.sxy[i, j] / math.sqrt(total.sxx[i, j] * total.sxx[j, i]))))
        data.append((columns[i], columns[j], r))
    return df.sparkSession.createDataFrame(data, "column_a string, column_b string, r double")


def total_of(parts: Iterable[PairMoments]) -> PairMoments | None:
    parts = iter(parts)
    first = next(parts, None)
    return None if first is None else sum(parts, first)


def entity_volume_summary(df: DataFrame, key: str, id_col: str = "delivery_id") -> DataFrame:
    """Number of entities and the distribution (mean, sample deviation, quartiles) of their volumes."""
    spark = df.sparkSession
    vols = df.groupBy(key).agg(F.count_distinct(id_col).alias("v"))
    st = vols.agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
                  F.min("v").alias("min"), F.max("v").alias("max")).collect()[0]
    qs = exact_quantiles(vols, ["v"], [0.25, 0.5, 0.75])["v"]
    mn = float(st["min"]) if st["min"] is not None else None
    mx = float(st["max"]) if st["max"] is not None else None
    return spark.createDataFrame([(st["n"], st["mean"], st["std"], mn, *qs, mx)],
                                 "n_stores bigint, mean double, std double, min double, p25 double, p50 double, "
                                 "p75 double, max double")


def grouped_approx_quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float],
                             names: list[str], accuracy: int = 1000) -> DataFrame:
    """Exact count and approximate quantiles per group; each reported value is one of the group's values
    with rank error at most ``n / accuracy``. Sketches merge map-side, so hot groups stay cheap."""
    q = F.percentile_approx(value, probs, accuracy)
    agg = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*groups, "n", *[F.col("_q")[i].cast("double").alias(nm) for i, nm in enumerate(names)])


def approx_distinct(column: str, lg_k: int = 14) -> Column:
    """Mergeable HLL estimate of distinct non-NULL texts (exact for small counts, ~1% error beyond).

    The sketch ignores empty texts, so each gets a prefix.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(column).cast("string")), lg_k))


