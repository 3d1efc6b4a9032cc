"""Segments of entities that are alike in a few numbers, by k-means over scaled values."""

from __future__ import annotations

from functools import partial

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.operators.boosting import side_by_side


def kmeans_segments(df: DataFrame, columns: list[str], order_by: str, k: int = 5, starts: int = 8, out: str = "cluster_id") -> DataFrame:
    """``df`` with the number of each row's segment in ``out``, counted from 0 by the segments' mean ``order_by``.

    Every column counts alike: it's shifted and scaled to mean 0 and deviation 1. A constant column and a missing
    value become 0. The best of several starts is kept. Fewer than ``k`` distinct rows make as many segments.
    """
    sums = df.agg(*(f(F.col(c)).alias(f"{name}_{c}") for c in columns for name, f in (("mean", F.avg), ("spread", F.stddev_pop)))).first()
    scaled = [(F.col(c) - F.lit(sums[f"mean_{c}"])) / F.lit(sums[f"spread_{c}"]) if sums[f"spread_{c}"] else F.lit(0.0) for c in columns]
    points = df.withColumn("_point", array_to_vector(F.array(*(F.coalesce(x, F.lit(0.0)) for x in scaled)))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        distinct = points.select("_point").distinct().limit(k).count()
        if distinct < 2:
            return df.withColumn(out, F.lit(0))

        def fit(seed: int) -> KMeansModel:
            return KMeans(featuresCol="_point", k=distinct, seed=seed, tol=1e-9, maxIter=500).fit(points)

        model = min(side_by_side(df.sparkSession, [partial(fit, seed) for seed in range(starts)]), key=lambda m: m.summary.trainingCost)
        segments = model.transform(points)
        means = segments.groupBy("prediction").agg(F.avg(order_by).alias("mean")).orderBy("mean", "prediction").collect()
        numbers = F.create_map(*(F.lit(x) for number, row in enumerate(means) for x in (row["prediction"], number)))
        return segments.select(*df.columns, numbers[F.col("prediction")].alias(out))
    finally:
        points.unpersist()
