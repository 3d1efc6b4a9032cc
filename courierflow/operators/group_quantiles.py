"""Exact quantiles per group, also for groups that hold a large share of all rows.

Spark's ``percentile`` gathers all distinct values of a group in one task. Here each wanted rank is
enclosed in a range of values instead. A pass counts the values of every open range in buckets,
which tasks do for their own rows first, and the bucket that holds the rank is the next range. A
range with a single value left is an answer. So a pass shuffles counts, never values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierflow.operators.lineage import cut_lineage


def group_quantiles(df: DataFrame, groups: list[str], value: str | Column, probs: list[float], buckets: int = 4096) -> DataFrame:
    """``groups``, ``n`` and ``quantiles``, linearly interpolated like ``percentile``, one for each of ``probs``.

    Rows with a null group, or a null or NaN value, are left out. Every pass reads ``df``, so one that takes
    long to compute should be written first. Whole numbers need two or three passes.
    """
    x = (F.col(value) if isinstance(value, str) else value).cast("double")
    usable = x.isNotNull() & ~F.isnan(x)
    for group in groups:
        usable &= F.col(group).isNotNull()
    values = df.where(usable).select(*groups, x.alias("_x"))
    sizes = cut_lineage(values.groupBy(*groups).agg(F.count("*").alias("n"), F.min("_x").alias("_low"), F.max("_x").alias("_high")))
    places = [F.lit(p) * (F.col("n") - 1) for p in probs]
    ranks = F.array_distinct(F.flatten(F.array(*(F.array(F.floor(at), F.ceil(at)) for at in places))))
    # _left: how many values of the range come before the wanted one
    sought = sizes.select(*groups, F.explode(ranks).alias("_rank"), "_low", "_high").withColumn("_left", F.col("_rank"))
    while not sought.where("_low < _high").isEmpty():
        sought = cut_lineage(narrowed(values, sought, groups, buckets))
    answers = sought.groupBy(*groups).agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_low"))).alias("_at"))

    def between(at: Column) -> Column:
        above = at - F.floor(at)
        return (1 - above) * F.col("_at")[F.floor(at)] + above * F.col("_at")[F.ceil(at)]

    return sizes.join(answers, groups).select(*groups, "n", F.array(*map(between, places)).alias("quantiles"))


def narrowed(values: DataFrame, sought: DataFrame, groups: list[str], buckets: int) -> DataFrame:
    """``sought`` with each open range cut down to the values of the bucket that holds its rank."""
    key = [*groups, "_low", "_high"]
    width = (F.col("_high") - F.col("_low")) / buckets
    # Values so close that the width vanishes fall into two buckets, the lowest value and the rest.
    bucket = F.when(width > 0, F.least(F.floor((F.col("_x") - F.col("_low")) / F.nullif(width, F.lit(0.0))), F.lit(buckets - 1))).otherwise(
        (F.col("_x") > F.col("_low")).cast("long"))
    counted = (values.join(sought.where("_low < _high").select(*key).distinct(), groups).where("_x between _low and _high")
               .groupBy(*key, bucket.alias("_bucket"))
               .agg(F.count("*").alias("_n"), F.min("_x").alias("_least"), F.max("_x").alias("_most")))
    upto = counted.withColumn("_upto", F.sum("_n").over(Window.partitionBy(*key).orderBy("_bucket")))
    before = F.col("_upto") - F.col("_n")
    found = (sought.join(upto, key).where((F.col("_left") >= before) & (F.col("_left") < F.col("_upto")))
             .select(*groups, "_rank", F.col("_least").alias("_low"), F.col("_most").alias("_high"), (F.col("_left") - before).alias("_left")))
    return found.union(sought.where("_low = _high").select(*found.columns))
