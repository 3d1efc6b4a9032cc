"""Merging late corrections into a stored, date-partitioned deliveries table.

The table keeps, per correctable field, the version (``updated_at``, ``update_id``) of the value
it holds, and a log of applied update ids sits beside it. A merge

1. appends unseen update ids of known deliveries to the log (orphans go to their own table),
2. finds the deliveries for which the log holds more updates than the table has applied: each
   field takes the value of the newest version among the stored one and the logged updates with
   a non-NULL value, and ``n_updates`` is the number of distinct logged ids,
3. overwrites only the date partitions holding those deliveries (dynamic partition overwrite).

Every step is recomputed from stored state and the log, so re-running after a stop, or
applying the same updates twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.operators.lineage import cut_lineage
from courierflow.sources.tables import path_exists

FIELDS = ["actual_delivery_time", "store_primary_category"]
PARTITION = "order_date"


def stage_table(deliveries: DataFrame, path: str) -> None:
    """Write deliveries as the stored table: date-partitioned, with empty versions and no updates."""
    out = deliveries.withColumn(PARTITION, F.to_date("created_at"))
    for f in FIELDS:
        out = out.withColumn(f"{f}_version", F.lit(None).cast("struct<updated_at:timestamp_ntz,update_id:bigint>"))
    out = out.withColumn("n_updates", F.lit(0).cast("long"))
    # Rows of a date come together, so that it isn't a file per input task; a large date is split.
    out.hint("rebalance", PARTITION).write.option("compression", "zstd").mode("overwrite").partitionBy(PARTITION).parquet(path)


def corrected(deliveries: DataFrame, updates: DataFrame, fields: list[str]) -> DataFrame:
    """``deliveries`` with each of ``fields`` from its newest non-NULL update, for jobs that keep no merged table."""
    version = F.struct("updated_at", "update_id")
    newest = updates.groupBy("delivery_id").agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), version)).alias(f"_u_{f}") for f in fields])
    return (deliveries.join(newest, "delivery_id", "left").withColumns({f: F.coalesce(f"_u_{f}", f) for f in fields})
            .drop(*[f"_u_{f}" for f in fields]))


def merge_updates(spark: SparkSession, table_path: str, log_path: str, orphan_path: str, updates: DataFrame) -> dict:
    """Apply ``updates`` to the stored table at ``table_path``; returns counts of what happened."""
    stored = spark.read.parquet(table_path)
    known = stored.select("delivery_id").distinct()
    ups = updates.dropDuplicates(["update_id"])
    orphans = _append_new(spark, ups.join(known, on="delivery_id", how="left_anti"), orphan_path)
    fresh = _append_new(spark, ups.join(known, on="delivery_id", how="left_semi"), log_path)
    result = {"fresh_updates": fresh, "orphan_updates": orphans, "deliveries_rewritten": 0}
    if not path_exists(spark, log_path):
        return result
    version = F.struct("updated_at", "update_id")
    logged = spark.read.parquet(log_path).dropDuplicates(["update_id"]).groupBy("delivery_id").agg(
        F.count("*").alias("_n"),
        *[F.max_by(F.struct(F.col(f).alias("v"), version.alias("ver")), F.when(F.col(f).isNotNull(), version)).alias(f"_u_{f}")
          for f in FIELDS])
    # The log and the table say what is left to do, also after a stop between the two writes.
    behind = cut_lineage(stored.select("delivery_id", PARTITION, "n_updates").distinct().join(logged, "delivery_id")
                         .where(F.col("_n") != F.col("n_updates")).drop("n_updates"))
    days = behind.select(F.col(PARTITION).alias("_day")).distinct()
    result["deliveries_rewritten"] = behind.count()
    if not result["deliveries_rewritten"]:
        return result
    merged = (stored.join(days, F.col(PARTITION).eqNullSafe(F.col("_day")), "left_semi")
              .join(behind.drop(PARTITION), "delivery_id", "left"))
    for f in FIELDS:
        newer = F.col(f"_u_{f}").isNotNull() & (
            F.col(f"{f}_version").isNull() | (F.col(f"_u_{f}.ver") > F.col(f"{f}_version")))
        merged = merged.withColumn(f, F.when(newer, F.col(f"_u_{f}.v")).otherwise(F.col(f))) \
                       .withColumn(f"{f}_version", F.when(newer, F.col(f"_u_{f}.ver")).otherwise(F.col(f"{f}_version")))
    merged = merged.withColumn("n_updates", F.coalesce(F.col("_n"), F.col("n_updates")).cast("long"))
    # Written elsewhere first: the partitions being replaced are those being read.
    rewritten = cut_lineage(merged.select(*stored.columns))
    (rewritten.hint("rebalance", PARTITION).write.option("compression", "zstd").mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(table_path))
    return result


def _append_new(spark: SparkSession, updates: DataFrame, path: str) -> int:
    """Append the updates whose id ``path`` doesn't hold yet; returns their number."""
    if path_exists(spark, path):
        updates = updates.join(spark.read.parquet(path).select("update_id"), "update_id", "left_anti").select(*updates.columns)
    new = cut_lineage(updates)
    count = new.count()
    if count:
        new.write.mode("append").parquet(path)
    return count
