"""Fifteen-minute market load windows from the live telemetry feed, with a two-hour lateness rule.

Snapshots arrive in ``received_at`` order. A snapshot is too late when its ``observed_at`` is
more than two hours before the largest ``observed_at`` among snapshots received strictly
earlier: an event-time watermark of two hours evaluated per row. Spark's own watermark only
advances between micro-batches, which would make the result depend on how the feed is cut
into batches, so each micro-batch applies the rule exactly:

* copies of a snapshot (same id, same ``received_at``) are dropped by a stateful
  ``dropDuplicatesWithinWatermark`` whose state is evicted by a watermark on ``received_at``,
  and snapshots without a market are dropped before the lateness rule sees them;
* a tiny carried state (latest ``received_at`` and the maxima of ``observed_at`` before and at
  it) plus a within-batch prefix maximum over ``received_at`` give every row its threshold;
* kept rows are reduced to per-(market, window) partial sums, written under the batch id.

Batch outputs are overwritten by id, so a batch replayed after a failure replaces its own
output; the final windows are the sums of all batches' partials.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courierflow.functions.columns import epoch_micros, from_epoch_micros
from courierflow.operators.lineage import cut_lineage
from courierflow.streaming.ingest import limited
from courierflow.sources.tables import SNAPSHOTS_SCHEMA, path_exists

log = logging.getLogger(__name__)

WINDOW_MINUTES = 15
LATENESS_HOURS = 2
COUNTERS = {"avg_onshift": "total_onshift_dashers", "avg_busy": "total_busy_dashers",
            "avg_outstanding": "total_outstanding_orders"}


def _prefix_max_before(times: DataFrame, partitions: int) -> DataFrame:
    """For each distinct ``r`` with batch maximum ``m``: the maximum ``m`` over strictly smaller ``r``.

    Ranges of ``r`` are processed in parallel; each range adds the maximum of all earlier ranges.
    Range bounds come from a sample, so the tagged rows are materialised once and every branch
    sees the same ranges, also when a task is retried.
    """
    ranged = cut_lineage(times.repartitionByRange(partitions, "r").withColumn("_range", F.spark_partition_id()))
    range_max = ranged.groupBy("_range").agg(F.max("m").alias("_rm"))
    offsets = range_max.select("_range", F.max("_rm").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_off"))
    w = Window.partitionBy("_range").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("m").over(w))
    return local.join(F.broadcast(offsets), "_range").select(
        "r", "m", F.greatest(F.col("_local"), F.col("_off")).alias("before"))


class MarketLoadSink:
    """foreachBatch target writing per-batch partial aggregates, late counts and carried state."""

    def __init__(self, out_dir: str, partitions: int = 8):
        self.out_dir = out_dir.rstrip("/")
        self.partitions = partitions

    def _state(self, spark: SparkSession, batch_id: int):
        if not path_exists(spark, f"{self.out_dir}/state"):  # no batch committed yet
            return None
        st = spark.read.parquet(f"{self.out_dir}/state").where(F.col("batch_id") < batch_id)
        rows = st.orderBy(F.col("batch_id").desc()).limit(1).collect()
        return rows[0] if rows else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = self._state(spark, batch_id)
        r_last = prev["r_last"] if prev else None
        m_before = prev["m_before"] if prev else None
        m_at = prev["m_at"] if prev else None
        rows = batch.where(F.col("market_id").isNotNull()) \
                    .select("market_id", F.col("observed_at"), F.col("received_at"), *COUNTERS.values()) \
                    .withColumn("r", epoch_micros("received_at")).withColumn("o", epoch_micros("observed_at")).persist()
        times = rows.groupBy("r").agg(F.max("o").alias("m"))
        pref = _prefix_max_before(times, self.partitions)
        carried = F.lit(m_before).cast("long")
        if m_at is not None:
            carried = F.greatest(carried, F.when(F.col("r") > F.lit(r_last), F.lit(m_at)))
        thr = pref.select("r", F.greatest(F.col("before"), carried).alias("mx"))
        judged = rows.join(thr, "r").withColumn(
            "late", F.col("mx").isNotNull() & (F.col("o") < F.col("mx") - F.lit(LATENESS_HOURS * 3600 * 1_000_000)))
        kept = judged.where(~F.col("late"))
        width = WINDOW_MINUTES * 60 * 1_000_000
        start = from_epoch_micros(F.floor(F.col("o") / F.lit(width)) * F.lit(width)).alias("window_start")
        partial = kept.groupBy("market_id", start).agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(c).alias(f"s_{k}") for k, c in COUNTERS.items()],
            *[F.count(c).alias(f"c_{k}") for k, c in COUNTERS.items()])
        partial.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{self.out_dir}/partials/batch_id={batch_id}")
        stats = judged.agg(F.count_if("late").alias("late"), F.max("r").alias("r_new")).collect()[0]
        r_new = stats["r_new"]
        if r_new is None:
            new_state = (r_last, m_before, m_at)
        else:
            agg = rows.agg(F.max(F.when(F.col("r") == r_new, F.col("o"))).alias("at"),
                           F.max(F.when(F.col("r") < r_new, F.col("o"))).alias("before")).collect()[0]
            at = agg["at"]
            before = max([v for v in [m_before, agg["before"], m_at if (r_last is not None and r_last < r_new) else None]
                          if v is not None], default=None)
            if r_last is not None and r_last == r_new and m_at is not None:
                at = max(at, m_at)
            new_state = (r_new, before, at)
        spark.createDataFrame([(batch_id, *new_state, stats["late"])],
                              "batch_id long, r_last long, m_before long, m_at long, late bigint") \
            .write.mode("overwrite").parquet(f"{self.out_dir}/state/batch_id={batch_id}")
        log.info("market load batch %d: %d late rows", batch_id, stats["late"])
        rows.unpersist()


def start_market_load(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    stream = limited(spark.readStream.schema(SNAPSHOTS_SCHEMA), max_files_per_trigger).parquet(source_dir)
    # No watermark: it would drop snapshots that arrive long after others without counting them as late.
    unique = stream.dropDuplicates(["snapshot_id"])
    writer = unique.writeStream.foreachBatch(MarketLoadSink(out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def market_load_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final windows: the partial sums of every committed batch added up per (market, window)."""
    parts = spark.read.parquet(f"{out_dir.rstrip('/')}/partials")
    agg = parts.groupBy("market_id", "window_start").agg(
        F.sum("n").alias("n_snapshots"),
        *[F.sum(f"s_{k}").alias(f"s_{k}") for k in COUNTERS], *[F.sum(f"c_{k}").alias(f"c_{k}") for k in COUNTERS])
    return agg.select("market_id", F.col("window_start").cast("timestamp_ntz"), "n_snapshots",
                      *[F.try_divide(F.col(f"s_{k}"), F.col(f"c_{k}")).alias(k) for k in COUNTERS])


def late_rows(spark: SparkSession, out_dir: str) -> int:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/state").agg(F.sum("late")).collect()[0][0] or 0


def run_market_load(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    query = start_market_load(spark, source_dir, out_dir, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    log.info("market load: %d late rows dropped", late_rows(spark, out_dir))
    return market_load_windows(spark, out_dir)
