"""A store's delivery record as known at the moment an order is placed.

How many orders a store had finished or still had open at a time follows from three running
counts of the store: orders placed, orders delivered and seconds they took. Each order reads
them when it is placed and once more at the start of its look-back period. The counts run in
``(store, time chunk)`` partitions, and a small table of chunk totals supplies what lies before
a chunk, so a store with a large share of all orders is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.functions.columns import epoch_micros
from courierflow.operators.lineage import cut_lineage
from courierflow.operators.windows import chunk_seconds_for

DAY = 86_400_000_000


def store_record(orders: DataFrame, days: int = 7, chunk_seconds: int | None = None) -> DataFrame:
    """``n_finished``, ``mean_finished_seconds`` (of the last ``days`` days) and ``n_open`` per ``delivery_id``.

    Expects one row per delivery. Orders without an order time are left out; those without a
    delivery time, or delivered before they were placed, get a record but count in none.
    """
    placed, delivered = epoch_micros("created_at"), epoch_micros("actual_delivery_time")
    timed = cut_lineage(orders.where(F.col("created_at").isNotNull()).select(
        "delivery_id", "store_id", "created_at", placed.alias("placed"), F.when(delivered >= placed, delivered).alias("delivered")))
    seconds = chunk_seconds or chunk_seconds_for(timed, "created_at", "store_id")

    def mark(at, ask: int, n_placed, n_done, took):
        return F.struct(at.alias("at"), F.lit(ask).alias("ask"), n_placed.cast("long").alias("n_placed"),
                        n_done.cast("long").alias("n_done"), took.cast("long").alias("took"))

    zero, known = F.lit(0), F.col("delivered").isNotNull()
    marks = timed.select("delivery_id", "store_id", F.explode(F.array(
        mark(F.col("placed"), 1, known, zero, zero),
        mark(F.col("placed") - days * DAY, -1, zero, zero, zero),
        mark(F.coalesce("delivered", "placed"), 0, zero, known, F.coalesce(F.col("delivered") - F.col("placed"), zero)),
    )).alias("m")).select("delivery_id", "store_id", "m.*")
    marks = marks.withColumn("chunk", F.floor(F.col("at") / (seconds * 1_000_000)))

    counts = ["n_placed", "n_done", "took"]
    earlier = Window.partitionBy("store_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = marks.groupBy("store_id", "chunk").agg(*(F.sum(c).cast("decimal(38,0)").alias(c) for c in counts))
    totals = totals.select("store_id", "chunk", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in counts))
    sooner = Window.partitionBy("store_id", "chunk").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    read = (marks.withColumns({c: F.coalesce(F.sum(c).over(sooner), F.lit(0)) for c in counts}).where("ask != 0")
            .join(totals, ["store_id", "chunk"])
            .select("delivery_id", "ask", *((F.col(c) + F.col(f"before_{c}")).alias(c) for c in counts)))
    record = read.groupBy("delivery_id").agg(
        F.sum(F.col("ask") * F.col("n_done")).cast("long").alias("n_finished"),
        F.sum(F.col("ask") * F.col("took")).cast("double").alias("took"),
        F.sum(F.when(F.col("ask") == 1, F.col("n_placed") - F.col("n_done"))).cast("long").alias("n_open"))
    return record.select("delivery_id", "n_finished",
                         F.when(F.col("n_finished") > 0, F.col("took") / 1e6 / F.col("n_finished")).alias("mean_finished_seconds"),
                         "n_open")
