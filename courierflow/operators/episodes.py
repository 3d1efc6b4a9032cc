"""Episodes of courier shortage, and how long orders took that were placed during one.

An episode is a run of snapshots that all show more open orders than couriers. Runs are numbered by
counting their first snapshots in time order. The count runs in ``(market, time chunk)`` partitions,
and a small table of chunk totals adds what lies before a chunk, so a busy market is spread over
many tasks. Orders find the latest episode before them in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierflow.operators.lineage import cut_lineage
from courierflow.operators.windows import CHUNK, HALO, chunk_of, chunk_seconds_for, with_row_halo


def earlier_chunks(df: DataFrame, market: str, found: Column, name: str) -> DataFrame:
    """``market``, chunk and ``found``, an aggregate over the rows of all its earlier chunks that can be applied twice."""
    earlier = Window.partitionBy(market).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    each = df.groupBy(market, CHUNK).agg(found.alias(name))
    again = F.max(name) if dict(each.dtypes)[name].startswith("struct") else F.sum(name)
    return each.select(market, CHUNK, again.over(earlier).alias(name))


def shortage_episodes(snapshots: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """One row per episode: ``first_snapshot_id``, ``market_id``, ``started_at``, ``ended_at``, ``n_snapshots``, ``largest_shortfall``.

    Expects ``snapshot_id``, ``market_id``, ``observed_at`` and ``shortfall``, one row per snapshot
    and none of them null. A market is short while its shortfall is above 0. An episode ends with
    the market's next snapshot, or with its own last one if none follows.
    """
    snapshots = cut_lineage(snapshots.select("snapshot_id", "market_id", "observed_at", "shortfall"))
    seconds = chunk_seconds or chunk_seconds_for(snapshots, "observed_at", "market_id")
    short = F.col("shortfall") > 0
    in_order = Window.partitionBy("market_id", CHUNK).orderBy("observed_at", "snapshot_id")
    begins = short & ~F.coalesce(F.lag(short).over(in_order), F.lit(False))
    marked = with_row_halo(snapshots, "market_id", "observed_at", "snapshot_id", 1, seconds).withColumn("begins", begins.cast("long")).where(~F.col(HALO))
    before = earlier_chunks(marked, "market_id", F.sum("begins"), "begun")
    number = F.coalesce("begun", F.lit(0)) + F.sum("begins").over(in_order)
    numbered = marked.join(before, ["market_id", CHUNK]).withColumn("number", number).where("number > 0")
    # After its run, an episode's number also stands on the snapshots up to the next episode.
    runs = numbered.groupBy("market_id", "number").agg(
        F.min(F.when(short, F.struct("observed_at", "snapshot_id"))).alias("first"),
        F.coalesce(F.min(F.when(~short, F.col("observed_at"))), F.max("observed_at")).alias("ended_at"),
        F.count_if(short).alias("n_snapshots"), F.max("shortfall").alias("largest_shortfall"))
    return runs.select(F.col("first.snapshot_id").alias("first_snapshot_id"), "market_id", F.col("first.observed_at").alias("started_at"),
                       "ended_at", "n_snapshots", "largest_shortfall")


def with_order_delays(episodes: DataFrame, orders: DataFrame, seconds_column: str, chunk_seconds: int | None = None) -> DataFrame:
    """Adds ``n_orders``, placed from an episode's start until before its end, and ``extra_seconds``.

    ``extra_seconds`` is how much longer these orders took on average than the market's orders outside
    all episodes; null if either kind is missing. ``orders`` has ``market_id``, ``created_at`` and ``seconds_column``.
    """
    episodes, orders = cut_lineage(episodes), cut_lineage(orders.select("market_id", "created_at", seconds_column))
    seconds = chunk_seconds or chunk_seconds_for(orders, "created_at", "market_id")
    episode = F.struct("started_at", "ended_at", "first_snapshot_id")
    placed = orders.select("market_id", F.col("created_at").alias("at"), F.col(seconds_column).alias("seconds"))
    marks = (placed.unionByName(episodes.select("market_id", F.col("started_at").alias("at"), episode.alias("episode")), allowMissingColumns=True)
             .withColumn(CHUNK, chunk_of("at", seconds)))
    before = earlier_chunks(marks, "market_id", F.max("episode"), "previous")
    so_far = Window.partitionBy("market_id", CHUNK).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = (marks.withColumn("latest", F.max("episode").over(so_far)).where("episode is null").join(before, ["market_id", CHUNK])
              .withColumn("latest", F.coalesce("latest", "previous")))
    during = F.when(F.col("at") < F.col("latest.ended_at"), F.col("latest.first_snapshot_id"))
    took = cut_lineage(latest.groupBy("market_id", during.alias("first_snapshot_id")).agg(F.count("*").alias("n_orders"), F.avg("seconds").alias("mean")))
    usual = took.where("first_snapshot_id is null").select("market_id", F.col("mean").alias("usual"))
    return (episodes.join(took.drop("market_id"), "first_snapshot_id", "left").join(usual, "market_id", "left")
            .select(*episodes.columns, F.coalesce("n_orders", F.lit(0)).alias("n_orders"), (F.col("mean") - F.col("usual")).alias("extra_seconds")))
