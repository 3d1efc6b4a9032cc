"""Connected components of a link table that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.operators.lineage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node that has a link.

    Each round hangs a node's neighbours on the smallest of them, first the larger neighbours and
    then the smaller ones, until every link leads to a root. Rounds grow with the logarithm of
    the component size. The minimum is taken by a partial aggregate, so a node with very many
    links is no burden to one task. Null ends and links to oneself are ignored.
    """
    a, b = links.columns[:2]
    now = cut_lineage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                      .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    state = _state(now)
    while state[0]:
        both = now.union(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = (_with_least(both).where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                  .distinct())
        smaller = _with_least(larger)
        now = cut_lineage(smaller.select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")),
            F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("link"))
            .select("link.*").where("node <> root").distinct())
        before, state = state, _state(now)
        if state == before:
            break
    return now


def _with_least(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("least", "node"))
    return links.join(least, "node")


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    digest = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())
