"""Mixing sources to target weights by weighted fair queueing.

Every document of a source waits in a shuffled queue. Its virtual finish time is the number of
words its source has sent once it's through, divided by the source's target. Documents are served
in order of that time, and the mix ends when the budget is used up. As the targets add up to the
budget, this is the case at virtual time 1, when each source has sent its target. Sources with a
target above their size send their documents a second time.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.llm.tables import WHITE_SPACE
from courierflow.operators.lineage import cut_lineage

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MOST_EPOCHS = 2
#: Pieces of each source's queue that are added up apart, so that a large source isn't one task.
LANES = 1024


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
            epochs: int = MOST_EPOCHS) -> dict[str | None, float]:
    """Words each source should send: the budget by weight, at most ``epochs`` times its size.

    Weights go to the sources in code-point order, null last. What a full source can't take is
    shared again by weight among the others until none is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: Fraction(weights[k % len(weights)]) for k, s in enumerate(order)}
    left, open_, out = Fraction(budget) * sum(sizes.values()), set(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > epochs * sizes[s]}
        if not full:
            out |= {s: left * weight[s] / total for s in open_}
            break
        out |= {s: Fraction(epochs * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return {s: float(out[s]) for s in order}


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of the whole text (null: 0)."""
    words = F.regexp_count("text", F.lit(WHITE_SPACE.replace("[", "[^")))
    return docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"))


def mix(sizes: DataFrame, seed: int = 17, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """What the mix takes of each document of ``sizes`` (``doc_id``, ``source``, ``size``).

    Adds ``source_size``, ``target``, ``taken`` (words, repeats counted; the document being sent as
    the budget ends counts in part) and ``finish``, the virtual time at which its first copy is
    through. The result is range-sorted by that time. Documents without words take 0 words at the
    time of their place. The shuffle is a hash of ``doc_id`` and ``seed``: reruns agree, and
    repeated rows queue one after the other. Targets are worked out on the driver, from one number
    for each source.
    """
    sizes = cut_lineage(sizes.withColumn("place", F.xxhash64("doc_id", F.lit(seed))))
    lane = F.shiftrightunsigned("place", 64 - (LANES.bit_length() - 1)).cast("int")
    lanes = sizes.groupBy("source", lane.alias("lane")).agg(F.sum("size").alias("lane_size"))
    totals = {r["source"]: r["n"] for r in lanes.groupBy("source").agg(F.sum("lane_size").alias("n")).collect()}
    share = sizes.sparkSession.createDataFrame(
        [(s, totals[s], t) for s, t in targets(totals, weights, budget).items()], "source string, source_size long, target double")
    earlier = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    begins = (lanes.withColumn("begin", F.coalesce(F.sum("lane_size").over(earlier), F.lit(0)))
              .join(share, lanes["source"].eqNullSafe(share["source"]))
              .select(lanes["source"].alias("of"), F.col("lane").alias("in"), "begin", "source_size", "target"))
    queue = Window.partitionBy("source", "lane").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    sent = (sizes.withColumn("lane", lane).withColumn("through", F.sum("size").over(queue))
            .join(begins, F.col("source").eqNullSafe(F.col("of")) & (F.col("lane") == F.col("in")))
            .withColumn("through", F.col("through") + F.col("begin")))
    taken = sum((F.greatest(F.lit(0), F.least(F.col("size"), F.floor(F.col("target")) - epoch * F.col("source_size")
                                              - F.col("through") + F.col("size"))) for epoch in range(MOST_EPOCHS)), F.lit(0))
    return (sent.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"),
                        F.coalesce(F.try_divide(F.col("through"), "target"), F.lit(0.0)).alias("finish"))
            .orderBy("finish", "doc_id"))


def mixed_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` that the mix takes, a row for each time that it takes one.

    Only whole documents go on: the one being sent as the budget ends counts if at least half of it
    was taken. ``doc_id`` must not repeat. Columns stay as they are. Documents with a null ``doc_id``
    can't be queued: each is taken once, besides the mix.
    """
    taken = mix(sized(docs.where("doc_id is not null")), seed).select(F.col("doc_id").alias("taken_id"), F.when(
        F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int").alias("times")).where("times > 0")
    copies = taken.select("taken_id", F.explode(F.sequence(F.lit(1), "times")).alias("copy"))
    return (docs.join(copies, docs["doc_id"] == copies["taken_id"]).select(*(docs[f"`{c}`"] for c in docs.columns))
            .union(docs.where("doc_id is null")))
