"""Keeps the longest log of each conversation and renders it for training.

Chat services log a conversation again after every turn, so a log is often the beginning of a
longer one. Hashes of all beginnings tell which logs those are. Everything here is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def without_markers(text: Column) -> Column:
    """Parts the brackets of markers that a text itself holds (``< |im_end| >``), so that it can't end its turn or begin another."""
    return F.regexp_replace(text, r"<(\|im_(?:start|end)\|)>", "< $1 >")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their ``place`` in the conversation and ``beginning``, a hash of all turns so far.

    Each turn's hash holds its place, so the hashes of a beginning can be combined by exclusive or
    as a running aggregate. Two of them together make chance equality negligible.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = turns.select("conv_id", "turn", "role", "text").distinct().withColumn("place", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    # Nulls don't enter a hash, so their presence does.
    parts = ["place", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    return placed.withColumn("beginning", F.struct(*(
        F.bit_xor(F.xxhash64(F.lit(salt), *parts)).over(so_far).alias(f"h{salt}") for salt in (1, 2))))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``text`` of each conversation that isn't the beginning of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Of equal conversations the one with the
    smallest ``conv_id`` stays. Repeated rows count once, also two equal turns that both lack a number. Turns without a number come last; turns
    with the same number are ordered by role and text. A null role is rendered as ``unknown``, a
    null text as an empty one. Turn markers inside a role or text are parted by spaces. Turns with a null ``conv_id`` make up one conversation.
    """
    numbered = numbered_turns(turns)
    last = F.struct("place", "beginning")
    whole = numbered.groupBy("conv_id").agg(F.max_by("beginning", "place").alias("beginning"), F.max("place").alias("place"))
    distinct = whole.groupBy("place", "beginning").agg(F.min("conv_id").alias("conv_id"))
    begun = numbered.withColumn("more", F.lead("place").over(Window.partitionBy("conv_id").orderBy("place"))).where("more is not null")
    longest = distinct.join(begun.select(last.alias("key")).distinct(), last == F.col("key"), "left_anti")
    line = F.concat(F.lit(OPEN), without_markers(F.coalesce("role", F.lit("unknown"))), F.lit("\n"),
                    without_markers(F.coalesce("text", F.lit(""))), F.lit(CLOSE + "\n"))
    return (numbered.join(longest.select(F.col("conv_id").alias("kept_id")), F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi")
            .groupBy("conv_id").agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
            .select("conv_id", "n_turns", F.array_join("lines.line", "").alias("text")))
