"""How document filters act on each other: what each removes at every place in every order.

Documents are first counted by the set of filters they fail, which leaves at most 32 cells for a part
of the corpus. A recursive query then walks all orders on these cells, so it doesn't grow with the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.llm.tables import WHITE_SPACE, bind
from courierflow.operators.lineage import cut_lineage

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures() -> dict[str, Column]:
    """Filters that a text fails by itself: few words, repeated words, capitals, symbols."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {"A": F.col("n_words") < 200, "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
            "C": 100 * capitals > 3 * F.length(text), "D": text.rlike(r"[#$%&*|]"),
            "words": bind(words, lambda w: F.struct(F.size(w).alias("n_words"), F.size(F.array_distinct(w)).alias("n_distinct")))}


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask`` (bit i: the i-th filter fails), and how many documents, good and toxic ones are like that.

    Filter E fails for a text that a document with a smaller ``doc_id`` has too. Documents are counted by text before they are
    compared, so a text with very many copies is a few rows by then. These rows are written once, as reading the texts is most of the work.
    """
    fails = text_failures()
    alone = reduce(lambda a, b: a + b, (F.when(fails[c], 1 << i).otherwise(0) for i, c in enumerate("ABCD")))
    narrow = (docs.select("doc_id", "lang", "text", fails["words"].alias("words")).select("doc_id", "lang", "text", "words.*")
              .select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), alone.alias("alone"),
                      F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"))
              .groupBy("doc_id", "part", "alone", "digest").count())
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(*(
        F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))))
    copies = cut_lineage(narrow.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
                         .groupBy("part", "alone", "digest", "good", "toxic", F.isnull("doc_id").alias("no_id"))
                         .agg(F.sum("count").alias("n"), F.min(F.struct("doc_id", "count")).alias("first")))
    smallest = copies.where("not no_id").groupBy("digest").agg(F.min("first.doc_id").alias("smallest"))
    kept = F.when(F.col("no_id"), F.col("n")).when(F.col("first.doc_id") == F.col("smallest"), F.col("first.count")).otherwise(0)
    split = copies.join(smallest, "digest", "left").select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("alone").alias("mask"), kept.alias("n")), F.struct((F.col("alone") + 16).alias("mask"), (F.col("n") - kept).alias("n")))).alias("cell"))
    return (split.select("part", "good", "toxic", "cell.*").groupBy("part", "mask")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


#: Walks all filter orders. Each level extends every order by an unused filter and says what that filter does to each mask;
#: ``applied`` has the bits of the filters before it. Parts join the masks of each level afterwards, so their number isn't limited.
ORDERS = """
with recursive filters(letter, letter_bit) as (values ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16)),
steps(mask, filter_order, step, applied, bit) as (
    select cast(id as int), cast('' as string), 0, 0, 0 from range(32)
    union all
    select mask, concat(filter_order, letter), step + 1, applied | bit, letter_bit
    from steps join filters on instr(filter_order, letter) = 0
),
prefixes as (
    select part, filter_order as prefix, step, bit,
           sum(if(mask & (applied | bit) = 0, n, 0)) as kept,
           sum(if(mask & bit <> 0 and mask & applied = 0, n, 0)) as removed,
           sum(if(mask & bit <> 0 and mask & applied <> 0, n, 0)) as redundant,
           sum(if(mask = bit, n, 0)) as unique_fails,
           sum(if(mask & bit <> 0 and mask & applied = 0, good, 0)) as good_lost,
           sum(if(mask & bit <> 0 and mask & applied = 0, toxic, 0)) as toxic_lost
    from steps join {cells} cells using (mask) where step > 0 group by part, filter_order, step, bit
),
whole as (select filter_order, substring(filter_order, 1, id) as prefix from steps, range(1, 6) where step = 5 and mask = 0),
orders as (select * from prefixes join whole using (prefix))
select part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) over (partition by part, bit) as shapley
from orders
"""


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part, order of the five filters and step: documents kept, removed and failing without effect.

    ``removed`` are those that the step's filter takes out, ``redundant`` those that fail it but went before, ``unique_fails``
    those that fail no other. ``good_lost`` and ``toxic_lost`` count removed documents by label, and ``shapley`` adds up
    what the filter removes over all orders. Parts are languages; a null one is the empty string. A null text is empty.
    Repeated rows count as often as they occur, and the copies of one ``doc_id`` don't make each other fail. Documents with a null
    ``doc_id`` fail no comparison and cause none. Without documents there is no row.
    """
    return docs.sparkSession.sql(ORDERS, cells=cut_lineage(failure_cells(docs, labels)))
