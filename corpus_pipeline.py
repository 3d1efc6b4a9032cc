"""From raw documents to training tokens: five stages, each written as a table and read by the next.

``run(spark, tables_dir)`` reads ``documents`` and ``labels`` and returns the tokens of the final mix.
A stage can also be run alone: ``function(spark, docs, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierflow.llm import byte_bpe, mixing, quality_rules, simhash, substring_dedup
from courierflow.llm.queries import tokenizer_ranks
from courierflow.llm.tables import read
from courierflow.operators.lineage import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    judged = quality_rules.judge(docs, read(spark, tables_dir, "labels"), docs.columns)
    return judged.where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group.

    One row stays for each id, so a document that was delivered twice goes on once. Should its texts differ, the longest stays.
    Documents with a null id all stay.
    """
    first = simhash.near_duplicates(docs.where("doc_id is not null")).where("doc_id = component_id").select("doc_id")
    deliveries = Window.partitionBy("doc_id").orderBy(F.length("text").desc(), "text")
    return (docs.join(first, "doc_id", "left_semi").select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"),
                                                           F.row_number().over(deliveries).alias("delivery"))
            .where("delivery = 1").select("row.*").union(docs.where("doc_id is null")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages out of a text that an earlier document already holds."""
    return substring_dedup.deduplicated(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes documents by source weight; one that is taken twice is in the result twice."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``n_tokens``, ``token_ids``."""
    encoded = byte_bpe.encode_documents(docs, tokenizer_ranks())
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
