"""The corpus jobs over a tables folder: each applies one operator to its whole table and digests its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.llm import (byte_bpe, chats, filter_audit, licenses, mixing, nearest, phrases, quality_rules,
                             simhash, substring_dedup, suffix_dedup)
from courierflow.llm.tables import WHITE_SPACE, read

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_digests(read(spark, tables_dir, "documents"), tokenizer_ranks())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and duplicate class of every document."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    judged = quality_rules.judge(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), ["doc_id"])
    return judged.select("row.doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that the mix takes."""
    return mixing.mix(mixing.sized(read(spark, tables_dir, "documents"))).drop("source")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document an earlier passage repeats, and a digest of the rest."""
    found = substring_dedup.without_repeats(read(spark, tables_dir, "documents"))
    words = F.trim(F.regexp_replace("kept", WHITE_SPACE, " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document the corpus holds elsewhere too, byte by byte, and a digest of the rest."""
    found = suffix_dedup.without_repeated_strings(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return licenses.license_labels(read(spark, tables_dir, "documents"))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation's longest log, rendered for training."""
    return chats.longest_conversations(read(spark, tables_dir, "conversations"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector."""
    vectors = nearest.scaled(read(spark, tables_dir, "embeddings"), "embedding")
    return nearest.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.collocations(read(spark, tables_dir, "documents"))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove in every order."""
    return filter_audit.audit(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
