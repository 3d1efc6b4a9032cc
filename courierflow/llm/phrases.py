"""Finds the phrases of each language whose words stand together more often than chance has it.

Every pack of documents is a shard that is mined on its own: it reports how often it holds each phrase
of frequent words, and whether that reaches the shard's part of the required number. A phrase that is
frequent in the whole corpus reaches it in one shard at least, so the others are dropped, and the
counts of all shards are added up for those that stay. Pairs come first, as longer phrases can only be
frequent if their pairs are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.llm.packs import byte_classes, entries, in_packs, lower_words, one_list, with_answers, written
from courierflow.operators.lineage import cut_lineage

#: The bitmap of frequent pairs has two to this power bits, 16 MB.
BITS = 27
#: Phrases end at punctuation and line ends.
PIECES = byte_classes(b" \t", b".,;:!?\n\v\f\r")
LEAST = 10
#: Percentage of a phrase's places that a longer phrase must cover to replace it.
COVERED = 50
SCALE = 1_000_000


def document_packs(docs: DataFrame) -> DataFrame:
    """Packs of tokenised documents: ``tokens`` are places in the dictionary ``langs``, ``words``, with -1 between pieces.

    ``counts`` has the places of each entry and ``sizes`` the pack's words in its language.
    """

    def build(rows: pa.Table) -> dict:
        words, text, piece = lower_words(rows["text"].combine_chunks(), PIECES)
        lang = rows["lang"].combine_chunks().dictionary_encode()
        word = words.dictionary_encode()
        of = lang.indices.to_numpy()[text].astype(np.int64) * len(word.dictionary) + word.indices.to_numpy()
        known, index, counts = np.unique(of, return_inverse=True, return_counts=True)
        tokens = np.insert(index, np.flatnonzero(np.diff(piece)) + 1, -1)
        n = max(len(word.dictionary), 1)
        sizes = np.bincount(known // n, counts, len(lang.dictionary)).astype(np.int64)
        return {"sizes": one_list(sizes[known // n]), "tokens": one_list(tokens.astype(np.int32)), "langs": one_list(lang.dictionary.take(pa.array(known // n))),
                "words": one_list(word.dictionary.take(pa.array(known % n))), "counts": one_list(counts.astype(np.int64))}

    lang = F.coalesce("lang", F.lit("und")).alias("lang")
    return in_packs(docs.select("text", lang), "tokens array<int>, langs array<string>, words array<string>, counts array<long>, sizes array<long>", build)


def numbered(packs: DataFrame, frequent: DataFrame) -> DataFrame:
    """``packs`` with only their ``frequent`` words: ``tokens`` count from 1 in the list ``ids``, 0 stands for anything else.

    ``here`` and ``everywhere`` list the number of words that the pack and the corpus have in the language of each.
    """
    listed = entries(packs, "langs", "words", "counts")
    found = (listed.join(frequent, (F.col("langs") == F.col("lang")) & (F.col("words") == F.col("word")))
             .select("key", "id", "lang_words"))

    def number(pack: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, counts, sizes = (pack[c].combine_chunks().flatten().to_numpy() for c in ("tokens", "counts", "sizes"))
        answers = answers.sort_by("at")
        at = answers["at"].to_numpy()
        short = np.zeros(len(counts) + 1, dtype=np.int32)  # the last place answers for the end of a piece, -1
        short[at] = np.arange(1, len(at) + 1)
        return pa.table({"tokens": one_list(short[tokens]), "ids": one_list(answers["id"].combine_chunks()), "here": one_list(sizes[at]),
                         "everywhere": one_list(answers["lang_words"].combine_chunks())})

    return with_answers(packs.select("pack", "tokens", "counts", "sizes"), found, number,
                        "tokens array<int>, ids array<long>, here array<long>, everywhere array<long>")


def slots(w1: np.ndarray, w2: np.ndarray) -> np.ndarray:
    """A place in a bitmap of ``2**BITS`` bits for each pair of word ids."""
    mixed = (w1.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + w2.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64)


def pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """The slots of all ``pairs``, as bytes of 0 and 1. Its size doesn't depend on the number of pairs."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(slots(batch["w1"].to_numpy(), batch["w2"].to_numpy()))], names=["slot"])

    parts = (pairs.select("w1", "w2").mapInArrow(place, "slot long").groupBy(F.shiftright("slot", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND((1 << 15) - 1)).alias("bits")))
    out = np.zeros((1 << BITS - 15, 1 << 12), dtype=np.uint8)
    for r in parts.toLocalIterator():
        out[r.part] = np.frombuffer(r.bits, dtype=np.uint8)
    return out.ravel()


def mined(packs: DataFrame, length: int, least: int, pairs: np.ndarray | None = None) -> DataFrame:
    """Phrases of ``length`` words in each of the ``numbered`` packs: ids ``w1``, ``w2``, ..., ``a`` places and ``local``.

    ``local`` says whether the pack has its share of ``least`` places. Phrases with a pair that isn't in the bitmap ``pairs``
    are left out: they can't be frequent. The bitmap may hold a few pairs too many, which costs rows but changes no result.
    """
    shared = None if pairs is None else packs.sparkSession.sparkContext.broadcast(pairs)
    names = [f"w{i + 1}" for i in range(length)]

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                tokens, ids, here, everywhere = (batch[c].slice(k, 1).flatten().to_numpy() for c in ("tokens", "ids", "here", "everywhere"))
                parts = [tokens[i:max(len(tokens) - length + 1, 0) + i] for i in range(length)]
                whole = np.flatnonzero(np.logical_and.reduce([p > 0 for p in parts]))
                parts = [p[whole].astype(np.int64) - 1 for p in parts]
                if shared is not None:
                    hits = [slots(ids[x], ids[y]) for x, y in zip(parts, parts[1:])]
                    known = np.logical_and.reduce([shared.value[h >> 3] >> (h & 7).astype(np.uint8) & 1 for h in hits]).astype(bool)
                    parts = [p[known] for p in parts]
                key = np.zeros(len(parts[0]), dtype=np.int64)
                for p in parts:
                    key = key * len(ids) + p
                key, a = np.unique(key, return_counts=True)
                w = [key // len(ids) ** (length - 1 - i) % len(ids) for i in range(length)] if len(key) else [key] * length
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*(ids[x] for x in w), a.astype(np.int64), a * everywhere[w[0]] >= least * here[w[0]])],
                                                 names=[*names, "a", "local"])

    found = packs.mapInArrow(mine, ", ".join(f"{w} long" for w in names) + ", a long, local boolean")
    return (found.groupBy(*names).agg(F.sum("a").alias("a"), F.max("local").alias("local")).where("local").where(F.col("a") >= least).drop("local"))


def collocations(docs: DataFrame, least: int = LEAST, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, best first.

    Returns ``lang`` (null: ``und``), ``rank``, ``phrase``, ``a`` (its places), ``l`` and ``r`` (those of its two parts, cut
    where the score is least), ``n`` (all words of the language) and ``score``, a million times a*a / (l*r), rounded down.
    A phrase counts from ``least`` places on, and not if a longer one covers half of its places. A null text is empty.
    Every row counts, also a repeated one. Ties in score go to the phrase with more places, then to the first by bytes.
    """
    packs = written(document_packs(docs))
    words = cut_lineage(entries(packs, "langs", "words", "counts").groupBy(F.col("langs").alias("lang"), F.col("words").alias("word"))
                        .agg(F.sum("counts").alias("f")))
    langs = words.groupBy("lang").agg(F.sum("f").alias("lang_words"))
    frequent = cut_lineage(words.where(F.col("f") >= least).join(langs, "lang").withColumn("id", F.monotonically_increasing_id() + 1))
    packs = written(numbered(packs, frequent))
    pairs = cut_lineage(mined(packs, 2, least))
    triples = cut_lineage(mined(packs, 3, least, pair_bitmap(pairs)))

    def word(i: int) -> DataFrame:
        extra = ["lang", F.col("lang_words").alias("n")] if i == 1 else []
        return frequent.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("f").alias(f"f{i}"), *extra)

    head = pairs.select("w1", "w2", F.col("a").alias("f12"))
    tail = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23"))
    longer = (triples.select(F.explode(F.array(F.struct("w1", "w2", "a"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))).alias("part"))
              .select("part.*").groupBy("w1", "w2").agg(F.max("a").alias("longer")))
    two = (pairs.join(longer, ["w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < COVERED * F.col("a"), F.lit(True)))
           .join(word(1), "w1").join(word(2), "w2")
           .select("lang", "n", "a", F.concat_ws(" ", "word1", "word2").alias("phrase"), cut("f1", "f2", 1).alias("cut")))
    three = (triples.join(head, ["w1", "w2"]).join(tail, ["w2", "w3"]).join(word(1), "w1").join(word(2).drop("f2"), "w2").join(word(3), "w3")
             .select("lang", "n", "a", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"),
                     F.least(cut("f1", "f23", 1), cut("f12", "f3", 2)).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (two.union(three).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def cut(left: str, right: str, k: int):
    """Score and parts of a phrase that is cut after ``k`` words. Products are decimals, as they may pass 64 bits."""
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("a", left, right)}
    score = F.call_function("div", wide["a"] * wide["a"] * F.lit(SCALE).cast("decimal(7,0)"), wide[left] * wide[right])
    return F.struct(score.cast("long").alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
