"""Removes passages that an earlier document, or an earlier place of the same one, already holds.

Texts are parsed against an index of reference blocks, in the manner of a relative Lempel-Ziv parse.
Anchors (see ``repeats``) cut every text into overlapping blocks at places that depend on its words
alone, so copied text has the blocks of its original. The index knows the earliest place of every
block. A document's blocks that it holds at an earlier place join to factors, as long as they go. Where
a factor ends, or a copied passage is too short to fill a block, the document's block differs from those
of the same anchor; such blocks are compared passage by passage.

Blocks and passages are compared by 128-bit digests of their words. Anchors only choose where to
look, so words with colliding hashes cost time but no text. Each task compares its own texts first and
sends on one of each kind, which keeps very common passages from piling up.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.llm.grams import word_symbols
from courierflow.llm.repeats import Passages, anchors, covered, encoded, packed, with_spans
from courierflow.llm.tables import map_columns
from courierflow.operators.lineage import cut_lineage

WINDOW = 20
#: Shorter anchors are often shared by chance, longer ones stand closer together.
WORDS = Passages(word_symbols, WINDOW, gram=10)

STRETCHES = "doc_id long, start int, stop int, anchor long, digest binary"


class Words:
    """The words of some texts, end to end."""

    def __init__(self, texts: Iterable[bytes]):
        lists = [text.split() for text in texts]
        self.limits = np.cumsum([0, *map(len, lists)])  # of texts
        self.data = b" ".join(chain.from_iterable(lists)) + b" "
        self.begins = np.append(0, np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord(" ")) + 1)

    def digests(self, first: np.ndarray, stop: np.ndarray) -> list[bytes]:
        return [blake2b(self.data[a:b], digest_size=16).digest() for a, b in zip(self.begins[first].tolist(), self.begins[stop].tolist())]


def compare(words: Words, ids: np.ndarray, first: np.ndarray, stop: np.ndarray, anchor: np.ndarray) -> list[pa.Array]:
    """``STRETCHES`` of some texts: those that occur earlier among these, joined, and the earliest of each kind with its digest.

    Stretches come in the order of the texts. The same start in the same ``doc_id`` is one place, however often it was delivered.
    """
    digests = words.digests(first, stop)
    text = np.searchsorted(words.limits, first, "right") - 1
    doc, start, stop = ids[text], first - words.limits[text], stop - words.limits[text]
    halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
    order = np.lexsort((start, doc, halves[:, 1], halves[:, 0]))
    new = np.append(True, (halves[order[1:]] != halves[order[:-1]]).any(axis=1))[:len(order)]
    earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    again = np.sort(order[(doc[order] != doc[earliest]) | (start[order] != start[earliest])])
    begins = np.flatnonzero(np.append(True, (text[again[1:]] != text[again[:-1]]) | (start[again[1:]] > stop[again[:-1]]))[:len(again)])
    ends = np.append(begins[1:], len(again))[:len(begins)] - 1
    kept = order[new]
    return [pa.array(np.append(doc[again[begins]], doc[kept])), pa.array(np.append(start[again[begins]], start[kept]).astype(np.int32)),
            pa.array(np.append(stop[again[ends]], stop[kept]).astype(np.int32)), pa.array(np.append(np.zeros(len(begins), np.int64), anchor[kept])),
            pa.array([None] * len(begins) + [digests[k] for k in kept.tolist()], pa.binary())]


def judged(stretches: DataFrame) -> DataFrame:
    """``again``, whether a stretch occurs earlier, instead of its ``digest``. One without digest is known to."""
    alike = Window.partitionBy("digest", F.when(F.col("digest").isNull(), F.col("doc_id"))).orderBy("doc_id", "start")
    return stretches.withColumn("again", F.col("digest").isNull() | (F.rank().over(alike) > 1)).drop("digest")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Word spans (``doc_id``, ``start``, ``stop``) of ``packed`` that passages which occur earlier cover; they may overlap."""
    docs = docs.where("doc_id is not null")

    def blocks(ids: list, texts: list) -> list:
        texts = encoded(texts)
        a = anchors(texts, WORDS)
        return compare(Words(texts), np.array(ids, dtype=np.int64), a.first, a.last + WINDOW, a.value)

    def passages(ids: list, texts: list, rest: pa.Array, starts: list, stops: list) -> list:
        some = [k for k, s in enumerate(starts) if s]
        words = Words(encoded([texts[k] for k in some]))
        first = [low + np.flatnonzero(covered(high - low, starts[k], stops[k])) for k, low, high in zip(some, words.limits, words.limits[1:])]
        first = np.concatenate([np.zeros(0, dtype=np.int64), *first])
        return compare(words, np.array([ids[k] for k in some], dtype=np.int64), first, first + WINDOW, np.zeros(len(first), dtype=np.int64))

    indexed = cut_lineage(judged(map_columns(docs.select("doc_id", "text"), STRETCHES, blocks)))
    references = indexed.where("not again")
    shared = references.groupBy("anchor").agg(F.count("*").alias("blocks")).where("blocks > 1")
    # Where the passages of these blocks start, as spans.
    unsure = references.join(shared, "anchor").select("doc_id", "start", (F.col("stop") - (WINDOW - 1)).alias("stop"))
    inside = judged(map_columns(with_spans(docs, unsure), STRETCHES, passages, arrays=("rest",)))
    return indexed.where("again").union(inside.where("again")).select("doc_id", "start", "stop")


def without_repeats(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept`` and ``rest``, a struct of the ``keep`` columns.

    ``kept`` holds the remaining words, joined by single spaces; a text that loses nothing stays as
    it is, white space included. Earlier means a smaller ``doc_id``, or an earlier word of the same document.
    Passages are judged on the whole input, not on what is left of it. A null text has no words.
    Repeated rows stay repeated and count as one document; rows with the same ``doc_id`` must have the same text.
    Documents with a null ``doc_id`` have no place in that order: they stay whole and aren't compared with others.
    """
    docs = packed(docs, list(keep))

    def cut(ids: list, texts: list, rest: list, starts: list, stops: list) -> list:
        n, removed, kept = [], [], []
        for text, a, b in zip(encoded(texts), starts, stops):
            words = text.split()
            gone = covered(len(words), a, b) if a else None
            n.append(len(words))
            removed.append(int(gone.sum()) if a else 0)
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode() if a else text.decode())
        return [ids, n, removed, kept, rest]

    schema = f"doc_id long, n_words long, n_removed long, kept string, rest {docs.schema['rest'].dataType.simpleString()}"
    return map_columns(with_spans(docs, repeated_spans(docs)), schema, cut)


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and ``n_chars`` brought up to date."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = without_repeats(docs.withColumn("text", F.coalesce("text", F.lit(""))), tuple(others))
    now = {"doc_id": F.col("doc_id"), "text": F.col("kept"),
           "n_chars": F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("rest.n_chars"))}
    return cut.select(*((now[c] if c in now else F.col("rest")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))
