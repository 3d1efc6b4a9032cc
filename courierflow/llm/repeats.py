"""Passages that occur more than once, found over a whole corpus without comparing documents in pairs.

A passage of ``window`` symbols is named by its anchor: the run of ``gram`` symbols in it with the
least hash. Equal passages have equal anchors at equal places, so only passages whose anchor occurs
twice in the corpus are looked at further, and those meet by anchor. An anchor that stands in very
many places (a phrase of a widely copied notice, say) doesn't gather its passages in one task:
they're dealt out and counted passage by passage instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm.grams import inside, run_hashes, sliding_least
from courierflow.llm.tables import map_columns
from courierflow.operators.lineage import cut_lineage

#: Most blocks of an anchor that one task gathers (some 20 MB). Beyond it, passages are dealt out one by one.
CROWDED = 50_000
#: Bytes of blocks that a task compares at a time.
AT_ONCE = 16_000_000

#: Hashes of the passages in each block of a batch, end to end, and their number.
Hashes = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Passages:
    """What counts as a passage: ``window`` symbols, with anchors of ``gram`` symbols."""

    symbols: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    window: int
    gram: int


@dataclass
class Anchors:
    """The anchors of a slice of documents laid end to end, with the passages that each one names."""

    symbols: np.ndarray
    begins: np.ndarray  # of documents
    doc: np.ndarray
    place: np.ndarray
    value: np.ndarray
    first: np.ndarray  # passage
    last: np.ndarray


def anchors(texts: list[bytes], kind: Passages) -> Anchors:
    symbols, lengths = kind.symbols(texts)
    begins = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    starts = inside(lengths, kind.window)
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return Anchors(symbols, begins, none, none, none, none, none)
    values, places = sliding_least(run_hashes(symbols, kind.gram), kind.window - kind.gram + 1)
    values, places = values[starts], places[starts]
    new = np.flatnonzero(np.diff(places, prepend=-1))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    return Anchors(symbols, begins, np.searchsorted(begins, first, "right") - 1, places[new], values[new].view(np.int64), first, last)


def encoded(texts: list[str | None]) -> list[bytes]:
    return [(t or "").encode() for t in texts]


def repeated_anchors(docs: DataFrame, kind: Passages) -> DataFrame:
    """``doc_id`` with its anchors that occur again, in ``shared`` or, from ``CROWDED`` places on, ``crowded``."""

    def find(ids: list, texts: list) -> list:
        a = anchors(encoded(texts), kind)
        order = np.lexsort((a.value, a.doc))
        doc, value = a.doc[order], a.value[order]
        new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])])[:len(doc)])
        count = np.diff(np.append(new, len(doc)))
        return [pa.array(np.array(ids, dtype=np.int64)[doc[new]]), pa.array(value[new]), pa.array(count)]

    # Written once, as it's read both to count anchors and to find their documents.
    found = cut_lineage(map_columns(docs.select("doc_id", "text"), "doc_id long, anchor long, n long", find))
    repeated = found.groupBy("anchor").agg(F.sum("n").alias("places")).where("places > 1")
    crowded = F.col("places") >= CROWDED
    return (found.join(repeated, "anchor").groupBy("doc_id")
            .agg(F.collect_list(F.when(~crowded, F.col("anchor"))).alias("shared"), F.collect_list(F.when(crowded, F.col("anchor"))).alias("crowded")))


def packed(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``doc_id``, ``text`` and ``rest``, a struct of the ``keep`` columns.

    All later steps read these three columns, so the texts are shuffled once for all of them.
    """
    rest = F.struct(*(F.col(f"`{c}`") for c in keep)) if keep else F.lit(0)
    return docs.select("doc_id", "text", rest.alias("rest"))


def chosen(a: Anchors, lists: list[list[int] | None]) -> np.ndarray:
    """Indexes of the anchors whose value is in any of ``lists``."""
    wanted = [np.array(x, dtype=np.int64) for x in lists if x]
    return np.flatnonzero(np.isin(a.value, np.concatenate(wanted))) if wanted else np.zeros(0, dtype=np.int64)


def blocks(docs: DataFrame, kind: Passages, block_type: str, build: Callable[[Anchors, np.ndarray], pa.Array]) -> DataFrame:
    """A row for each repeated anchor's passages in each document of ``packed``.

    Columns: ``deal``, ``anchor``, ``crowded``, ``doc_id``, ``start`` (of the first passage) and
    ``block``, made by ``build`` from the anchors with the given indexes. Rows are partitioned by
    ``deal``: those of an anchor come together unless it's crowded. Documents without an id have none.
    """
    docs = docs.where("doc_id is not null")

    def cut(ids: list, texts: list, rest: list, shared: list, crowded: list) -> list:
        a = anchors(encoded(texts), kind)
        many = np.isin(np.arange(len(a.value)), chosen(a, crowded))
        picked = np.union1d(chosen(a, shared), np.flatnonzero(many))
        doc, many = a.doc[picked], many[picked]
        doc_ids = np.array(ids, dtype=np.int64)[doc]
        return [np.where(many, doc_ids, a.value[picked]), a.value[picked], many, doc_ids,
                (a.first[picked] - a.begins[doc]).astype(np.int32), build(a, picked)]

    # No filter for documents without repeated anchors: it would change the shuffle of the texts,
    # which could then not be used again by ``with_spans``.
    marked = docs.join(repeated_anchors(docs, kind).hint("merge"), "doc_id", "left")
    schema = f"deal long, anchor long, crowded boolean, doc_id long, start int, block {block_type}"
    return map_columns(marked, schema, cut).repartition("deal")


@dataclass
class Found:
    """Passages of some blocks: which of them repeat among these, and one of each kind."""

    doc: np.ndarray
    start: np.ndarray
    block: np.ndarray
    passage: np.ndarray
    again: np.ndarray
    earliest: np.ndarray

    def spans(self, window: int) -> list[pa.Array]:
        """Documents, starts and stops of what ``again`` covers.

        The passages of a block all hold its anchor, so those that repeat cover a single span.
        """
        hit = np.flatnonzero(self.again)
        begins = np.flatnonzero(np.diff(self.block[hit], prepend=-1))
        ends = np.append(begins[1:], len(hit))[:len(begins)] - 1
        return [pa.array(self.doc[hit[begins]]), pa.array(self.start[hit[begins]].astype(np.int32)),
                pa.array((self.start[hit[ends]] + window).astype(np.int32))]


def compare(table: pa.Table, hashes: Hashes, spare_first: bool) -> Found:
    """Compares all passages of the blocks in ``table``. ``spare_first``: the earliest isn't a repeat.

    A document that was delivered twice doesn't repeat itself: the same start in the same ``doc_id`` is one place.
    """
    batch = table.combine_chunks().to_batches()[0]
    passage, counts = hashes(batch)
    block = np.repeat(np.arange(len(counts)), counts)
    doc = batch["doc_id"].to_numpy()[block]
    start = batch["start"].to_numpy()[block] + np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
    order = np.lexsort((start, doc, passage))
    one, next_ = order[:-1], order[1:]
    kind, place = np.ones(len(order), dtype=bool), np.ones(len(order), dtype=bool)  # where a new one begins
    kind[1:] = passage[next_] != passage[one]
    place[1:] = kind[1:] | (doc[next_] != doc[one]) | (start[next_] != start[one])
    number, begins = np.cumsum(place), np.flatnonzero(kind)
    sizes = np.diff(np.append(begins, len(order)))
    again, earliest = np.zeros(len(order), dtype=bool), np.zeros(len(order), dtype=bool)
    last = number if spare_first else np.repeat(number[begins + sizes - 1], sizes)
    again[order] = last > np.repeat(number[begins], sizes)
    earliest[order] = kind
    return Found(doc, start, block, passage, again, earliest)


def crowded_spans(dealt: DataFrame, kind: Passages, hashes: Hashes, *, spare_first: bool) -> DataFrame:
    """Spans (``doc_id``, ``start``, ``stop``) of repeated passages with crowded anchors.

    Each task compares its own blocks first. Of every passage that it holds, only the earliest goes
    on, as a row of its own, to be compared with those of other tasks. However often a passage
    occurs, it gives a task of the next step no more rows than there were tasks.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches, lambda batch: batch["crowded"]):
            found = compare(table, hashes, spare_first)
            doc, start, stop = found.spans(kind.window)
            one = found.earliest
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([doc, pa.array(found.doc[one])]), pa.concat_arrays([start, pa.array(found.start[one].astype(np.int32))]),
                 pa.concat_arrays([stop, pa.array((found.start[one] + kind.window).astype(np.int32))]),
                 pa.concat_arrays([pa.nulls(len(doc), pa.int64()), pa.array(found.passage[one])])], names=["doc_id", "start", "stop", "passage"])

    rows = dealt.mapInArrow(combine, "doc_id long, start int, stop int, passage long")
    place = F.struct("doc_id", "start")
    known = (rows.where("passage is not null").groupBy("passage").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
             .where("earliest <> latest"))
    again = rows.join(known, "passage")
    if spare_first:
        again = again.where(place != F.col("earliest"))
    return rows.where("passage is null").select("doc_id", "start", "stop").union(again.select("doc_id", "start", "stop"))


def gathered(batches: Iterator[pa.RecordBatch], wanted: Callable[[pa.RecordBatch], pa.Array], whole: str | None = None) -> Iterator[pa.Table]:
    """Tables of some ``AT_ONCE`` bytes from the wanted rows; rows sorted by ``whole`` aren't parted where it's equal."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        part = batch.filter(wanted(batch))
        waiting.append(part)
        size += part.nbytes
        if size >= AT_ONCE:
            table = pa.Table.from_batches(waiting)
            values = table[whole].to_numpy() if whole else None
            end = int(np.searchsorted(values, values[-1])) if whole else len(table)
            if end:
                yield table.slice(0, end)
            waiting = table.slice(end).to_batches()
            size = sum(b.nbytes for b in waiting) if end else 0
    if sum(map(len, waiting)):
        yield pa.Table.from_batches(waiting)


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Every document of ``packed``, with the lists ``starts`` and ``stops`` of its spans (null without any)."""
    lists = spans.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    found = docs.where("doc_id is not null").join(lists.hint("merge"), "doc_id", "left")
    return found.unionByName(docs.where("doc_id is null"), allowMissingColumns=True)


def covered(length: int, starts: list[int] | None, stops: list[int] | None) -> np.ndarray:
    """Which of ``length`` symbols lie in a span."""
    steps = np.zeros(length + 1, dtype=np.int64)
    np.add.at(steps, starts or [], 1)
    np.add.at(steps, stops or [], -1)
    return np.cumsum(steps[:-1]) > 0
