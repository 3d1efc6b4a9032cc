"""Near-duplicate documents by SimHash fingerprints, compared as vertical bit planes.

Fingerprints within a few differing bits must agree in some of their bit blocks, so each distinct
fingerprint is dealt out once for every choice of blocks that can agree. Fingerprints that meet
are held as bit planes: one wide integer per bit position, one column per fingerprint. A
comparison adds the planes' differences in carry-save counters, for all columns at once, and
stops when every column is beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm.components import connected_components
from courierflow.llm.tables import map_columns
from courierflow.operators.lineage import cut_lineage

BITS = 64
#: Most fingerprints compared in one place; larger groups are cut into slices, and each pair of slices is compared.
SLICE = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    hashes = np.array([xxh64_intdigest(g, 42) for g in grams], dtype="<u8")
    set_in = np.zeros(BITS, dtype=np.int64)
    for a in range(0, len(hashes), 65536):
        part = hashes[a:a + 65536]
        set_in += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every whole text."""

    def run(ids: list, texts: list) -> list:
        return [ids, np_long([fingerprint(t, shingle) for t in texts])]

    return map_columns(docs.select("doc_id", "text"), "doc_id long, fingerprint long", run)


def np_long(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, dtype=np.uint64).view(np.int64))


class BitPlanes:
    """Fingerprints stored vertically, for distances to many of them at once."""

    def __init__(self, prints: list[int]):
        self.all = (1 << len(prints)) - 1
        columns = np.array(prints, dtype="<u8").view(np.uint8).reshape(-1, 8)
        planes = np.packbits(np.unpackbits(columns, axis=1, bitorder="little").T, axis=1, bitorder="little")
        self.planes = [int.from_bytes(p.tobytes(), "little") for p in planes]

    def within(self, print_: int, radius: int) -> int:
        """The columns at most ``radius`` bits from ``print_``, as a set of bits."""
        # Carry-save counters: each holds one bit of every column's count, begun so that radius + 1 overflows.
        start = (1 << radius.bit_length()) - 1 - radius
        counters = [self.all if start >> k & 1 else 0 for k in range(radius.bit_length())]
        beyond = 0
        for k, plane in enumerate(self.planes):
            carry = plane ^ self.all if print_ >> k & 1 else plane
            for c, counter in enumerate(counters):
                counters[c], carry = counter ^ carry, counter & carry
                if not carry:
                    break
            if carry:
                beyond |= carry
                if beyond == self.all:
                    return 0
        return self.all & ~beyond


def stars(prints: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join each connected group of ``prints`` to its first member: no pair is repeated."""
    planes = BitPlanes(prints)
    left = planes.all
    for first in range(len(prints)):
        if not left >> first & 1:
            continue
        left &= ~(1 << first)
        reached = [first]
        while reached:
            new = planes.within(prints[reached.pop()], radius) & left
            left &= ~new
            while new:
                k = (new & -new).bit_length() - 1
                new &= new - 1
                reached.append(k)
                yield prints[k], prints[first]


def near_links(prints: DataFrame, radius: int = 3, blocks: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct ``fingerprint`` values at most ``radius`` bits apart.

    The links connect exactly what all such pairs would connect, without listing those pairs.
    A group of more than ``SLICE`` fingerprints is cut into slices compared two by two in tasks
    of their own.
    """
    blocks = blocks or radius + 2
    edges = [round(k * BITS / blocks) for k in range(blocks + 1)]
    masks = [sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = prints.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
        for k, m in enumerate(signed)))).alias("key"))
    crowded = (keyed.groupBy("key").count().where(F.col("count") > SLICE)
               .select("key", F.ceil(F.col("count") / SLICE).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    met = (keyed.join(crowded, "key", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
           .withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
           .select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group")))
    together = met.repartition("group").sortWithinPartitions("group").select("group", "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches):
            found = list(stars(run.astype(np.uint64).tolist(), radius))
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([np_long(list(a)), np_long(list(b))], names=["a", "b"])

    return together.mapInArrow(compare, "a long, b long")


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The second column's values for each run of two or more equal values in the first."""
    kept = (np.array([], dtype=np.int64), np.array([], dtype=np.int64))
    for batch in batches:
        group, value = (np.concatenate([k, c.to_numpy()]) for k, c in zip(kept, batch.columns))
        starts = np.concatenate([[0], np.flatnonzero(group[1:] != group[:-1]) + 1])
        if len(starts) > 1:
            sizes = np.diff(starts)
            for k in np.flatnonzero(sizes > 1):
                yield value[starts[k]:starts[k + 1]]
            group, value = group[starts[-1]:], value[starts[-1]:]
        kept = (group, value)
    if len(kept[0]) > 1:
        yield kept[1]


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    Two documents link when their fingerprints differ in at most ``radius`` bits. Texts without
    words (null and empty ones too) have fingerprint 0 and link like any others. Repeated rows
    stay repeated.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct.select("fingerprint"), radius))
    classes = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    first = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = cut_lineage(classes.join(first, "root").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
