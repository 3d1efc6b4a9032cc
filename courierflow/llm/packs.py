"""Texts as numbers: packs of documents, each with a dictionary of the words that occur in it.

A pack holds some megabytes of text as indexes into its own dictionary. To learn something about
its words from the whole corpus, only the dictionaries are shuffled, not the running text: they
are joined with a table of words, and what is found comes back to the pack.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm.tables import slices
from courierflow.operators.lineage import cut_lineage

#: Bytes of text in a pack, as far as single texts allow.
PACK = 4_000_000
#: Bits for the place in a pack's dictionary, in the key of an entry.
PLACE = 26

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_classes(spaces: bytes, breaks: bytes = b"") -> np.ndarray:
    """For every byte: 0 in words, 1 between words, 2 between pieces of text."""
    classes = np.zeros(256, dtype=np.uint8)
    classes[list(spaces)] = 1
    classes[list(breaks)] = 2
    return classes


def lower_words(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of ``texts`` with A-Z in lower case, the text of each and the piece of each.

    Pieces are numbered through all texts. A null text has no words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    limits = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[limits[0]:limits[-1]]
    limits = limits - limits[0]
    kind = classes[data]
    inside = kind == 0
    new_text = np.zeros(len(data) + 1, dtype=bool)
    new_text[limits] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | new_text[:-1]))
    lengths = np.diff(np.append(np.cumsum(inside)[starts] - 1, np.count_nonzero(inside))) if len(starts) else np.zeros(0, np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])])
    piece = np.cumsum((kind == 2) | new_text[:-1])[starts]
    return words, np.searchsorted(limits, starts, "right") - 1, piece


def one_list(values: pa.Array | np.ndarray) -> pa.Array:
    """``values`` as the only element of a list column."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def in_packs(df: DataFrame, schema: str, build: Callable[[pa.Table], dict], *, size: int = PACK) -> DataFrame:
    """A row for about every ``size`` bytes of ``df``: ``pack``, a new id, and the columns that ``build`` returns.

    The ids tell packs of one run apart, so write the result before reading it twice.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(f"pack long, {schema}"))

    def row(waiting: list[pa.RecordBatch], ids: Iterator[int]) -> pa.RecordBatch:
        columns = build(pa.Table.from_batches(waiting).combine_chunks()) | {"pack": pa.array([next(ids)])}
        return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in target], schema=target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = count(TaskContext.get().partitionId() << 16)
        waiting, held = [], 0
        for batch in batches:
            for part in slices(batch, size):
                if waiting and held + part.nbytes > size:
                    yield row(waiting, ids)
                    waiting, held = [], 0
                waiting.append(part)
                held += part.nbytes
        if waiting:
            yield row(waiting, ids)

    return df.mapInArrow(run, f"pack long, {schema}")


def written(packs: DataFrame) -> DataFrame:
    """``packs`` as a table whose row groups hold few of them.

    Writers and readers keep a whole row group in memory. By default a writer first looks at its size after a
    hundred rows, which for packs is most of a gigabyte.
    """
    return cut_lineage(packs, **{"parquet.block.size": 2 * PACK, "parquet.page.size.row.check.min": 1, "compression": "zstd"})


def with_answers(packs: DataFrame, found: DataFrame, finish: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``finish(pack, answers)`` for every pack with the rows of ``found`` whose ``key`` is that of one of its entries.

    The answers have the entry's place ``at`` instead of its key.
    """
    answers = found.select(F.shiftright("key", PLACE).alias("of"), F.col("key").bitwiseAND((1 << PLACE) - 1).cast("int").alias("at"), *(
        c for c in found.columns if c != "key"))
    return packs.groupBy("pack").cogroup(answers.groupBy("of")).applyInArrow(finish, schema)


def entries(packs: DataFrame, *lists: str) -> DataFrame:
    """The dictionaries of ``packs``, a row for each entry: its ``key``, made of pack and place, and an element of each list."""
    listed = packs.select("pack", F.posexplode(F.arrays_zip(*lists)).alias("at", "entry"))
    return listed.select((F.shiftleft("pack", PLACE) + F.col("at")).alias("key"), "entry.*")


def gathered(batches: Iterator[pa.RecordBatch], whole: str, size: int = 16_000_000) -> Iterator[pa.Table]:
    """Tables of some ``size`` bytes from rows sorted by ``whole``; rows that are equal in it stay together."""
    waiting: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        waiting.append(batch)
        held += batch.nbytes
        if held >= size:
            table = pa.Table.from_batches(waiting)
            values = table[whole].to_numpy()
            end = int(np.searchsorted(values, values[-1]))
            if end:
                yield table.slice(0, end)
                waiting = table.slice(end).to_batches()
                held = sum(b.nbytes for b in waiting)
    if sum(map(len, waiting)):
        yield pa.Table.from_batches(waiting)
