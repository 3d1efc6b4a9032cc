"""Reading the corpus tables and running Arrow-batched Python over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of characters other than ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def map_columns(df: DataFrame, schema: str, function: Callable[..., list[list]], *, chars: int = 4_000_000,
                arrays: tuple[str, ...] = ()) -> DataFrame:
    """Run ``function(*columns)``, Python lists in and lists or arrays out, over slices of at most ``chars`` of text.

    Columns named in ``arrays`` are handed over as the Arrow arrays they are, which spares long lists the conversion.

    A slice ends once its texts and binaries add up to ``chars`` characters, so a batch of very
    long texts doesn't multiply a worker's memory.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, chars):
                out = function(*(column if name in arrays else column.to_pylist()
                                 for name, column in zip(part.schema.names, part.columns)))
                yield pa.RecordBatch.from_arrays(
                    [values if isinstance(values, pa.Array) else pa.array(values, field.type)
                     for values, field in zip(out, target, strict=True)], schema=target)

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, chars: int) -> Iterator[pa.RecordBatch]:
    import numpy as np
    import pyarrow.compute as pc

    size = np.zeros(batch.num_rows, dtype=np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type) or pa.types.is_large_string(column.type):
            size += np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
        elif pa.types.is_list(column.type):
            size += 4 * np.asarray(pc.fill_null(pc.list_value_length(column), 0), dtype=np.int64)
    part = np.cumsum(size) // chars
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(starts, starts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
