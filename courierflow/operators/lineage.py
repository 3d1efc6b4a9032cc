"""Lineage cuts at statistic barriers.

Jobs that join statistics back to their own input several times grow long plans. A cut writes
the frame as a Parquet table into the cluster's shared checkpoint folder and reads it back:
one pass to write (a reliable RDD checkpoint of an uncached plan computes it twice), it
survives executor loss, and later passes over it get column pruning and filter pushdown.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Tables written since the innermost ``passing_cuts`` began.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def checkpoint_root(df: DataFrame) -> str | None:
    spark = df.sparkSession
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def write_cut(df: DataFrame, **options: int | str) -> str:
    root = checkpoint_root(df)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{root.rstrip('/')}/courierflow-tables/{uuid.uuid4().hex}"
    df.write.options(**{"compression": "zstd"} | options).parquet(path)
    return path


def cut_lineage(df: DataFrame, **options: int | str) -> DataFrame:
    """Materialise ``df`` as a table under the checkpoint folder; raises when none is configured. ``options`` are those of the Parquet writer."""
    path = write_cut(df, **options)
    if _passing.get() is not None:
        _passing.get().append(path)
    return df.sparkSession.read.parquet(path)


def join_statistics(df: DataFrame, stats: DataFrame, key: str) -> DataFrame:
    """``df`` with the ``stats`` of each row's ``key``.

    They are written first. Spark then knows their size before it plans the join, and brings a small
    table to the rows of ``df`` instead of shuffling these.
    """
    return df.join(cut_lineage(stats), on=key, how="left")


def delete_cut(spark: SparkSession, path: str) -> None:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def passing_cuts(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables of all lineage cuts made in the block when it ends, so write its result before."""
    made: list[str] = []
    before = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(before)
        for path in made:
            delete_cut(spark, path)


@contextmanager
def passing_table(df: DataFrame) -> Iterator[DataFrame]:
    """``cut_lineage(df)`` for use within the block only: its table is deleted when the block ends."""
    spark, path = df.sparkSession, write_cut(df)
    try:
        yield spark.read.parquet(path)
    finally:
        delete_cut(spark, path)
