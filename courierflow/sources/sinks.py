"""Table sinks: Parquet, partitioned Parquet and headed CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    writer = df.write.option("compression", "zstd").mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Headed CSV; a small table is written as one file so it reads as one text table."""
    df.coalesce(1).write.mode(mode).option("header", True).csv(path)
    return path
