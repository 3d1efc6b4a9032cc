"""Continuous delivery ingest: files arriving in a folder become one appended row per new delivery.

``dropDuplicates`` on the id keeps every id seen in its state store (RocksDB, so state lives on
local disk and in checkpoints rather than in executor memory), and the Parquet file sink
commits each micro-batch exactly once through its metadata log. Restarting with the same
checkpoint resumes after the last committed batch, so no delivery is lost or written twice.
No watermark is used: copies of a delivery may arrive days apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from courierflow.sources.tables import DELIVERIES_SCHEMA

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def delivery_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return limited(spark.readStream.schema(DELIVERIES_SCHEMA), max_files_per_trigger).parquet(source_dir)


def limited(reader: DataStreamReader, files: int | None) -> DataStreamReader:
    """A stream that takes at most ``files`` new files at a time, or all that have arrived."""
    return reader.option("maxFilesPerTrigger", files) if files else reader


def start_delivery_ingest(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          use_rocksdb: bool = True) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it processes what has arrived and stops."""
    if use_rocksdb:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    new_rows = delivery_stream(spark, source_dir, max_files_per_trigger).dropDuplicates(["delivery_id"])
    writer = (new_rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink_dir)


def run_delivery_ingest(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file that has arrived, then return the sink table as written so far."""
    query = start_delivery_ingest(spark, source_dir, sink_dir, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.schema(DELIVERIES_SCHEMA).parquet(sink_dir)
