"""Shared pieces of the streaming jobs.

Every job reads files landing in a folder with Spark's file source and handles each
micro-batch with ``foreachBatch``. Progress lives in the query's checkpoint folder, and each
batch writes store segments tagged with (checkpoint, batch id): when a restart replays a
batch whose writes had already committed, those writes are skipped, so nothing is lost or
written twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_tag(checkpoint: str, batch_id: int, step: int = 0) -> str:
    """Hexadecimal tag of one write of one batch of one query."""
    query = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]
    return f"{query}{batch_id:012x}{step:02x}"


def landing_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files that land in ``landing_dir``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def use_disk_state(spark: SparkSession) -> None:
    """Keep large streaming state on disk (RocksDB) unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def start(stream_writer, checkpoint: str, available_now: bool):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
