"""Stream plumbing: the event source, running to the end of input, and batch-keyed sinks.

Sinks written from ``foreachBatch`` are keyed by batch ID: each micro-batch publishes
one folder ``batch_id=<n>`` by rename, and a replay of the same batch after a restart
finds the folder already there and publishes nothing. Together with the query's
checkpoint this gives exactly-once output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from authtrail.session import hadoop_path
from authtrail.sources.store import path_exists, publish
from authtrail.sources.tables import AUTH_EVENTS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state on local disk (RocksDB) unless the session chose otherwise."""
    if not spark.conf.get(STATE_STORE, None):
        spark.conf.set(STATE_STORE, ROCKSDB)


def source_glob(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder or a glob; a single Parquet file becomes a glob of itself."""
    fs, p = hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving event files, in file order, with the fixed event schema."""
    reader = spark.readStream.schema(AUTH_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_glob(spark, path))


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, checkpointing progress, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


class BatchSink:
    """A Parquet table of micro-batch outputs, one published folder per batch ID."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        final = self.folder(batch_id)
        if path_exists(self.spark, final):
            return
        staging = f"{self.path}/_staging-{batch_id}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staging)
        try:
            publish(self.spark, staging, final)
        except FileExistsError:  # another attempt of this batch published first; drop this run's own copy
            fs, src = hadoop_path(self.spark, staging)
            fs.delete(src, True)

    def read(self, schema) -> DataFrame:
        """All published batches, with their ``batch_id``."""
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path)
