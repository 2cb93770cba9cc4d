"""Shared plumbing for the streaming jobs: feed sources, state store choice, batch runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def feed_stream(spark: SparkSession, feed_dir: str, schema: T.StructType, files_per_batch: int = 1,
                bytes_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``feed_dir``, oldest first, ``files_per_batch`` at a time.

    With ``bytes_per_batch`` a batch takes, instead, as many waiting files as fit in that size, at least one.
    A file counts however old it is; by default Spark would ignore files dated a week before the newest.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return (
        spark.readStream.schema(schema)
        .option(limit[0], str(limit[1]))
        .option("maxFileAge", "36500d")
        .parquet(feed_dir)
    )


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present when it started."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def batch_path(output_dir: str, batch_id: int) -> str:
    return f"{output_dir.rstrip('/')}/batch={batch_id:012d}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running query has written itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
