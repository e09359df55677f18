"""State store provider and partition settings for streaming queries.

Each shuffle partition has a state store that every micro-batch must commit. With the partition
count used for batch jobs, this overhead would far outweigh the actual processing.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.session import with_settings

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_start_lock = threading.Lock()


def small_state_settings() -> dict[str, str]:
    """Return settings for a stream with at most a few thousand groups."""
    return {"spark.sql.shuffle.partitions": "2"}


def unbounded_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for state that is never evicted: one off-heap RocksDB store per core."""
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }


def start_with_settings(
    spark: SparkSession, writer: DataStreamWriter, settings: Mapping[str, str]
) -> StreamingQuery:
    """Start a streaming query with ``settings`` applied.

    A query copies the session config on startup, so the config is overridden only during that call.
    A batch job planned concurrently on another thread would also see the overrides.
    """
    with _start_lock, with_settings(spark, settings):
        return writer.start()
