"""Session settings the engine relies on, and helpers to read them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# State store for long-running stateful streams: RocksDB keeps state off the
# JVM heap. It is fixed by a query's checkpoint at its first run.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A micro-batch saves only the groups it changed, and the stores of one executor
# share a bounded amount of memory.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Settings a session for this engine should have. UTC keeps displayed times
# equal to the UTC times the engine computes; AQE coalesces small shuffles and
# splits skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Reliable checkpoints cut the lineage of report upserts; let Spark delete
    # them once their DataFrames are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **STATE_CONF,
}


@contextmanager
def large_state(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state in RocksDB, unless the session names a state store itself.

    Spark's default store copies its whole map for every micro-batch, however few
    groups the batch touches. A query copies the session's settings as it starts.
    """
    named = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    added = {} if named else {key: value for key, value in STATE_CONF.items() if spark.conf.get(key, None) is None}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint directory, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint directory, setting ``fallback`` only if none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(configured or fallback)
    return spark.sparkContext.getCheckpointDir()
