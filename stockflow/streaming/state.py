"""State store provider and partition count for streaming queries. Neither can change after the first run."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from stockflow.session import get_commit_parallelism, session_settings

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def small_state_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager for starting a stream whose state grows only with the time range covered."""
    return session_settings(
        spark, {_SHUFFLE_PARTITIONS_SETTING: str(get_commit_parallelism(spark))}
    )


def large_state_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager for starting a stream whose state grows with data volume.

    Unless the session overrides it, state is stored in RocksDB on executor disks rather than on the
    heap, and changelog checkpointing saves only each batch's changes.
    """
    state_store_settings = {
        key: spark.conf.get(key, value) for key, value in _ROCKSDB_SETTINGS.items()
    }
    return session_settings(
        spark,
        {
            **state_store_settings,
            _SHUFFLE_PARTITIONS_SETTING: str(get_commit_parallelism(spark)),
        },
    )
