"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings only affect performance and output readability, never results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Static settings cannot change after startup, so only the `settings` argument of `build_session` overrides them.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Across all layers, the streams generate more classes per batch than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Disable the relation cache; otherwise a session sees stale catalog tables until it refreshes them.
    "spark.sql.filesourceTableRelationCacheSize": "0",
}


def build_session(
    app_name: str = "stockflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` override the spark-submit config, which overrides the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in `local` or `local-cluster` mode."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def get_commit_parallelism(spark: SparkSession) -> int:
    """Return the partition count for data committed in every batch, capped at one per core in local mode."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_single_machine(spark)
        else num_partitions
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream started inside the block keeps them for its lifetime."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
