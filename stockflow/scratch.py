"""Materialize intermediate results in the shared checkpoint directory, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stockflow.folders import TemporaryFolder
from stockflow.session import is_single_machine

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="stockflow-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, cleaned up when its `scratch_scope` exits or, if unscoped, at shutdown."""
    folder = TemporaryFolder(spark, get_shared_root(spark), f"stockflow-{purpose}")
    if (scope := _scope.get()) is not None:
        scope.callback(folder.discard)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the scratch folders created in a block or function on exit, so they don't accumulate."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to a scratch folder and read it back, so it is computed only once.

    This truncates the lineage like `checkpoint()`. Parquet also provides size statistics for join
    planning, and enables column pruning and predicate pushdown downstream.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "rows")
    df.write.parquet(path, mode="append", partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's estimate of the rows' size is within `spark.sql.autoBroadcastJoinThreshold`."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Return `df` unchanged if it is broadcastable; otherwise materialize it to get accurate size statistics."""
    return df if is_broadcastable(df) else materialize(df)
