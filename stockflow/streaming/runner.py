"""Helpers to start and await streaming queries, and to write their micro-batches exactly once."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockflow import folders
from stockflow.functions.clock import format_interval
from stockflow.scratch import scratch_scope
from stockflow.session import session_settings
from stockflow.sources.tables import KeyedTable, Table

# On `file:` paths, Spark's default checkpoint file manager spawns several subprocesses per rename. This one does not.
_CHECKPOINT_MANAGER_SETTING = "spark.sql.streaming.checkpointFileManagerClass"
_FILESYSTEM_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint and trigger options for a streaming query."""

    checkpoint: str
    interval: timedelta | None = None
    """Processing-time trigger interval. If unset, the query processes the available data and then stops."""
    after_batch: Callable[[int], object] | None = None
    """Called with the batch ID after the batch is written, but before it is committed to the checkpoint."""


@dataclass(frozen=True)
class MicroBatch:
    """The rows and metadata of one micro-batch."""

    rows: DataFrame
    number: int
    is_retry: bool
    """Whether a previous run started this batch, and so may have written some or all of it."""

    def append(self, df: DataFrame, target: Table) -> None:
        """Append this batch's output to `target`. Only retries deduplicate against existing rows."""
        (target.append_missing if self.is_retry else target.append)(df)


def start_foreach_batch(
    stream: DataFrame,
    options: StreamOptions,
    write_batch: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `write_batch` on each micro-batch. It must be idempotent, as a batch is replayed after a failure."""
    spark = stream.sparkSession
    # Spark writes a batch to the offset log before running it.
    started_batch_ids = folders.list_matching_names(
        spark, f"{options.checkpoint}/offsets/*"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(
                MicroBatch(
                    batch_df, batch_id, is_retry=str(batch_id) in started_batch_ids
                )
            )
        if options.after_batch:
            options.after_batch(batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    if options.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(options.interval))
    is_local_fs = folders.qualify_path(spark, options.checkpoint).startswith("file:")
    settings = (
        {
            _CHECKPOINT_MANAGER_SETTING: spark.conf.get(
                _CHECKPOINT_MANAGER_SETTING, _FILESYSTEM_CHECKPOINT_MANAGER
            )
        }
        if is_local_fs
        else {}
    )
    with session_settings(spark, settings):
        return writer.start(
            queryName=options.checkpoint, checkpointLocation=options.checkpoint
        )


def start_appending(
    stream: DataFrame, target: Table, options: StreamOptions
) -> StreamingQuery:
    """Append each row of a stream to a table."""
    return start_foreach_batch(
        stream, options, lambda batch: batch.append(batch.rows, target)
    )


def start_upsert_stream(
    aggregated_df: DataFrame, target: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table. Each batch rewrites only the buckets with updated groups."""

    def write_batch(batch: MicroBatch) -> None:
        # Overwrite on the first batch: it has all groups, and the table may hold stale ones from an old checkpoint.
        (target.replace if batch.number == 0 else target.upsert)(batch.rows)

    return start_foreach_batch(aggregated_df, options, write_batch, "update")


@dataclass(frozen=True)
class RunningStreams:
    """A group of related streaming queries, ordered from upstream to downstream."""

    queries: list[StreamingQuery]

    def settle(self) -> None:
        """Wait until all currently available data has been processed by every query."""
        for query in self.queries:
            query.processAllAvailable()

    def wait_for_all(self) -> None:
        """Wait for all queries to terminate, raising the exception of any that failed."""
        for query in self.queries:
            query.awaitTermination()

    def wait_for_any(self) -> None:
        """Wait for any query to terminate, raising its exception if it failed."""
        for query in cycle(self.queries):
            if query.awaitTermination(timeout=1):
                return


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[RunningStreams]:
    """Track queries as they start, and stop them all when the block exits or one fails to start."""
    with ExitStack() as stack:
        started_queries = []
        for query in queries:
            stack.callback(query.stop)
            started_queries.append(query)
        yield RunningStreams(started_queries)


def start_layers_in_order(
    *layers: Iterable[StreamingQuery],
) -> Iterator[StreamingQuery]:
    """Start each layer's queries once all upstream queries have written their first batch or found no data.

    Appended files become visible one at a time, so a downstream query that is already running could
    read a backlog out of order.
    """
    started_queries = []
    for layer in layers:
        for query in started_queries:
            while query.lastProgress is None and not query.awaitTermination(
                timeout=0.1
            ):
                pass
        for query in layer:
            started_queries.append(query)
            yield query


def await_all(*queries: StreamingQuery) -> None:
    """Wait for self-terminating queries to finish. If one fails, stop the others and raise its exception."""
    with running(queries) as streams:
        streams.wait_for_all()
