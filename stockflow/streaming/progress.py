"""Progress logging for a session's streaming queries."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

logger = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs every micro-batch and warns about late rows that a watermark would otherwise drop silently."""

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        logger.info("%s: started as %s", event.name, event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        batch_label = f"{progress.name}, batch {progress.batchId}"
        logger.info(
            "%s: %d rows in %d ms",
            batch_label,
            progress.numInputRows,
            progress.batchDuration,
        )
        if dropped_count := sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ):
            logger.warning(
                "%s: %d rows dropped as too late", batch_label, dropped_count
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            logger.error("stream %s failed: %s", event.id, event.exception)


@contextmanager
def progress_log(spark: SparkSession) -> Iterator[None]:
    """Log the progress of the session's streaming queries for the duration of the block."""
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        spark.streams.removeListener(listener)
