"""Monitoring queries on the bronze stream. Their state grows with the time range covered, not with event volume."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockflow.operators.feed import (
    SESSION_GAP,
    compute_rejection_rates,
    sessionize_by_warehouse,
)
from stockflow.session import session_settings
from stockflow.sources.tables import KeyedTable
from stockflow.streaming.runner import (
    MicroBatch,
    StreamOptions,
    start_foreach_batch,
    start_upsert_stream,
)
from stockflow.streaming.state import small_state_scope

RATE_KEY = ("window_start",)

# Merge sessions locally before the shuffle. Otherwise a single task receives all rows for a warehouse.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_rejection_rates(
    bronze: DataFrame, rates: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Upsert metrics on rejected and late rows per one-hour sliding window into a table keyed by `RATE_KEY`."""
    with small_state_scope(bronze.sparkSession):
        return start_upsert_stream(compute_rejection_rates(bronze), rates, options)


def start_sessions(
    bronze: DataFrame,
    sessions: KeyedTable,
    options: StreamOptions,
    silence: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain a table of session windows per warehouse, using `silence` as the inactivity gap.

    A late row can merge two sessions, so the table is overwritten rather than upserted.
    """

    def write_batch(batch: MicroBatch) -> None:
        sessions.replace(batch.rows)

    with session_settings(
        bronze.sparkSession, _LOCAL_SESSION_MERGE_SETTINGS
    ), small_state_scope(bronze.sparkSession):
        return start_foreach_batch(
            sessionize_by_warehouse(bronze, silence), options, write_batch, "complete"
        )
