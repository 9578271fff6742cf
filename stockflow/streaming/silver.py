"""Streaming jobs from the bronze layer to the clean and quarantine tables.

There are two deduplication strategies. `start_exact_clean` never drops an event and keeps every
event ID in the state store, on executor disks. `start_bounded_clean` retains IDs for a few hours of
event time and drops events that arrive behind the watermark. Neither reads the clean table, except
when retrying a failed batch.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow import schemas
from stockflow.domain import ARRIVAL_ORDER, ALLOWED_LATENESS, LOG_POSITION_COLUMNS
from stockflow.functions.clock import format_interval
from stockflow.functions.events import has_event_time
from stockflow.operators.cleaning import (
    exclude_existing_events,
    get_quarantine_rows,
    get_valid_deliveries,
)
from stockflow.operators.enrichment import enrich_events
from stockflow.operators.keys import first_per_key, union_by_name
from stockflow.session import session_settings
from stockflow.sources.tables import Table
from stockflow.streaming.runner import (
    MicroBatch,
    StreamOptions,
    start_appending,
    start_foreach_batch,
)
from stockflow.streaming.state import large_state_scope

# Number of salt buckets in the first deduplication pass, so that a hot event ID cannot overload a single task.
FLOOD_LANES = 1024

# The no-data micro-batch at the end of a run is what applies the updated watermark.
_NO_DATA_BATCH_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}

# Spark rejects window functions on streams because they only see one micro-batch, which is intended here.
_SKIP_OPERATION_CHECK_SETTINGS = {
    "spark.sql.streaming.unsupportedOperationCheck": "false"
}


def start_quarantine(
    bronze: DataFrame, quarantine: Table, options: StreamOptions
) -> StreamingQuery:
    """Append bronze rows that fail validation to the quarantine table, with the failure reason."""
    return start_appending(get_quarantine_rows(bronze), quarantine, options)


def start_exact_clean(
    bronze: DataFrame,
    clean: Table,
    options: StreamOptions,
    recovered: DataFrame | None = None,
) -> StreamingQuery:
    """Append the first valid delivery of each new event to the clean table, regardless of lateness.

    Each batch is reduced to the earliest arrival per event ID, which shrinks hot keys before the shuffle.
    The same tasks then look up their IDs in the state store, in sorted order, and emit the new ones.
    Events in the `recovered` stream reached the clean table separately and take precedence over any delivery.
    """
    candidates = get_valid_deliveries(bronze).withColumn("is_delivery", F.lit(True))
    if recovered is not None:
        candidates = union_by_name(
            [
                candidates,
                recovered.select("event_id", F.lit(False).alias("is_delivery")),
            ]
        )
    # Break ties on the remaining columns so that a retry picks the same delivery.
    tiebreakers = [
        name for name in schemas.CLEAN.names if name not in ("event_id", *ARRIVAL_ORDER)
    ]
    events = first_per_key(
        candidates, ["event_id"], ["is_delivery", *ARRIVAL_ORDER, *tiebreakers]
    ).dropDuplicates(["event_id"])

    def write_batch(batch: MicroBatch) -> None:
        batch.append(batch.rows.where("is_delivery").drop("is_delivery"), clean)

    with session_settings(
        clean.spark, _SKIP_OPERATION_CHECK_SETTINGS
    ), large_state_scope(clean.spark):
        return start_foreach_batch(events, options, write_batch)


def start_bounded_clean(
    bronze: DataFrame,
    clean: Table,
    options: StreamOptions,
    allowance: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append one valid delivery per event, deduplicating within a watermark delay of `allowance`.

    Events behind the watermark set by earlier batches are dropped; events without an event time never are.
    """
    # Spark's watermark starts at the epoch, so a timestamp from an unset clock would be late from the start.
    watermark_ts = F.when(
        has_event_time(), F.greatest("event_ts", F.timestamp_millis(F.lit(1)))
    )
    events = (
        get_valid_deliveries(bronze)
        .withColumns(
            {
                "clock": watermark_ts,
                "lane": F.pmod(F.hash(*LOG_POSITION_COLUMNS), F.lit(FLOOD_LANES)),
            }
        )
        .withWatermark("clock", format_interval(allowance))
        .dropDuplicatesWithinWatermark(["event_id", "lane"])
        .dropDuplicatesWithinWatermark(["event_id"])
    )

    def write_batch(batch: MicroBatch) -> None:
        # A retry may pick a different delivery of an event, from any week, so match on event ID, not the full row.
        clean.append(
            exclude_existing_events(batch.rows, clean.read())
            if batch.is_retry
            else batch.rows
        )

    with session_settings(clean.spark, _NO_DATA_BATCH_SETTINGS), large_state_scope(
        clean.spark
    ):
        return start_foreach_batch(
            events.select(*schemas.CLEAN.names), options, write_batch
        )


def start_enrichment(
    events: DataFrame,
    read_versions: Callable[[], DataFrame],
    warehouses: DataFrame,
    target: Table,
    options: StreamOptions,
) -> StreamingQuery:
    """Append events enriched with product and warehouse attributes, reloading the product dimension per batch."""

    def write_batch(batch: MicroBatch) -> None:
        batch.append(enrich_events(batch.rows, read_versions(), warehouses), target)

    return start_foreach_batch(events, options, write_batch)
