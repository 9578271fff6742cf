"""Streaming jobs that derive the price history and the sales after each price change from clean events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.events import is_price_update
from stockflow.jobs.dimension import merge_prices
from stockflow.operators.pricing import (
    RESPONSE_PERIOD,
    build_price_and_sale_timeline,
    aggregate_sales_after_price_changes,
    filter_affected_timeline,
)
from stockflow.sources.tables import KeyedTable, Table
from stockflow.streaming.runner import MicroBatch, StreamOptions, start_foreach_batch

# The clean event columns that each stream reads.
HISTORY_COLUMNS = (
    "event_id",
    "event_type",
    "product_id",
    "product_description",
    "new_price",
    "event_ts",
)
RESPONSE_COLUMNS = (
    "event_id",
    "event_type",
    "product_id",
    "movement_type",
    "quantity_change",
    "new_price",
    "event_ts",
)


def start_price_history(
    events: DataFrame,
    dimension: KeyedTable,
    options: StreamOptions,
    skip_stale: bool = False,
) -> StreamingQuery:
    """Merge each batch's price updates into the dimension; see `merge_prices`."""

    def write_batch(batch: MicroBatch) -> None:
        merge_prices(dimension, batch.rows, skip_stale)

    # Select the columns up front, because Spark cannot push column pruning through foreachBatch.
    return start_foreach_batch(
        events.where(is_price_update()).select(*HISTORY_COLUMNS), options, write_batch
    )


def start_price_responses(
    events: DataFrame,
    seen: Table,
    responses: KeyedTable,
    options: StreamOptions,
    period: timedelta = RESPONSE_PERIOD,
) -> StreamingQuery:
    """Upsert the aggregated sales after each price update into `responses`, keyed by `event_id`.

    Price updates and sales can arrive out of order and arbitrarily late, so both are persisted in
    `seen`, which has the same key. Each batch recomputes only the price updates that it can affect.
    """

    def write_batch(batch: MicroBatch) -> None:
        has_history = seen.exists()
        batch.append(batch.rows, seen)
        affected_df = (
            filter_affected_timeline(seen.read(), batch.rows, period)
            if has_history
            else seen.read()
        )
        responses.upsert(
            aggregate_sales_after_price_changes(
                affected_df.drop("kafka_timestamp"), period
            )
        )

    return start_foreach_batch(
        build_price_and_sale_timeline(events), options, write_batch
    )
