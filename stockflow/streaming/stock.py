"""Streaming jobs that compute stock aggregates and alerts from clean events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.domain import (
    ARRIVAL_ORDER,
    LOW_STOCK_UNITS,
    STOCK_KEY,
    STOCK_POSITION_KEY,
)
from stockflow.functions.events import is_movement
from stockflow.operators.keys import join_null_safe
from stockflow.operators.ledger import (
    build_balance_deltas,
    compute_closing_balances,
    find_threshold_crossings,
)
from stockflow.operators.stock import hourly_flows, stock_levels
from stockflow.scratch import materialize
from stockflow.sources.tables import KeyedTable, Table
from stockflow.streaming.runner import (
    MicroBatch,
    StreamOptions,
    start_foreach_batch,
    start_upsert_stream,
)
from stockflow.streaming.state import large_state_scope, small_state_scope

HOURLY_KEY = ("warehouse_id", "hour_start")

# Clean event columns required by each stream.
LEVEL_COLUMNS = ("event_type", *STOCK_KEY, "quantity_change", "event_ts")
HOURLY_COLUMNS = (
    "event_type",
    "warehouse_id",
    "quantity_change",
    "event_ts",
    "is_late",
)
ALERT_COLUMNS = (
    "event_id",
    "event_type",
    *STOCK_POSITION_KEY,
    "quantity_change",
    *ARRIVAL_ORDER,
)


def start_stock_levels(
    events: DataFrame, stock: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Upsert stock levels into `stock`. No watermark is used, because late movements must always be counted."""
    with large_state_scope(events.sparkSession):
        return start_upsert_stream(stock_levels(events), stock, options)


def start_hourly_flows(
    events: DataFrame, hours: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Upsert inbound and outbound units per warehouse and hour into a table keyed by `HOURLY_KEY`."""
    with small_state_scope(events.sparkSession):
        return start_upsert_stream(hourly_flows(events), hours, options)


def start_low_stock_alerts(
    events: DataFrame,
    alerts: Table,
    balances: KeyedTable,
    options: StreamOptions,
    threshold: int = LOW_STOCK_UNITS,
) -> StreamingQuery:
    """Append a row to `alerts`, keyed by `event_id`, whenever a position falls below `threshold` or recovers.

    State is stored in the `balances` table, keyed by product and warehouse. Unlike a per-key stateful
    function, this lets multiple tasks process the movements of one hot key. Balances are written last
    and tagged with the batch number, so a retry reprocesses only the positions not yet committed.
    """

    def write_batch(batch: MicroBatch) -> None:
        movements, opening_balances = batch.rows, None
        if balances.partitions():
            stored_balances = materialize(
                balances.lookup(movements.select(*STOCK_POSITION_KEY).distinct())
            )
            is_committed = F.col("batch") >= batch.number
            movements = join_null_safe(
                movements,
                stored_balances.where(is_committed),
                STOCK_POSITION_KEY,
                "anti",
            )
            opening_balances = stored_balances.where(~is_committed).drop("batch")
        deltas = build_balance_deltas(movements, opening_balances)
        batch.append(find_threshold_crossings(deltas, threshold), alerts)
        balances.upsert(
            compute_closing_balances(deltas).withColumn(
                "batch", F.lit(batch.number).cast("bigint")
            )
        )

    return start_foreach_batch(
        events.where(is_movement()).select(*ALERT_COLUMNS), options, write_batch
    )
