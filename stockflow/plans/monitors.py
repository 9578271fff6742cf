"""Monitoring streams that run alongside the layers, each with its own output table and checkpoint.

As named queries, they run once in a scratch folder. The `monitor` command persists them under the
layers' root, so each run resumes from the previous checkpoint.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockflow.domain import STOCK_POSITION_KEY
from stockflow.plans.inputs import Inputs
from stockflow.scratch import create_scratch_folder
from stockflow.sources.tables import KeyedTable, Table
from stockflow.streaming import feed, prices, silver, stock
from stockflow.streaming.runner import StreamOptions, await_all


@dataclass(frozen=True)
class Monitor:
    """A streaming query definition and its output table, stored under `folder`."""

    folder: str
    table: Table
    stream: Callable[[StreamOptions], StreamingQuery]

    def start(self, interval: timedelta | None = None) -> StreamingQuery:
        """Start the query from its checkpoint. Without an `interval`, process the available rows and stop."""
        return self.stream(StreamOptions(f"{self.folder}/progress", interval))

    def refresh(self) -> DataFrame:
        """Process all available rows and return the output table."""
        await_all(self.start())
        return self.table.read()


def hourly_flows(inputs: Inputs, folder: str) -> Monitor:
    """Build a monitor that aggregates inbound and outbound units per warehouse and event-time hour."""
    hourly_table = KeyedTable(inputs.spark, f"{folder}/table", stock.HOURLY_KEY)
    return Monitor(
        folder,
        hourly_table,
        partial(
            stock.start_hourly_flows,
            inputs.event_stream(*stock.HOURLY_COLUMNS),
            hourly_table,
        ),
    )


def alert_log(inputs: Inputs, folder: str) -> Monitor:
    """Build a monitor that logs each time a low-stock alert is raised or cleared."""
    alerts_table = Table(inputs.spark, f"{folder}/table", keys=["event_id"])
    balances_table = KeyedTable(inputs.spark, f"{folder}/balances", STOCK_POSITION_KEY)
    events_df = inputs.event_stream(*stock.ALERT_COLUMNS)
    return Monitor(
        folder,
        alerts_table,
        partial(stock.start_low_stock_alerts, events_df, alerts_table, balances_table),
    )


def price_responses(inputs: Inputs, folder: str) -> Monitor:
    """Build a monitor that tracks sales in the hour after each price update."""
    responses_table = KeyedTable(inputs.spark, f"{folder}/table", ["event_id"])
    timeline_table = Table(inputs.spark, f"{folder}/timeline", keys=["event_id"])
    events_df = inputs.event_stream(*prices.RESPONSE_COLUMNS, "kafka_timestamp")
    return Monitor(
        folder,
        responses_table,
        partial(
            prices.start_price_responses, events_df, timeline_table, responses_table
        ),
    )


def enriched_events(inputs: Inputs, folder: str) -> Monitor:
    """Build a monitor that enriches clean events with product and warehouse attributes as of processing time."""
    enriched_table = Table(inputs.spark, f"{folder}/table", keys=["event_id"])
    events_df = inputs.event_stream(
        "event_id", "event_type", *STOCK_POSITION_KEY, "kafka_timestamp"
    )
    start_query = partial(
        silver.start_enrichment,
        events_df,
        inputs.versions,
        inputs.warehouses(),
        enriched_table,
    )
    return Monitor(folder, enriched_table, start_query)


def rejection_rates(inputs: Inputs, folder: str) -> Monitor:
    """Build a monitor that tracks rejected and late rows over a one-hour sliding window."""
    rates_table = KeyedTable(inputs.spark, f"{folder}/table", feed.RATE_KEY)
    return Monitor(
        folder,
        rates_table,
        partial(feed.start_rejection_rates, inputs.bronze_stream(), rates_table),
    )


def feed_sessions(inputs: Inputs, folder: str) -> Monitor:
    """Build a monitor that groups each warehouse's events into activity sessions."""
    sessions_table = KeyedTable(inputs.spark, f"{folder}/table", ["warehouse_id"])
    return Monitor(
        folder,
        sessions_table,
        partial(feed.start_sessions, inputs.bronze_stream(), sessions_table),
    )


MONITORS = {
    factory.__name__: factory
    for factory in (
        hourly_flows,
        alert_log,
        price_responses,
        enriched_events,
        rejection_rates,
        feed_sessions,
    )
}


def get_stored_monitor(spark: SparkSession, root: str, name: str) -> Monitor:
    """Return the named monitor for the layers under `root`. If they are rebuilt, it starts over in a new folder."""
    inputs = Inputs(spark, root)
    if not inputs.stored:
        raise FileNotFoundError(f"there is no raw table under {root}")
    return MONITORS[name](inputs, inputs.stored.path(f"monitors/{name}"))


def hourly_movements_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the clean event stream by warehouse and event-time hour, and return the totals."""
    return hourly_flows(
        Inputs(spark, data_dir), create_scratch_folder(spark, "monitor")
    ).refresh()


def low_stock_crossings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the clean event stream and return the log of raised and cleared low-stock alerts."""
    return alert_log(
        Inputs(spark, data_dir), create_scratch_folder(spark, "monitor")
    ).refresh()


def sales_after_price_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed price updates to sales, and return the sales in the hour after each update."""
    return price_responses(
        Inputs(spark, data_dir), create_scratch_folder(spark, "monitor")
    ).refresh()


def event_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the clean event stream with product and warehouse attributes, and return the output table."""
    return (
        enriched_events(
            Inputs(spark, data_dir), create_scratch_folder(spark, "monitor")
        )
        .refresh()
        .drop("kafka_timestamp")
    )


def quarantine_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the bronze stream and return rejection and late-arrival rates over a one-hour sliding window."""
    return rejection_rates(
        Inputs(spark, data_dir), create_scratch_folder(spark, "monitor")
    ).refresh()


def warehouse_feed_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the bronze stream by warehouse and return the sessions."""
    return feed_sessions(
        Inputs(spark, data_dir), create_scratch_folder(spark, "monitor")
    ).refresh()
