"""The stock ledger per product and warehouse, and metrics derived from its running balance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.domain import ARRIVAL_ORDER, LOW_STOCK_UNITS, STOCK_POSITION_KEY
from stockflow.functions.clock import utc_date
from stockflow.functions.events import (
    is_movement,
    movement_timestamp,
    net_units,
    units_in,
    units_out,
)
from stockflow.operators.keys import union_by_name
from stockflow.operators.ordered import (
    OrderedGroups,
    group_sum,
    min_before,
    row_number,
    running_sum,
)


def build_ledger(events: DataFrame) -> DataFrame:
    """Return every movement with its entry number and running balance, computed in event-time order."""
    return _with_running_balances(events).rows.select(
        "event_id",
        *STOCK_POSITION_KEY,
        "moved_at",
        "entry_no",
        "quantity_change",
        "balance",
    )


def find_low_stock_periods(
    events: DataFrame, threshold: int = LOW_STOCK_UNITS
) -> DataFrame:
    """Find runs of consecutive ledger entries with a balance below `threshold`; `ended_at` is null if ongoing."""
    is_low = F.col("balance") < threshold
    was_low = _previous_balance_is_low(threshold)
    # An episode consists of its low-balance entries plus the entry that ends it.
    entries = _with_running_balances(events).where(is_low | was_low)
    episode_entries = entries.scan(episode_no=running_sum((~was_low).cast("int"))).rows
    return episode_entries.groupBy(*STOCK_POSITION_KEY, "episode_no").agg(
        F.min("moved_at").alias("started_at"),
        F.max(F.when(~is_low, F.col("moved_at"))).alias("ended_at"),
        F.min("balance").alias("lowest_balance"),
        F.count_if(is_low).alias("movement_count"),
    )


def compute_shortfalls(events: DataFrame) -> DataFrame:
    """Compute the units and withdrawals that would go unfulfilled if stock were floored at zero.

    No replay is needed: a shortfall occurs exactly when the book balance reaches a new minimum
    below zero, and the total shortfall is the magnitude of the lowest negative balance.
    """
    entries = (
        _with_running_balances(events)
        .scan(earlier_low=min_before(F.col("balance")))
        .rows
    )
    book_balance = F.sum(net_units())
    shortfall_units = -F.least(F.min("balance"), F.lit(0))
    return entries.groupBy(*STOCK_POSITION_KEY).agg(
        book_balance.alias("book_balance"),
        (book_balance + shortfall_units).alias("floored_balance"),
        shortfall_units.alias("shortfall_units"),
        F.count_if(F.col("balance") < F.least("earlier_low", F.lit(0))).alias(
            "shortfall_movements"
        ),
    )


def get_remaining_fifo_receipts(events: DataFrame, as_of_date: Column) -> DataFrame:
    """Return the receipts that make up the stock on hand under FIFO, with their age in days."""
    entries = _group_in_event_order(events).scan(
        received=running_sum(units_in()), withdrawn=group_sum(units_out())
    )
    receipts = entries.rows.select(
        "event_id",
        *STOCK_POSITION_KEY,
        F.col("moved_at").alias("received_at"),
        units_in().alias("units_received"),
        F.least(units_in(), F.col("received") - F.col("withdrawn")).alias("units_left"),
        F.date_diff(as_of_date, utc_date("moved_at")).alias("age_days"),
    )
    return receipts.where(F.col("units_left") > 0)


def compute_daily_balances(events: DataFrame, reporting_days: Column) -> DataFrame:
    """Compute closing balances for the `reporting_days` array, from each stock position's first movement onward."""
    daily_changes = (
        events.where(is_movement())
        .groupBy(*STOCK_POSITION_KEY, utc_date(movement_timestamp()).alias("day"))
        .agg(F.sum(net_units()).alias("change"))
    )
    # Each window partition has at most one row per calendar day, even for a hot key.
    daily_window = Window.partitionBy(*STOCK_POSITION_KEY).orderBy("day")
    balances = daily_changes.withColumns(
        {
            "closing_balance": F.sum("change").over(daily_window),
            "next_day": F.lead("day").over(daily_window),
        }
    ).withColumn("reporting_days", reporting_days)

    def is_effective_on(report_date: Column) -> Column:
        return (report_date >= F.col("day")) & F.coalesce(
            report_date < F.col("next_day"), F.lit(True)
        )

    return balances.withColumn(
        "stock_date", F.explode(F.filter("reporting_days", is_effective_on))
    ).select(
        *STOCK_POSITION_KEY,
        "stock_date",
        F.when(F.col("stock_date") == F.col("day"), F.col("change"))
        .otherwise(0)
        .alias("net_change"),
        "closing_balance",
    )


def build_balance_deltas(
    events: DataFrame, balances: DataFrame | None = None
) -> DataFrame:
    """Return movements as `units` deltas, plus any opening (product, warehouse, balance) rows.

    An opening balance has null event and arrival columns, so it sorts first in arrival order.
    """
    deltas = events.where(is_movement()).select(
        "event_id", *STOCK_POSITION_KEY, *ARRIVAL_ORDER, net_units().alias("units")
    )
    return (
        deltas
        if balances is None
        else union_by_name([deltas, balances.withColumnRenamed("balance", "units")])
    )


def compute_closing_balances(deltas: DataFrame) -> DataFrame:
    """Sum the output of `build_balance_deltas` into a closing balance per stock position."""
    return deltas.groupBy(*STOCK_POSITION_KEY).agg(F.sum("units").alias("balance"))


def find_threshold_crossings(
    deltas: DataFrame, threshold: int = LOW_STOCK_UNITS
) -> DataFrame:
    """Return the movements from `build_balance_deltas` that raise or clear a low-stock alert.

    An alert is open exactly when the stock position has had a movement and its balance is low, so
    the balance is the only state needed between batches.
    """
    entries = OrderedGroups.of(deltas, STOCK_POSITION_KEY, ARRIVAL_ORDER).scan(
        entry_no=row_number(), balance=running_sum(F.col("units"))
    )
    is_low = F.col("balance") < threshold
    crossings = entries.rows.where(
        F.col("event_id").isNotNull() & (is_low != _previous_balance_is_low(threshold))
    )
    alert = F.when(is_low, "raised").otherwise("cleared")
    return crossings.select(
        "event_id",
        *STOCK_POSITION_KEY,
        "kafka_timestamp",
        "balance",
        alert.alias("alert"),
    )


def _group_in_event_order(events: DataFrame) -> OrderedGroups:
    movements = events.where(is_movement()).select(
        "event_id",
        *STOCK_POSITION_KEY,
        movement_timestamp().alias("moved_at"),
        "quantity_change",
        net_units().alias("units"),
    )
    return OrderedGroups.of(movements, STOCK_POSITION_KEY, ["moved_at", "event_id"])


def _with_running_balances(events: DataFrame) -> OrderedGroups:
    return _group_in_event_order(events).scan(
        entry_no=row_number(), balance=running_sum(F.col("units"))
    )


def _previous_balance_is_low(threshold: int) -> Column:
    """Check whether the previous balance was below `threshold`; false for a stock position's first entry."""
    return (F.col("entry_no") > 1) & (F.col("balance") - F.col("units") < threshold)
