"""Reconcile transfers between warehouses against receiving notes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.domain import TRANSFER
from stockflow.functions.events import is_movement, units_out


def reconcile_transfers(events: DataFrame, receiving_notes: DataFrame) -> DataFrame:
    """Return units sent, received and in transit for each event ID in the transfers or the receiving notes.

    The destination comes from the latest note that has one. An incomplete transfer is `short` once a
    note marks it final, and `in_transit` until then. Notes are aggregated before the join to avoid
    skew when many of them share an event ID.
    """
    transfers = events.where(
        is_movement()
        & (F.col("movement_type") == TRANSFER)
        & (F.col("quantity_change") < 0)
    )
    dispatches = transfers.select(
        "event_id",
        "product_id",
        F.col("warehouse_id").alias("from_warehouse_id"),
        F.col("event_ts").alias("sent_at"),
        units_out().alias("units_sent"),
    )
    routing_note_id = F.when(F.isnotnull("to_warehouse_id"), F.col("note_id"))
    receipts = (
        receiving_notes.dropna(subset=["event_id"])
        .groupBy("event_id")
        .agg(
            F.max_by("to_warehouse_id", routing_note_id).alias("to_warehouse_id"),
            F.sum("units_received").alias("units_received"),
            F.bool_or("is_final").alias("is_final"),
        )
    )
    outstanding_units = F.col("units_sent") - F.col("units_received")
    status = (
        F.when(F.isnull("units_sent"), "no_dispatch")
        .when(F.isnull("to_warehouse_id"), "unrouted")
        .when(outstanding_units == 0, "received")
        .when(outstanding_units < 0, "over")
        .when(F.col("is_final"), "short")
        .otherwise("in_transit")
    )
    return (
        dispatches.join(receipts, "event_id", "full")
        .fillna({"units_received": 0})
        .select(
            "event_id",
            "product_id",
            "from_warehouse_id",
            "to_warehouse_id",
            "sent_at",
            "units_sent",
            "units_received",
            F.when(status == "in_transit", outstanding_units)
            .otherwise(0)
            .alias("units_in_transit"),
            status.alias("status"),
        )
    )
