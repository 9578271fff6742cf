"""Column expressions for classifying events and computing movement quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.domain import MOVEMENT, PRICE_UPDATE, SALE


def is_movement() -> Column:
    """Return whether the event is an inventory movement."""
    return F.col("event_type") == MOVEMENT


def is_price_update() -> Column:
    """Return whether the event is a price update."""
    return F.col("event_type") == PRICE_UPDATE


def sells_units() -> Column:
    """Return whether a movement is a sale that reduces stock. Zero and positive quantities do not count."""
    return (F.col("movement_type") == SALE) & (F.col("quantity_change") < 0)


def is_sale() -> Column:
    """Return whether the event is a sale movement with a negative quantity."""
    return is_movement() & sells_units()


def has_event_time() -> Column:
    """Return whether the event has a successfully parsed timestamp."""
    return F.col("event_ts").isNotNull()


def movement_timestamp() -> Column:
    """Return the event time, falling back to the arrival time if it is missing or unparseable."""
    return F.coalesce("event_ts", "kafka_timestamp")


def net_units() -> Column:
    """Return the signed quantity as a bigint, treating null as 0."""
    return F.coalesce(F.col("quantity_change").cast("bigint"), F.lit(0))


def units_in() -> Column:
    """Return the inbound quantity of a movement, or 0."""
    return F.greatest(net_units(), F.lit(0))


def units_out() -> Column:
    """Return the outbound quantity of a movement as a positive number, or 0."""
    return F.greatest(-net_units(), F.lit(0))
