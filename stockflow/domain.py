"""Event feed constants and business thresholds shared across jobs."""

from datetime import datetime, timedelta, timezone

# Values of event_type.
MOVEMENT = "inventory_movement"
PRICE_UPDATE = "price_update"
EVENT_TYPES = (MOVEMENT, PRICE_UPDATE)

# Values of movement_type. An adjustment can increase or decrease stock.
SALE = "SALE"
RESTOCK = "RESTOCK"
RETURN = "RETURN"
TRANSFER = "TRANSFER"
ADJUSTMENT = "ADJUSTMENT"
MOVEMENT_TYPES = (SALE, RESTOCK, RETURN, TRANSFER, ADJUSTMENT)
INBOUND_TYPES = (RESTOCK, RETURN)
OUTBOUND_TYPES = (SALE, TRANSFER)

# Events whose arrival delay exceeds this threshold are flagged as late but not dropped.
LATE_THRESHOLD_MINUTES = 30

# Watermark delay: how far behind the latest event time a bounded-state stream still accepts events.
ALLOWED_LATENESS = timedelta(hours=3)

# Stock levels below this threshold are considered low.
LOW_STOCK_UNITS = 10

# Start timestamp of every price history, and the sentinel end timestamp of the current version.
HISTORY_START = datetime(2026, 1, 1, tzinfo=timezone.utc)
OPEN_END_TS = datetime(9999, 12, 31, 23, 59, 59, tzinfo=timezone.utc)

# Column groups for Kafka log position, arrival order and stock aggregation keys.
LOG_POSITION_COLUMNS = ("kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("kafka_timestamp", *LOG_POSITION_COLUMNS)
STOCK_POSITION_KEY = ("product_id", "warehouse_id")
STOCK_KEY = ("product_id", "product_description", "warehouse_id", "warehouse_country")
