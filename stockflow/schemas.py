"""Explicit schemas for the inputs and the bronze, silver and gold layers. All columns are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# Event payload. Stock movements have no prices; price updates have no warehouse or quantity.
PAYLOAD = _build_schema(
    event_id=StringType(),
    event_type=StringType(),
    product_id=StringType(),
    product_description=StringType(),
    warehouse_id=StringType(),
    warehouse_country=StringType(),
    movement_type=StringType(),
    quantity_change=IntegerType(),
    old_price=DoubleType(),
    new_price=DoubleType(),
    event_timestamp=StringType(),
)

# Schema evolution: fields that producers have added or widened since PAYLOAD was defined.
EXTENDED_PAYLOAD = _build_schema(
    event_id=StringType(),
    product_id=StringType(),
    productId=StringType(),
    quantity_change=LongType(),
    source_system=StringType(),
    unit_cost=DoubleType(),
    lot=_build_schema(code=StringType(), pallets=ArrayType(StringType())),
)

KAFKA_METADATA = _build_schema(
    kafka_timestamp=TimestampType(),
    kafka_partition=IntegerType(),
    kafka_offset=LongType(),
)

MESSAGES = _build_schema(
    *_build_schema(message_key=BinaryType(), message_value=BinaryType()),
    *KAFKA_METADATA
)

BRONZE = _build_schema(
    *PAYLOAD,
    *_build_schema(raw_json=StringType()),
    *KAFKA_METADATA,
    ingestion_timestamp=TimestampType()
)

TIMING = _build_schema(
    event_ts=TimestampType(), late_by_minutes=DoubleType(), is_late=BooleanType()
)

CLEAN = _build_schema(*(field for field in BRONZE if field.name != "raw_json"), *TIMING)

QUARANTINE = _build_schema(
    *BRONZE, *TIMING, is_invalid=BooleanType(), quarantine_reason=StringType()
)

STOCK_LEVELS = _build_schema(
    product_id=StringType(),
    product_description=StringType(),
    warehouse_id=StringType(),
    warehouse_country=StringType(),
    quantity_on_hand=LongType(),
    movement_count=LongType(),
    last_movement_ts=TimestampType(),
)

PRODUCT_VERSIONS = _build_schema(
    product_id=StringType(),
    product_description=StringType(),
    unit_price=DoubleType(),
    effective_start_ts=TimestampType(),
    effective_end_ts=TimestampType(),
    is_current=BooleanType(),
)

# Product CSV: field names match its header, and all values are read as strings.
PRODUCT_FILE = _build_schema(
    StockCode=StringType(), description=StringType(), unit_price=StringType()
)

FILE_LINES = _build_schema(line_no=LongType(), line_text=StringType())

WAREHOUSES = _build_schema(warehouse_id=StringType(), country=StringType())

INVOICE_LINES = _build_schema(
    row_id=LongType(),
    sheet_name=StringType(),
    invoice=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=IntegerType(),
    invoice_date=TimestampType(),
    price=DoubleType(),
    customer_id=LongType(),
    country=StringType(),
)

TRANSFER_NOTES = _build_schema(
    note_id=LongType(),
    noted_at=TimestampType(),
    event_id=StringType(),
    to_warehouse_id=StringType(),
    units_received=IntegerType(),
    is_final=BooleanType(),
)

SUPPLY_TERMS = _build_schema(
    product_id=StringType(),
    warehouse_id=StringType(),
    lead_time_days=IntegerType(),
    pack_size=IntegerType(),
    transfer_cost=DoubleType(),
)
