"""Parse Kafka messages into bronze rows, and serialize events as messages."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from stockflow import schemas
from stockflow.domain import LOG_POSITION_COLUMNS
from stockflow.functions.clock import parse_timestamp
from stockflow.functions.payload import (
    parse_raw_variant,
    restore_string_field,
    parse_json_object,
    to_json_payload,
)

# Fallback message key for events with a null product ID.
UNKNOWN_KEY = "unknown"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Return one bronze row per message, even if malformed, with payload fields, raw JSON and Kafka metadata."""
    decoded = messages.withColumn(
        "raw_json", F.make_valid_utf8(F.col("message_value").cast("string"))
    )
    payload_columns = (
        (
            _extract_string_field(field.name)
            if field.dataType == StringType()
            else F.col("payload")[field.name]
        ).alias(field.name)
        for field in schemas.PAYLOAD
    )
    return _with_parsed_payload(decoded, schemas.PAYLOAD).select(
        *payload_columns,
        "raw_json",
        *schemas.KAFKA_METADATA.names,
        F.current_timestamp().alias("ingestion_timestamp"),
    )


def reparse_bronze(bronze: DataFrame) -> DataFrame:
    """Reparse the stored `raw_json` with the extended schema to recover data the original schema dropped."""
    return _with_parsed_payload(bronze, schemas.EXTENDED_PAYLOAD).select(
        *LOG_POSITION_COLUMNS,
        _extract_string_field("event_id").alias("event_id"),
        F.coalesce(
            _extract_string_field("product_id"), _extract_string_field("productId")
        ).alias("product_id"),
        "payload.quantity_change",
        _extract_string_field("source_system").alias("source_system"),
        "payload.unit_cost",
        _extract_string_field("lot.code").alias("lot_code"),
        F.array_size("payload.lot.pallets").alias("pallet_count"),
    )


def to_messages(events: DataFrame) -> DataFrame:
    """Serialize each event as a JSON message, keyed by product so that a product's events share a Kafka partition.

    The event timestamp is normalized to UTC. If it cannot be parsed, it is omitted like any other null field.
    """
    normalized = events.withColumn(
        "event_timestamp", parse_timestamp(F.col("event_timestamp"))
    )
    return normalized.select(
        *LOG_POSITION_COLUMNS,
        F.coalesce("product_id", F.lit(UNKNOWN_KEY)).alias("message_key"),
        to_json_payload(*schemas.PAYLOAD.names).alias("message_value"),
    )


def _with_parsed_payload(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse `raw_json` into `payload`, and add the raw variant as `sent` where string fields are ambiguous."""
    raw_json = F.col("raw_json")
    string_fields = [
        F.col(f"payload.{path}") for path in _iter_string_field_paths(schema)
    ]
    return df.withColumn("payload", parse_json_object(raw_json, schema)).withColumn(
        "sent", parse_raw_variant(string_fields, raw_json)
    )


def _iter_string_field_paths(schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                f"{field.name}.{path}"
                for path in _iter_string_field_paths(field.dataType)
            )
        elif field.dataType == StringType():
            yield field.name


def _extract_string_field(path: str) -> Column:
    return restore_string_field(F.col(f"payload.{path}"), F.col("sent"), path)
