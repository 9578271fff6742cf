"""Test data builders and helpers for comparing results."""

import json
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockflow import schemas
from stockflow.domain import HISTORY_START, MOVEMENT, OPEN_END_TS, PRICE_UPDATE
from stockflow.operators.cleaning import get_valid_deliveries
from stockflow.sources.dataset import INPUT_SCHEMAS

MONDAY = datetime(2026, 2, 2, tzinfo=timezone.utc)

DISTRIBUTED_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "4",
}

_offsets = count(1)


def at(**timedelta_kwargs: float) -> datetime:
    return MONDAY + timedelta(**timedelta_kwargs)


def make_raw_row(
    time: datetime = MONDAY, arrives: datetime | None = None, **columns
) -> dict:
    """Build a raw row with a unique event ID and offset. The arrival time defaults to the event time, `time`."""
    offset = next(_offsets)
    return {
        "event_id": f"event-{offset:06d}",
        "product_id": "10001",
        "product_description": "RAKE",
        "event_timestamp": time.isoformat(),
        "kafka_timestamp": arrives or time,
        "kafka_partition": 0,
        "kafka_offset": offset,
        "ingestion_timestamp": arrives or time,
        **columns,
    }


def make_stock_movement(
    quantity: int | None, time: datetime = MONDAY, **columns
) -> dict:
    defaults = {
        "event_type": MOVEMENT,
        "warehouse_id": "WH-01",
        "warehouse_country": "Northland",
        "movement_type": "SALE" if (quantity or 0) < 0 else "RESTOCK",
        "quantity_change": quantity,
    }
    return make_raw_row(time, **{**defaults, **columns})


def make_price_update(price: float | None, time: datetime = MONDAY, **columns) -> dict:
    return make_raw_row(
        time, **{"event_type": PRICE_UPDATE, "new_price": price, **columns}
    )


def make_product_version(
    price: float | None, start=HISTORY_START, end=OPEN_END_TS, **columns
) -> dict:
    return {
        "product_id": "10001",
        "product_description": "RAKE",
        "unit_price": price,
        "effective_start_ts": start,
        "effective_end_ts": end,
        "is_current": end == OPEN_END_TS,
        **columns,
    }


def make_invoice_line(
    code: str | None,
    price: float | None = 1.0,
    description: str | None = "RAKE",
    **columns,
) -> dict:
    defaults = {
        "row_id": next(_offsets),
        "sheet_name": "FY 2024",
        "invoice": "500001",
        "country": "Northland",
    }
    return {
        **defaults,
        "stock_code": code,
        "price": price,
        "description": description,
        **columns,
    }


def serialize_payload(event: dict) -> str:
    return json.dumps(
        {
            name: event[name]
            for name in schemas.PAYLOAD.names
            if event.get(name) is not None
        }
    )


def message(event: dict, **columns) -> dict:
    """Build the source Kafka message for a raw row."""
    key = event.get("product_id")
    return {
        "message_key": None if key is None else key.encode(),
        "message_value": serialize_payload(event).encode(),
        **{name: event[name] for name in schemas.KAFKA_METADATA.names},
        **columns,
    }


def create_dataframe(spark: SparkSession, schema: StructType, rows) -> DataFrame:
    return spark.createDataFrame(_create_arrow_table(schema, rows), schema)


def bronze(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_dataframe(spark, schemas.BRONZE, rows)


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    """Return the valid raw rows, projected to the clean table's schema."""
    return get_valid_deliveries(bronze(spark, *rows))


def versions(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_dataframe(spark, schemas.PRODUCT_VERSIONS, rows)


def messages(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of Kafka messages from raw rows."""
    return create_dataframe(spark, schemas.MESSAGES, map(message, rows))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first and timestamps in UTC."""
    table = _collect_as_arrow(result)
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(
        rows, key=lambda row: [(value is not None, _sort_key(value)) for value in row]
    )


def assert_dataframes_equal(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float error from summation order."""
    actual, expected = _collect_as_arrow(result), _collect_as_arrow(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(values(actual), values(expected)):
        if actual_row != expected_row:
            assert list(actual_row) == [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]


class InputTables:
    """A directory of Parquet input tables, exposed as DuckDB views."""

    def __init__(self, folder: str):
        self.folder = folder
        self._connection = duckdb.connect()
        self._connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            self._connection.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def sql(self, statement: str) -> pa.Table:
        return self._connection.sql(statement).to_arrow_table()


def write_tables(folder: Path, **rows_by_table: list[dict]) -> InputTables:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _create_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return InputTables(str(folder))


def _collect_as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _create_arrow_table(schema: StructType, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _sort_key(value):
    return float(f"{value:.9g}") if isinstance(value, float) else value
