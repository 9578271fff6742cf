"""Tests for payload parsing and serialization. The malformed payloads are synthetic."""

import json
from random import Random

from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.operators.cleaning import with_timing
from stockflow.operators.feed import detect_schema_drift
from stockflow.operators.messages import parse_messages, reparse_bronze, to_messages
from stockflow.plans.bronze import bronze_ingest_stream, event_publish
from stockflow.plans.bronze_sql import PARSED_MESSAGES
from stockflow.plans.inputs import Inputs
from tests.support import (
    assert_dataframes_equal,
    at,
    serialize_payload,
    bronze,
    create_dataframe,
    message,
    make_stock_movement,
    make_raw_row,
    collect_records,
    values,
)


def parse_payload_fields(spark, payloads):
    """Parse the payloads and return a dict of non-null fields for each."""
    message_rows = [
        message(
            make_raw_row(),
            message_value=payload.encode() if isinstance(payload, str) else payload,
        )
        for payload in payloads
    ]
    parsed_rows = collect_records(
        parse_messages(create_dataframe(spark, schemas.MESSAGES, message_rows)).orderBy(
            "kafka_offset"
        )
    )
    return [
        {name: row[name] for name in schemas.PAYLOAD.names if row[name] is not None}
        for row in parsed_rows
    ]


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_fields = [
        '"quantity_change": "7"',
        '"quantity_change": 1.5',
        '"quantity_change": 7.0',
        '"quantity_change": 2147483648',
        '"new_price": "1.5"',
        '"new_price": "NaN"',
        '"product_id": true',
        '"product_id": {"id": 1}',
        '"product_id": ["1"]',
        '"product_id": null',
        '"Product_Id": "1"',
    ]
    payloads = [f'{{{field}, "event_id": "kept"}}' for field in invalid_fields]
    assert parse_payload_fields(spark, payloads) == [{"event_id": "kept"}] * len(
        payloads
    )


def test_parsing_preserves_field_values(spark):
    cases = {
        '{"product_id": 10001, "new_price": 3}': {
            "product_id": "10001",
            "new_price": 3.0,
        },
        '{"quantity_change": -2147483648}': {"quantity_change": -(2**31)},
        ' {\n"product_description" : " 20\\u00d730 \\"A\\\\B\\" "} ': {
            "product_description": ' 20×30 "A\\B" '
        },
        '{"product_description": "[NEW]", "event_id": "true"}': {
            "product_description": "[NEW]",
            "event_id": "true",
        },
        '{"product_description": "[NEW]", "note": 1, "note": 2}': {
            "product_description": "[NEW]"
        },
        '{"event_id": ""}': {"event_id": ""},
    }
    assert parse_payload_fields(spark, cases) == list(cases.values())


def test_payload_other_than_single_json_object_yields_no_fields(spark):
    valid_json = '{"event_id": "x", "lot": {"pallets": [1]}, "quantity_change": 3}'
    invalid_payloads = [
        None,
        b"\xff\xfe",
        "null",
        "7",
        f"[{valid_json}]",
        f"{valid_json} x",
        valid_json * 2,
        f"{valid_json}}}",
        "{'event_id': 'x'}",
    ]
    payloads = [
        *invalid_payloads,
        *(valid_json[:length] for length in range(len(valid_json))),
    ]
    assert parse_payload_fields(spark, payloads) == [{}] * len(payloads)


# Each payload is a complete JSON object followed by what looks like the rest of an enclosing structure.
BODIES_WITH_TRAILING_DATA = [
    '{"event_id":"a","product_id":"1"},"quantity_change":5',
    '{"event_id":"c","product_id":"3"},"closed":true} junk',
    '{"event_id":"d"},{"event_id":"e"}',
    '{"event_id":"f"},{"event_id":"g"}]} junk',
    '{"event_id":"h"}],"more":[1',
]


def test_payload_with_trailing_data_yields_no_fields_or_schema_drift(spark):
    assert parse_payload_fields(spark, BODIES_WITH_TRAILING_DATA) == [{}] * len(
        BODIES_WITH_TRAILING_DATA
    )
    reparsed_df = reparse_bronze(
        bronze(
            spark,
            *(make_raw_row(raw_json=payload) for payload in BODIES_WITH_TRAILING_DATA),
        )
    )
    assert set(values(reparsed_df, "event_id", "product_id", "quantity_change")) == {
        (None, None, None)
    }
    messages_df = create_dataframe(
        spark,
        schemas.MESSAGES,
        [
            message(make_raw_row(), message_value=payload.encode())
            for payload in BODIES_WITH_TRAILING_DATA
        ],
    )
    assert detect_schema_drift(messages_df).isEmpty()


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    literals = [
        "12345678.0",
        "1.50",
        "1e3",
        "-0",
        "0",
        "2.5E-7",
        "1e999",
        "9" * 30,
        "0.1" + "0" * 30 + "1",
    ]
    note_field = '"note": "1.0 \\" 2e3 \\\\' + "x" * 50_000 + '"'
    payloads = [
        f'{{{note_field}, "new_price": 1.50, "product_id": {literal}, "lot": {{"code": {literal}}}}}'
        for literal in literals
    ]
    assert parse_payload_fields(spark, payloads) == [
        {"product_id": literal, "new_price": 1.5} for literal in literals
    ]
    reparsed_df = reparse_bronze(
        bronze(spark, *(make_raw_row(raw_json=payload) for payload in payloads))
    )
    assert values(reparsed_df, "product_id", "lot_code") == sorted(
        zip(literals, literals)
    )


def test_malformed_iso_timestamp_parses_to_null(spark):
    timestamps = [
        "2026-02-02T09:30:00.+00:00",
        "2026-02-02T09:30:00.5 UTC+00:00",
        "2026-02-02T09:30:00.5+00:00",
    ]
    parsed_df = with_timing(
        bronze(
            spark,
            *(make_raw_row(event_timestamp=timestamp) for timestamp in timestamps),
        )
    )
    assert values(parsed_df, "event_ts") == [
        (None,),
        (None,),
        (at(hours=9.5, seconds=0.5),),
    ]


def test_fuzzed_payloads_are_rejected_iff_invalid_json(spark):
    rng = Random(3)
    valid_json = '{"event_id": "x", "lot": {"code": "L", "pallets": [1, 2]}, "new_price": 1.5, "product_id": "a b"}'
    start = valid_json.index(",")
    payloads = []
    for _ in range(3000):
        position = rng.randrange(start, len(valid_json) + 1)
        payloads.append(
            valid_json[:position]
            + rng.choice(['"', *"{}[],:\\\t x0", ""])
            + valid_json[position + rng.randrange(3) :]
        )

    def is_json(payload):
        try:
            return bool(json.loads(payload))
        except ValueError:
            return False

    assert [
        payload
        for payload, fields in zip(payloads, parse_payload_fields(spark, payloads))
        if bool(fields) != is_json(payload)
    ] == []


def test_messages_are_keyed_by_product_and_omit_null_fields(spark):
    empty_event = make_raw_row(
        event_id=None,
        product_id=None,
        product_description=None,
        event_timestamp="not set",
    )
    sale = make_stock_movement(
        -2, product_id="", event_timestamp="2026-02-02T04:30:00-05:00"
    )
    message_rows = values(
        to_messages(bronze(spark, empty_event, sale)), "message_key", "message_value"
    )
    utc_payload = {
        **json.loads(serialize_payload(sale)),
        "event_timestamp": "2026-02-02T09:30:00.000000+00:00",
    }
    assert [(key, json.loads(payload)) for key, payload in message_rows] == [
        ("", utc_payload),
        ("unknown", {}),
    ]


def test_ingestion_stores_each_message_once(spark, tables):
    bronze_df = bronze_ingest_stream(spark, tables.folder)
    assert bronze_df.schema == schemas.BRONZE
    assert bronze_df.where("ingestion_timestamp IS NULL").isEmpty()
    assert_dataframes_equal(
        bronze_df.drop("ingestion_timestamp"), tables.sql(PARSED_MESSAGES)
    )


def test_published_events_round_trip_unchanged(spark, tables):
    published_df = event_publish(spark, tables.folder).withColumn(
        "kafka_timestamp", F.current_timestamp()
    )
    compared_columns = [
        "kafka_partition",
        "kafka_offset",
        *schemas.PAYLOAD.names[:-1],
        "event_ts",
    ]
    original_df = with_timing(Inputs(spark, tables.folder).bronze())
    assert_dataframes_equal(
        with_timing(parse_messages(published_df)).select(*compared_columns),
        original_df.select(*compared_columns),
    )
