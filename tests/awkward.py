"""Small synthetic input tables with a high density of edge cases.

Values are drawn from short lists, so ties, duplicates, nulls and boundary values occur frequently.
The data is skewed: one product accounts for about half of the rows.
"""

import json
from datetime import timedelta, timezone
from pathlib import Path
from random import Random

from stockflow.domain import (
    HISTORY_START,
    MOVEMENT,
    MOVEMENT_TYPES,
    OPEN_END_TS,
    PRICE_UPDATE,
)
from tests.support import (
    MONDAY,
    InputTables,
    serialize_payload,
    make_invoice_line,
    message,
    make_product_version,
    write_tables,
)

PRODUCTS = ["10001"] * 8 + [
    "10002",
    "10003",
    "9",
    "10001 ",
    "10004é",
    "10004𝄞",
    "10004～",
    "",
    None,
]
DESCRIPTIONS = [
    "RAKE",
    "RAKE",
    "RAKE ",
    'HOE, 9" WIDE',
    "A\\B",
    "[NEW] 竹",
    "true",
    "",
    None,
]
WAREHOUSES = ["WH-01"] * 6 + ["WH-02", "WH-02", "wh-01", "", None]
COUNTRIES = ["Northland", "Northland", "Twinland", "Ålv", None]
PRICES = [1.0, 1.0, 2.5, 2.5, 2.5005, 7.0, 7.0, 0.0, -0.0, -3.0, None]
QUANTITIES = [-30, -10, -9, -4, -1, -1, 0, 1, 9, 10, 10, 40, 40, 9000, None]
DELAY_SECONDS = [
    0,
    0,
    0,
    0,
    0.4,
    -3,
    -90,
    1802,
    1803,
    3600,
    10_800,
    86_400,
    40 * 86_400,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '[{"event_id": "x"}]',
    '{"event_id": "x',
    "{'event_id': 'x'}",
    "{} {}",
    "{}",
]
SCHEMA_DRIFT_FIELDS = [
    {"quantity_change": "7"},
    {"quantity_change": 1.5},
    {"quantity_change": 2**31},
    {"quantity_change": 2**63},
    {"new_price": "NaN"},
    {"new_price": 3},
    {"product_id": 10001},
    {"product_id": True, "productId": 10002},
    {"product_id": None, "productId": "10003"},
    {"warehouse_id": ["WH-01"], "Event_Id": "x", "a.b": None},
    {"source_system": {"name": "erp"}, "unit_cost": 2},
    {"lot": {"code": 7, "pallets": [1, [2], None]}},
    {"lot": {"code": False, "pallets": 3}},
    {"lot": "L1", "unit_cost": "2"},
]
PRODUCT_LINES = [
    "StockCode,description,unit_price",
    "10001,RAKE,tba",
    "10001,RAKE,1.0",
    '10001," HOE, 9"" WIDE", 2.5 ,ignored',
    '10002,A\\B,"4,75"',
    "10003,,7",
    "10003,,7",
    '10005,"",NaN',
    "10006",
    ",NO CODE,1e1",
    "#10007,RAKE ,.5",
    "   ",
    "",
    "StockCode,description,unit_price",
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> InputTables:
    rng = Random(seed)
    # Days and hours cluster around the drills' pause points and the models' cutoff times.
    history = _generate_event_log(
        rng,
        rows=700,
        days=[6, 7, 21, 21, 21, 27, 34, 35, 41],
        first_offset=5_000_000_000,
    )
    backlog = _generate_event_log(
        rng, rows=250, days=[42, 49, 49, 50], first_offset=6_000_000_000
    )
    warehouse_countries = {
        "WH-01": "Northland",
        "WH-02": "Twinland",
        "WH-03": "Twinland",
    }
    return write_tables(
        folder,
        bronze_events=history,
        topic_messages=[
            message(row, message_value=row["raw_json"] and row["raw_json"].encode())
            for row in backlog
        ],
        product_csv_lines=[
            {"line_no": 2 * n, "line_text": line}
            for n, line in enumerate(PRODUCT_LINES)
        ],
        product_versions=[
            *(_generate_product_version(rng) for _ in range(70)),
            make_product_version(1.0, product_description="RAKE "),
        ],
        transfer_notes=[
            _generate_transfer_note(Random(index), index, history)
            for index in range(1500)
        ],
        opening_stock=_generate_opening_stock(rng),
        retail_transactions=[_generate_invoice_line(rng) for _ in range(400)],
        warehouse_sites=[
            {"warehouse_id": site, "country": country}
            for site, country in warehouse_countries.items()
        ],
    )


def _generate_event_log(
    rng: Random, rows: int, days: list[int], first_offset: int
) -> list[dict]:
    choice = rng.choice
    events = []
    for offset in rng.sample(range(first_offset, first_offset + rows + 20), rows):
        minutes = choice([0, 510, 540, 660, 690, 690, 720, 720, 750, 780, 1439])
        arrival_ts = MONDAY + timedelta(
            days=choice(days),
            minutes=minutes,
            microseconds=choice([0, 0, 0, 1, 999_999]),
        )
        event_ts = arrival_ts - timedelta(seconds=choice(DELAY_SECONDS))
        local_ts = event_ts.astimezone(timezone(timedelta(hours=-5)))
        timestamps = [event_ts] * 9 + [
            local_ts,
            event_ts.replace(tzinfo=None),
            HISTORY_START,
        ]
        row = {
            "event_id": choice(
                [f"e{rng.randrange(1500)}"] * 20 + ["flood", "flood", "", None]
            ),
            "event_type": choice(
                [MOVEMENT] * 12 + [PRICE_UPDATE] * 6 + ["price_update ", None]
            ),
            "product_id": choice(PRODUCTS),
            "product_description": choice(DESCRIPTIONS),
            "warehouse_id": choice(WAREHOUSES),
            "warehouse_country": choice(COUNTRIES),
            "movement_type": choice(
                [*MOVEMENT_TYPES, "SALE", "SALE", "SALE", "sale", None]
            ),
            "quantity_change": choice(QUANTITIES * 6 + [-(2**31), 2**31 - 1]),
            "old_price": choice(PRICES),
            "new_price": choice(PRICES),
            "event_timestamp": choice(
                [
                    *(ts.isoformat() for ts in timestamps),
                    "2026-02-31T10:15:00",
                    "10:15",
                    None,
                ]
            ),
            "kafka_timestamp": arrival_ts,
            "kafka_partition": choice([0, 0, 0, 0, 1, 7]),
            "kafka_offset": offset,
            "ingestion_timestamp": arrival_ts.replace(minute=0, microsecond=0)
            + timedelta(hours=choice([1, 1, 1, 30])),
        }
        drifted_json = json.dumps(
            {**json.loads(serialize_payload(row)), **choice(SCHEMA_DRIFT_FIELDS)}
        )
        events.append(
            {
                **row,
                "raw_json": choice(
                    [serialize_payload(row)] * 6
                    + [drifted_json, drifted_json, choice(MALFORMED_PAYLOADS)]
                ),
            }
        )
    return events


def _generate_product_version(rng: Random) -> dict:
    choice = rng.choice
    timestamps = [
        *(
            HISTORY_START + timedelta(days=days)
            for days in (0, 0, 3, 10, 19, 20, 25, 90)
        ),
        None,
    ]
    return make_product_version(
        choice(PRICES),
        choice(timestamps),
        choice([*timestamps, OPEN_END_TS, OPEN_END_TS]),
        product_id=choice([product for product in PRODUCTS if product != "10003"]),
        product_description=choice([text for text in DESCRIPTIONS if text != "RAKE "]),
        is_current=choice([True, False, False, None]),
    )


def _generate_opening_stock(rng: Random) -> list[dict]:
    return [
        {
            "product_id": product,
            "product_description": description,
            "warehouse_id": "WH-01",
            "warehouse_country": country,
            "quantity_on_hand": rng.choice([5, -5, None]),
            "movement_count": 2,
            "last_movement_ts": rng.choice(
                [HISTORY_START, MONDAY + timedelta(days=99), None]
            ),
        }
        for product in ("10001", "10002", "77777")
        for description in ("RAKE", "", None)
        for country in ("Northland", None)
    ]


def _generate_invoice_line(rng: Random) -> dict:
    choice = rng.choice
    return make_invoice_line(
        choice(
            [
                *PRODUCTS,
                "010001",
                "9" * 45,
                " 10001",
                "FREIGHT",
                *(str(20_000 + n) for n in range(25)),
            ]
        ),
        choice(PRICES),
        choice([*DESCRIPTIONS, " ", "TWO\nLINES", *(f"TEXT {n}" for n in range(150))]),
        sheet_name=choice(["FY 2024", "FY 2025", "_odd/name: 100%*"]),
        invoice=choice(["500001"] * 5 + ["C500002", "c500003", "", None]),
        quantity=choice(QUANTITIES),
        invoice_date=choice([MONDAY, MONDAY + timedelta(microseconds=1), None]),
        customer_id=choice([2**40, None]),
        country=choice([*COUNTRIES, *"ABCDEFGH", ""]),
    )


def _generate_transfer_note(rng: Random, index: int, history: list[dict]) -> dict:
    return {
        "note_id": 3 * index,
        "noted_at": MONDAY,
        "event_id": rng.choice(
            [rng.choice(history)["event_id"]] * 3 + ["unreadable", None]
        ),
        "to_warehouse_id": rng.choice([*WAREHOUSES, None, None]),
        "units_received": rng.choice([1, 1, 4, 9, 0, -1, None]),
        "is_final": rng.choice([True, False, False, None]),
    }
