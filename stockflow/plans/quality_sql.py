"""DuckDB reference SQL for the queries in `quality`."""

from stockflow.plans.inputs_sql import (
    ARRIVAL_ORDER,
    EVENT_CTES,
    KNOWN_TYPES,
    OPEN_END,
    merged,
)

_BOTH_LAYERS = """(
    SELECT 'bronze' AS layer, * FROM bronze_events UNION ALL BY NAME SELECT 'clean' AS layer, * FROM clean)"""
_UNKNOWN_TYPE = (
    f"event_type = 'inventory_movement' AND movement_type NOT IN {KNOWN_TYPES}"
)
_NEGATIVE_RESTOCK = "movement_type = 'RESTOCK' AND quantity_change < 0"
_OTHER_EVENT_TYPE = "event_type NOT IN ('inventory_movement', 'price_update')"
_ROW_COUNT_MISMATCH = "SELECT 1 FROM judged HAVING count(*) != count(quarantine_reason) + (SELECT count(*) FROM clean)"


def _overlapping_versions_sql(dimension: str) -> str:
    periods = (
        f"(SELECT product_id, effective_start_ts, effective_end_ts FROM {dimension})"
    )
    return f"""
    FROM {periods} one(product_id, start_ts, end_ts)
    JOIN {periods} other(product_id, other_start_ts, other_end_ts) USING (product_id)
    WHERE start_ts < other_end_ts AND other_start_ts < end_ts AND start_ts != other_start_ts"""


def _wrong_current_counts_sql(dimension: str) -> str:
    return f"""
    SELECT product_id, count(*) FILTER (is_current) AS current_count
    FROM {dimension} GROUP BY 1 HAVING current_count != 1"""


def _rule_violations_sql(
    table: str, column: str, rule: str, condition: str, least_rows: int = 1
) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name,
        {column}::VARCHAR AS bad_value, count(*) AS row_count
    FROM {table} WHERE {condition} GROUP BY {column} HAVING count(*) >= {least_rows}"""


def _not_null_check(table: str, column: str) -> tuple[str, str, str]:
    return table, f"not_null_{column}", f"FROM {table} WHERE {column} IS NULL"


def _unique_check(table: str, column: str) -> tuple[str, str, str]:
    return (
        table,
        f"unique_{column}",
        f"SELECT {column} FROM {table} GROUP BY 1 HAVING count({column}) > 1",
    )


_SUITE = [
    _not_null_check("clean", "event_id"),
    _not_null_check("clean", "product_id"),
    _not_null_check("quarantine", "quarantine_reason"),
    _not_null_check("quarantine_summary", "quarantine_reason"),
    _not_null_check("stock_levels", "product_id"),
    _not_null_check("stock_levels", "warehouse_id"),
    _not_null_check("dim_product", "product_id"),
    _not_null_check("dim_product", "unit_price"),
    _not_null_check("dim_product", "is_current"),
    _not_null_check("low_stock_alerts", "product_id"),
    _unique_check("clean", "event_id"),
    _unique_check("quarantine_summary", "quarantine_reason"),
    (
        "clean",
        "accepted_values_event_type",
        f"SELECT DISTINCT event_type FROM clean WHERE {_OTHER_EVENT_TYPE}",
    ),
    ("clean", "movement_types_known", f"FROM clean WHERE {_UNKNOWN_TYPE}"),
    ("clean", "restock_never_negative", f"FROM clean WHERE {_NEGATIVE_RESTOCK}"),
    ("clean", "layer_reconciliation", _ROW_COUNT_MISMATCH),
    ("dim_product", "versions_no_overlap", _overlapping_versions_sql("dim_product")),
    ("dim_product", "one_current_version", _wrong_current_counts_sql("dim_product")),
]

_SUITE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS violations FROM ({violations_sql})"
    for table, check, violations_sql in _SUITE
)

# Quality report over the `judged`, `quarantine`, `clean`, `stock_levels` and `dim_product` tables.
CHECKED_LAYERS = f"""
WITH low_stock_alerts AS (FROM stock_levels WHERE quantity_on_hand < 10),
quarantine_summary AS (SELECT DISTINCT quarantine_reason FROM quarantine)
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status FROM ({_SUITE_COUNTS})
"""

SUITE_REPORT = f"""
WITH {EVENT_CTES}, stock_levels AS (FROM stock), dim_product AS ({merged("product_versions", "clean")})
FROM ({CHECKED_LAYERS})
"""

RULE_VIOLATIONS = " UNION ALL ".join(
    [
        _rule_violations_sql(
            "bronze_events", "event_id", "not_null", "event_id IS NULL"
        ),
        _rule_violations_sql(
            "bronze_events", "product_id", "not_null", "product_id IS NULL"
        ),
        _rule_violations_sql(
            "bronze_events", "event_id", "unique", "event_id IS NOT NULL", least_rows=2
        ),
        _rule_violations_sql(
            "bronze_events", "event_type", "accepted_values", _OTHER_EVENT_TYPE
        ),
        _rule_violations_sql(
            "product_versions", "product_id", "not_null", "product_id IS NULL"
        ),
        _rule_violations_sql(
            "product_versions", "unit_price", "not_null", "unit_price IS NULL"
        ),
        _rule_violations_sql(
            "product_versions", "is_current", "not_null", "is_current IS NULL"
        ),
        _rule_violations_sql(
            "opening_stock", "product_id", "not_null", "product_id IS NULL"
        ),
        _rule_violations_sql(
            "opening_stock", "warehouse_id", "not_null", "warehouse_id IS NULL"
        ),
    ]
)

UNKNOWN_MOVEMENT_TYPES = f"""
WITH {EVENT_CTES}
SELECT layer, kafka_partition, kafka_offset, event_id, movement_type FROM {_BOTH_LAYERS} WHERE {_UNKNOWN_TYPE}
"""

NEGATIVE_RESTOCKS = f"""
WITH {EVENT_CTES}
SELECT layer, kafka_partition, kafka_offset, event_id, quantity_change FROM {_BOTH_LAYERS} WHERE {_NEGATIVE_RESTOCK}
"""

DAILY_RECONCILIATION = f"""
WITH {EVENT_CTES},
fates AS (
    SELECT kafka_timestamp::DATE AS arrival_date, quarantine_reason IS NULL AS valid,
        row_number() OVER (PARTITION BY event_id, valid ORDER BY {ARRIVAL_ORDER}) AS delivery
    FROM judged)
SELECT arrival_date, count(*) AS bronze_n, count(*) FILTER (valid AND delivery = 1) AS clean_n,
    count(*) FILTER (NOT valid) AS quarantine_n, count(*) FILTER (valid AND delivery > 1) AS repeats_n,
    bronze_n = clean_n + quarantine_n AS balanced
FROM fates GROUP BY ROLLUP (arrival_date)
"""

OVERLAPPING_VERSIONS = _overlapping_versions_sql("product_versions")

WRONG_CURRENT_COUNTS = _wrong_current_counts_sql("product_versions")

CONTINUITY_PROBLEMS = f"""
WITH versions AS (
    SELECT product_id, effective_start_ts AS starts, effective_end_ts AS ends, coalesce(is_current, false) AS flagged
    FROM product_versions WHERE product_id IS NOT NULL),
timed AS (FROM versions WHERE starts IS NOT NULL AND ends IS NOT NULL),
problems AS (
    SELECT product_id, 'untimed' AS problem FROM versions WHERE starts IS NULL OR ends IS NULL
    UNION ALL SELECT product_id, 'inverted' FROM timed WHERE ends < starts
    UNION ALL SELECT product_id, 'same_start' FROM timed QUALIFY count(*) OVER (PARTITION BY product_id, starts) > 1
    UNION ALL SELECT product_id, 'wrong_flag' FROM timed WHERE flagged != (ends = {OPEN_END})
    UNION ALL SELECT product_id, 'gap' FROM timed t
        WHERE starts > (SELECT max(e.ends) FROM timed e WHERE e.product_id = t.product_id AND e.starts < t.starts))
SELECT *, count(*) AS row_count FROM problems GROUP BY ALL
"""

UNKNOWN_IDS = f"""
WITH {EVENT_CTES}
SELECT 'product_id' AS column_name, product_id AS unknown_value,
    count(*) AS event_count, min(kafka_timestamp) AS first_seen
FROM clean ANTI JOIN product_versions USING (product_id) GROUP BY product_id
UNION ALL
SELECT 'warehouse_id', warehouse_id, count(*), min(kafka_timestamp)
FROM clean ANTI JOIN warehouse_sites USING (warehouse_id) WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id
"""

SIGN_PROBLEMS = f"""
WITH {EVENT_CTES}
SELECT event_id, product_id, warehouse_id, movement_type, quantity_change,
    CASE WHEN quantity_change IS NULL THEN 'missing'
         WHEN quantity_change = 0 THEN 'zero'
         WHEN quantity_change > 0 AND movement_type IN ('SALE', 'TRANSFER') THEN 'wrong_sign'
         WHEN quantity_change < 0 AND movement_type IN ('RESTOCK', 'RETURN') THEN 'wrong_sign' END AS problem
FROM movements WHERE movement_type IN {KNOWN_TYPES} AND problem IS NOT NULL
"""
