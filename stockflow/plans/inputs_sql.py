"""Shared CTEs and SQL builders for the DuckDB reference queries. Assumes a UTC session time zone."""

OPEN_END = "TIMESTAMPTZ '9999-12-31 23:59:59+00'"
HISTORY_START = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
ARRIVAL_ORDER = "kafka_timestamp, kafka_partition, kafka_offset"
KNOWN_TYPES = "('SALE', 'RESTOCK', 'RETURN', 'TRANSFER', 'ADJUSTMENT')"
FLOWS = """count(*) AS movement_count,
    sum(greatest(units, 0))::BIGINT AS units_in, sum(greatest(-units, 0))::BIGINT AS units_out"""


def _json_value(path: str, json_types: str, sql_type: str) -> str:
    return f"if(json_type(body, '$.{path}') IN ({json_types}), TRY_CAST(body ->> '$.{path}' AS {sql_type}), NULL)"


def json_text(path: str) -> str:
    """Build SQL that extracts a JSON string or number from the `body` column as VARCHAR."""
    return _json_value(path, "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'", "VARCHAR")


def json_integer(path: str, sql_type: str) -> str:
    """Build SQL that extracts a JSON integer from the `body` column as `sql_type`, or NULL on overflow."""
    return _json_value(path, "'BIGINT', 'UBIGINT'", sql_type)


def json_number(path: str) -> str:
    """Build SQL that extracts any JSON number from the `body` column as DOUBLE."""
    return _json_value(path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def validated_rows_sql(bronze_table: str) -> str:
    """Build SQL that adds event time, lateness and quarantine reason columns to bronze rows."""
    return rf"""
    SELECT *,
        if(regexp_full_match(trim(event_timestamp),
                             '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?'),
           TRY_CAST(trim(event_timestamp) AS TIMESTAMPTZ), NULL) AS event_ts,
        round((floor(epoch(kafka_timestamp)) - floor(epoch(event_ts))) / 6) / 10 AS late_by_minutes,
        late_by_minutes > 30 AS is_late,
        CASE WHEN product_id IS NULL THEN 'missing_product_id'
             WHEN movement_type = 'RESTOCK' AND quantity_change < 0 THEN 'negative_restock'
             WHEN event_type = 'inventory_movement' AND warehouse_id IS NULL THEN 'missing_warehouse'
             WHEN event_type = 'price_update' AND coalesce(new_price, 0) <= 0 THEN 'invalid_price'
             WHEN event_id IS NULL THEN 'other' END AS quarantine_reason
    FROM {bronze_table}"""


def deduplicated_events_sql(validated_rows: str) -> str:
    """Build SQL that deduplicates by event ID, keeping the first valid delivery."""
    return f"""
    SELECT * EXCLUDE (raw_json, quarantine_reason) FROM {validated_rows} WHERE quarantine_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {ARRIVAL_ORDER}) = 1"""


def stock_levels_sql(events: str) -> str:
    """Build SQL that aggregates clean events into stock levels."""
    return f"""
    SELECT product_id, product_description, warehouse_id, warehouse_country,
        sum(quantity_change)::BIGINT AS quantity_on_hand, count(*) AS movement_count, max(event_ts) AS last_movement_ts
    FROM {events} WHERE event_type = 'inventory_movement' GROUP BY ALL"""


def latest_price_updates_sql(events: str) -> str:
    """Build SQL that selects the latest price update per product from clean events."""
    return f"""
    SELECT product_id, event_id, product_description, new_price AS unit_price, event_ts
    FROM {events} WHERE event_type = 'price_update'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_ts DESC NULLS LAST, event_id DESC) = 1"""


def merged(dimension: str, events: str) -> str:
    """Build SQL that returns the dimension after an SCD Type 2 merge of one batch of clean events."""
    return f"""
    WITH batch AS ({latest_price_updates_sql(events)}),
    kept AS (
        SELECT d.* REPLACE (
            if(b.product_id IS NULL, d.effective_end_ts, b.event_ts) AS effective_end_ts,
            if(b.product_id IS NULL, d.is_current, false) AS is_current)
        FROM {dimension} d
        LEFT JOIN batch b ON b.product_id = d.product_id AND d.is_current AND b.unit_price != d.unit_price)
    FROM kept
    UNION ALL
    SELECT product_id, product_description, unit_price, event_ts, {OPEN_END}, true
    FROM batch ANTI JOIN (FROM kept WHERE is_current) USING (product_id)"""


# Defines `judged`, `quarantine`, `clean`, `movements`, `updates`, `sales` and `stock` from the bronze events.
EVENT_CTES = f"""
judged AS ({validated_rows_sql("bronze_events")}),
quarantine AS (
    SELECT * EXCLUDE (quarantine_reason), true AS is_invalid, quarantine_reason
    FROM judged WHERE quarantine_reason IS NOT NULL),
clean AS ({deduplicated_events_sql("judged")}),
movements AS (
    SELECT *, coalesce(quantity_change, 0)::BIGINT AS units, coalesce(event_ts, kafka_timestamp) AS moved_at
    FROM clean WHERE event_type = 'inventory_movement'),
updates AS (FROM clean WHERE event_type = 'price_update'),
sales AS (FROM movements WHERE movement_type = 'SALE' AND units < 0),
stock AS ({stock_levels_sql("clean")})"""

# Defines `ingested`: pending topic messages parsed into bronze rows, without the ingestion timestamp.
MESSAGE_CTES = f"""
bodies AS (
    SELECT *, decode(message_value) AS raw_json, if(json_valid(raw_json), raw_json, NULL) AS body FROM topic_messages),
ingested AS (
    SELECT {json_text("event_id")} AS event_id,
        {json_text("event_type")} AS event_type,
        {json_text("product_id")} AS product_id,
        {json_text("product_description")} AS product_description,
        {json_text("warehouse_id")} AS warehouse_id,
        {json_text("warehouse_country")} AS warehouse_country,
        {json_text("movement_type")} AS movement_type,
        {json_integer("quantity_change", "INTEGER")} AS quantity_change,
        {json_number("old_price")} AS old_price,
        {json_number("new_price")} AS new_price,
        {json_text("event_timestamp")} AS event_timestamp,
        raw_json, {ARRIVAL_ORDER}
    FROM bodies)"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,]*)'

# Defines `products` (the parsed product file) and `seed` (the initial dimension built from it).
PRODUCT_FILE_CTES = rf"""
records AS (
    SELECT line_no,
        [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
         FOR field IN [regexp_extract(line_text, '^{_CSV_FIELD_PATTERN}', 1),
                       regexp_extract(line_text, '^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})?', 2),
                       regexp_extract(line_text, '^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})?(?:,{_CSV_FIELD_PATTERN})?', 3)]] AS fields
    FROM product_csv_lines WHERE trim(line_text) != '' AND line_text != 'StockCode,description,unit_price'),
products AS (
    SELECT line_no, fields[1] AS product_id, fields[2] AS product_description,
        if(regexp_full_match(fields[3], '[-+\d.eE ]+'), TRY_CAST(fields[3] AS DOUBLE), NULL) AS unit_price
    FROM records),
seed AS (
    SELECT * EXCLUDE (line_no),
        {HISTORY_START} AS effective_start_ts, {OPEN_END} AS effective_end_ts, true AS is_current
    FROM products)"""

# Defines `history`: the complete price history. Requires EVENT_CTES and PRODUCT_FILE_CTES.
PRICE_HISTORY_CTES = f"""
points AS (
    FROM (SELECT product_id, product_description, new_price AS unit_price, event_ts, event_id
          FROM updates WHERE event_ts IS NOT NULL
          UNION ALL
          SELECT product_id, product_description, unit_price, {HISTORY_START}, NULL
          FROM products WHERE product_id IS NOT NULL AND unit_price IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1)
    QUALIFY row_number() OVER (PARTITION BY product_id, event_ts ORDER BY event_id DESC NULLS LAST) = 1),
changes AS (
    FROM points QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY product_id ORDER BY event_ts)),
history AS (
    SELECT product_id, product_description, unit_price, event_ts AS effective_start_ts,
        coalesce(lead(event_ts) OVER in_time, {OPEN_END}) AS effective_end_ts,
        lead(event_ts) OVER in_time IS NULL AS is_current
    FROM changes WINDOW in_time AS (PARTITION BY product_id ORDER BY event_ts))"""
