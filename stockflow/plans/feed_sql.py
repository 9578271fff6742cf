"""DuckDB reference SQL for the expected results of the `feed` queries."""

from stockflow.plans.inputs_sql import EVENT_CTES, MESSAGE_CTES

ROWS_PER_EVENT_TYPE = "SELECT event_type, count(*) AS n FROM bronze_events GROUP BY ALL"

DUPLICATE_TOTALS = """
SELECT count(*) AS total_rows, count(DISTINCT event_id) AS distinct_event_ids,
    total_rows - distinct_event_ids AS duplicate_count, total_rows - count(event_id) AS null_id_rows
FROM bronze_events
"""

REDELIVERIES = """
SELECT event_id, count(*) AS deliveries,
    count(DISTINCT (event_type, product_id, product_description, warehouse_id, warehouse_country, movement_type,
                    quantity_change, old_price, new_price, event_timestamp)) AS payload_variants,
    min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
    last_seen > first_seen + INTERVAL 3 HOURS AS beyond_allowance
FROM bronze_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING deliveries > 1
"""

OFFSET_GAPS = """
SELECT kafka_partition,
    lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) + 1 AS first_missing,
    kafka_offset - 1 AS last_missing, kafka_offset - first_missing AS missing_count, kafka_timestamp AS resumed_at
FROM bronze_events QUALIFY missing_count > 0
"""

FRESHNESS = """
WITH waits AS (
    SELECT *, (floor(epoch(ingestion_timestamp)) - floor(epoch(kafka_timestamp)))::BIGINT AS waited FROM bronze_events)
SELECT kafka_partition, max(kafka_offset) AS last_offset, max(kafka_timestamp) AS last_arrival,
    max(ingestion_timestamp) AS last_load, avg(waited) AS mean_wait_seconds, max(waited) AS max_wait_seconds,
    (floor(epoch(max(last_arrival) OVER ())) - floor(epoch(last_arrival)))::BIGINT AS quiet_seconds
FROM waits GROUP BY kafka_partition
"""

PARTITION_SKEW = """
WITH top AS (
    SELECT kafka_partition, message_key, count(*) AS messages FROM topic_messages WHERE message_key IS NOT NULL
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY kafka_partition ORDER BY messages DESC, message_key) = 1),
sizes AS (
    SELECT kafka_partition, count(*) AS message_count,
        count(*) / (SELECT count(*) FROM topic_messages) AS message_share,
        coalesce(sum(octet_length(message_value)), 0)::BIGINT AS value_bytes,
        count(DISTINCT message_key) AS distinct_keys
    FROM topic_messages GROUP BY 1)
SELECT sizes.*, decode(message_key) AS top_key, coalesce(messages, 0) AS top_key_count
FROM sizes LEFT JOIN top USING (kafka_partition)
"""

FIELD_TYPES = f"""
WITH {MESSAGE_CTES}
SELECT field.key AS field_name,
    CASE WHEN field.type = 'VARCHAR' THEN 'string'
         WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(field.type) END AS json_type,
    count(*) AS message_count, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
    field.key IN ('event_id', 'event_type', 'product_id', 'product_description', 'warehouse_id', 'warehouse_country',
                  'movement_type', 'quantity_change', 'old_price', 'new_price', 'event_timestamp') AS declared
FROM (FROM bodies WHERE json_type(body) = 'OBJECT') objects, LATERAL json_each(objects.body) field GROUP BY ALL
"""

WATERMARK_DROPS = f"""
WITH {EVENT_CTES},
timed AS (
    SELECT event_ts,
        max(event_ts) OVER (ORDER BY ingestion_timestamp GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM judged WHERE quarantine_reason IS NULL AND event_ts IS NOT NULL),
counts AS (
    SELECT delay_minutes, (SELECT count(*) FROM timed) AS timed_rows,
        (SELECT count(*) FROM timed WHERE event_ts <= front - to_minutes(delay_minutes)) AS dropped_rows
    FROM (SELECT unnest([30, 60, 120, 180, 360, 1440]) AS delay_minutes))
SELECT *, dropped_rows / nullif(timed_rows, 0) AS dropped_share FROM counts
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT event_type, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
        count(*) FILTER ({column}::VARCHAR = '') AS empty_count, count(DISTINCT {column}) AS distinct_count
    FROM bronze_events GROUP BY event_type"""
    for column in (
        "event_id",
        "product_id",
        "product_description",
        "warehouse_id",
        "warehouse_country",
        "movement_type",
        "quantity_change",
        "old_price",
        "new_price",
        "event_timestamp",
    )
)
