"""DuckDB reference SQL for the queries in `silver`."""

from stockflow.plans.inputs_sql import ARRIVAL_ORDER, EVENT_CTES, validated_rows_sql

CLEAN_EVENTS = f"WITH {EVENT_CTES} FROM clean"

VALID_DELIVERIES = f"""
WITH {EVENT_CTES}
SELECT * EXCLUDE (raw_json, quarantine_reason) FROM judged WHERE quarantine_reason IS NULL
"""

QUARANTINED_ROWS = f"WITH {EVENT_CTES} FROM quarantine"

VALIDATION_RESULTS = f"""
WITH {EVENT_CTES}
SELECT kafka_partition, kafka_offset, event_id, event_ts, late_by_minutes, is_late,
    quarantine_reason IS NOT NULL AS is_invalid, quarantine_reason
FROM judged
"""

LAYER_COUNTS = f"""
WITH {EVENT_CTES}
SELECT 'clean' AS layer, count(*) AS n, count(*) FILTER (is_late) AS late_events_kept FROM clean
UNION ALL
SELECT 'quarantine', count(*), count(*) FILTER (is_late) FROM quarantine
"""

REJECTIONS_BY_REASON = f"""
WITH {EVENT_CTES}
SELECT quarantine_reason, count(*) AS event_count, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM quarantine GROUP BY ALL
"""

ROWS_PER_REASON = f"WITH {EVENT_CTES} SELECT quarantine_reason, count(*) AS n FROM quarantine GROUP BY ALL"

RULE_OUTCOMES = """
WITH outcomes AS (
    SELECT event_type, event_id IS NULL AS missing_event_id, product_id IS NULL AS missing_product_id,
        movement_type = 'RESTOCK' AND quantity_change < 0 AS negative_restock,
        event_type = 'inventory_movement' AND warehouse_id IS NULL AS missing_warehouse,
        event_type = 'price_update' AND coalesce(new_price, 0) <= 0 AS invalid_price,
        [missing_event_id, missing_product_id, negative_restock, missing_warehouse, invalid_price] AS together
    FROM bronze_events)
SELECT * EXCLUDE (together),
    CASE WHEN list_contains(together, true) THEN 'invalid'
         WHEN list_count(together) < 5 THEN 'undecided'
         ELSE 'valid' END AS verdict,
    count(*) AS row_count
FROM outcomes GROUP BY ALL
"""

REPAIR_OUTCOMES = f"""
WITH {EVENT_CTES},
filled AS (
    SELECT q.* EXCLUDE (event_ts, late_by_minutes, is_late, quarantine_reason) REPLACE (
            coalesce(q.product_id, (
                SELECT min(v.product_id) FROM product_versions v WHERE v.product_description = q.product_description
                HAVING count(DISTINCT v.product_id) = 1)) AS product_id,
            coalesce(q.warehouse_id, (
                SELECT min(s.warehouse_id) FROM warehouse_sites s
                WHERE s.country = q.warehouse_country AND q.event_type = 'inventory_movement'
                HAVING count(*) = 1)) AS warehouse_id),
        quarantine_reason AS first_reason
    FROM quarantine q),
again AS ({validated_rows_sql("filled")})
SELECT kafka_partition, kafka_offset, event_id, first_reason AS quarantine_reason, product_id, warehouse_id,
    CASE WHEN again.quarantine_reason IS NOT NULL THEN 'still_invalid'
         WHEN event_id IN (SELECT event_id FROM clean) THEN 'duplicate'
         WHEN row_number() OVER (PARTITION BY event_id, again.quarantine_reason ORDER BY {ARRIVAL_ORDER}) > 1
             THEN 'duplicate'
         ELSE 'recovered' END AS outcome
FROM again
"""
