"""DuckDB reference SQL for the queries in `monitors`."""

from stockflow.plans.inputs_sql import ARRIVAL_ORDER, EVENT_CTES, FLOWS

HOURLY_FLOWS = f"""
WITH {EVENT_CTES}
SELECT warehouse_id, date_trunc('hour', event_ts) AS hour_start, {FLOWS}, count(*) FILTER (is_late) AS late_count
FROM movements WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""

THRESHOLD_CROSSINGS = f"""
WITH {EVENT_CTES},
balances AS (
    SELECT *, (sum(units) OVER (PARTITION BY product_id, warehouse_id ORDER BY {ARRIVAL_ORDER}))::BIGINT AS balance
    FROM movements)
SELECT event_id, product_id, warehouse_id, kafka_timestamp, balance, if(balance < 10, 'raised', 'cleared') AS alert
FROM balances
QUALIFY (balance < 10)
    != lag(balance < 10, 1, false) OVER (PARTITION BY product_id, warehouse_id ORDER BY {ARRIVAL_ORDER})
"""

SALES_AFTER_CHANGES = f"""
WITH {EVENT_CTES}
SELECT u.event_id, u.product_id, u.event_ts, u.new_price, count(*) AS sale_count, sum(-s.units)::BIGINT AS units_sold
FROM updates u
JOIN sales s ON s.product_id = u.product_id AND s.event_ts >= u.event_ts AND s.event_ts < u.event_ts + INTERVAL 1 HOUR
GROUP BY ALL
"""

ENRICHED_EVENTS = f"""
WITH {EVENT_CTES},
products AS (
    FROM product_versions WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY effective_start_ts DESC NULLS LAST, unit_price DESC NULLS LAST,
            product_description DESC NULLS LAST) = 1)
SELECT event_id, event_type, e.product_id, e.warehouse_id, p.product_id IS NOT NULL AS product_known,
    p.product_description AS current_description, p.unit_price AS current_price, s.country AS site_country
FROM clean e
LEFT JOIN products p ON p.product_id = e.product_id
LEFT JOIN warehouse_sites s ON s.warehouse_id = e.warehouse_id
"""

REJECTION_RATES = f"""
WITH {EVENT_CTES},
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, kafka_timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM judged)
SELECT window_start, count(*) AS row_count, count(quarantine_reason) AS invalid_count,
    count(*) FILTER (quarantine_reason IS NULL AND is_late) AS late_count, invalid_count / row_count AS invalid_share
FROM windowed GROUP BY window_start
"""

SENDING_SESSIONS = """
WITH starts AS (
    SELECT warehouse_id, kafka_timestamp,
        kafka_timestamp > lag(kafka_timestamp) OVER (PARTITION BY warehouse_id ORDER BY kafka_timestamp)
                          + INTERVAL 30 MINUTES AS after_silence
    FROM bronze_events WHERE warehouse_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY warehouse_id ORDER BY kafka_timestamp) AS session
    FROM starts)
SELECT warehouse_id, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen, count(*) AS row_count
FROM numbered GROUP BY warehouse_id, session
"""
