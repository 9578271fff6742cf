"""DuckDB reference SQL for the expected results of the `drills` queries."""

from stockflow.plans.inputs_sql import (
    EVENT_CTES,
    MESSAGE_CTES,
    merged,
    stock_levels_sql,
)

_IS_EARLY = "kafka_timestamp < TIMESTAMPTZ '2026-02-23 12:00:00+00'"

MESSAGES_PER_PARTITION = f"""
WITH {MESSAGE_CTES}
SELECT kafka_partition, count(*) AS row_count, count(*) AS distinct_offsets, min(kafka_offset) AS first_offset,
    max(kafka_offset) AS last_offset, count(DISTINCT event_id) AS distinct_event_ids
FROM ingested GROUP BY ALL
"""

# A redelivered event may be written once or twice, depending on which delivery deduplication retained.
RESTART_OUTCOMES = f"""
WITH {EVENT_CTES},
valid AS (SELECT event_id, event_ts, {_IS_EARLY} AS early FROM judged WHERE quarantine_reason IS NULL),
cut AS (SELECT date_trunc('millisecond', max(event_ts)) - INTERVAL 3 HOURS FROM valid WHERE early)
SELECT event_id,
    CASE WHEN bool_or(early) THEN 'first_run'
         WHEN bool_or(coalesce(event_ts > (FROM cut), true)) THEN 'second_run'
         ELSE 'too_late' END AS outcome,
    bool_or(early) AND bool_or(NOT early)
        AND (count(event_ts) < count(*) OR min(event_ts) < max(event_ts)) AS may_repeat
FROM valid GROUP BY event_id
"""

STOCK_AFTER_EACH_RUN = f"""
WITH {EVENT_CTES}
SELECT 1 AS run_no, * FROM ({stock_levels_sql(f"(FROM clean WHERE {_IS_EARLY})")})
UNION ALL SELECT 2, * FROM stock
UNION ALL SELECT 3, * FROM stock
"""

VERSIONS_AFTER_TWO_BATCHES = f"""
WITH {EVENT_CTES},
early AS (FROM clean WHERE {_IS_EARLY}),
late AS (FROM clean WHERE NOT {_IS_EARLY}),
halfway AS ({merged("product_versions", "early")})
FROM ({merged("halfway", "late")})
"""
