"""DuckDB reference SQL for the expected results of the `dimension` queries."""

from stockflow.plans.inputs_sql import (
    EVENT_CTES,
    HISTORY_START,
    OPEN_END,
    PRICE_HISTORY_CTES,
    PRODUCT_FILE_CTES,
    latest_price_updates_sql,
    merged,
)
from stockflow.plans.retail_sql import PRODUCT_LIST

SEED_VERSIONS = f"WITH {PRODUCT_FILE_CTES} FROM seed"

SEED_VERSIONS_FROM_INVOICES = rf"""
SELECT regexp_replace(stock_code, '[\r\n]+', ' ', 'g') AS product_id,
    nullif(regexp_replace(description, '[\r\n]+', ' ', 'g'), '') AS product_description,
    unit_price, {HISTORY_START} AS effective_start_ts, {OPEN_END} AS effective_end_ts, true AS is_current
FROM ({PRODUCT_LIST})
"""

VERSIONS_AFTER_ONE_BATCH = (
    f"WITH {EVENT_CTES} FROM ({merged('product_versions', 'clean')})"
)

VERSIONS_AFTER_FRESH_UPDATES = f"""
WITH {EVENT_CTES},
fresh AS (
    FROM updates u
    WHERE event_ts IS NOT NULL AND NOT EXISTS (
        FROM product_versions v WHERE v.product_id = u.product_id AND is_current AND effective_start_ts >= event_ts))
FROM ({merged("product_versions", "fresh")})
"""

_NEXT_WEEK = "(SELECT max(week) + 1 FROM states)"

VERSIONS_AFTER_WEEKLY_BATCHES = f"""
WITH RECURSIVE {EVENT_CTES}, {PRODUCT_FILE_CTES},
weekly AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY date_trunc('week', kafka_timestamp)) AS week FROM updates),
states AS (
    SELECT 0::BIGINT AS week, * FROM seed
    UNION ALL
    SELECT {_NEXT_WEEK}, *
    FROM ({merged("(SELECT * EXCLUDE (week) FROM states)", f"(FROM weekly WHERE week = {_NEXT_WEEK})")})
    WHERE {_NEXT_WEEK} <= (SELECT max(week) FROM weekly))
SELECT * EXCLUDE (week) FROM states WHERE week = (SELECT max(week) FROM states)
"""

COMPLETE_HISTORY = (
    f"WITH {EVENT_CTES}, {PRODUCT_FILE_CTES}, {PRICE_HISTORY_CTES} FROM history"
)

REPAIRED_VERSIONS = f"""
WITH best AS (
    SELECT * REPLACE (coalesce(
        effective_start_ts,
        max(greatest(effective_start_ts + INTERVAL 1 MICROSECOND, nullif(effective_end_ts, {OPEN_END})))
            FILTER (effective_start_ts IS NOT NULL) OVER (PARTITION BY product_id),
        {HISTORY_START}) AS effective_start_ts)
    FROM product_versions v WHERE product_id IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY product_id
        ORDER BY unit_price IS NULL, v.effective_start_ts IS NULL AND is_current IS NOT TRUE) = 1),
points AS (
    FROM best
    QUALIFY row_number() OVER (
        PARTITION BY product_id, effective_start_ts
        ORDER BY is_current DESC, effective_end_ts DESC, unit_price DESC, product_description DESC) = 1)
SELECT product_id, product_description, unit_price, effective_start_ts,
    lead(effective_start_ts, 1, {OPEN_END}) OVER in_time AS effective_end_ts,
    lead(effective_start_ts) OVER in_time IS NULL AS is_current
FROM points WINDOW in_time AS (PARTITION BY product_id ORDER BY effective_start_ts)
"""

LATEST_PRICES = f"WITH {EVENT_CTES} {latest_price_updates_sql('clean')}"

MISSING_CURRENT_VERSION = f"""
WITH {EVENT_CTES},
lacking AS (
    SELECT product_id, count(*) AS update_count,
        (SELECT count(*) FROM product_versions v WHERE v.product_id = updates.product_id) AS stored_versions
    FROM updates ANTI JOIN (FROM product_versions WHERE is_current) USING (product_id) GROUP BY product_id)
SELECT *, if(stored_versions = 0, 'new', 'orphaned') AS status FROM lacking
"""

HISTORY_LISTING = """
FROM product_versions QUALIFY count(product_id) OVER (PARTITION BY product_id) > 1
ORDER BY product_id, effective_start_ts NULLS FIRST, effective_end_ts NULLS FIRST, unit_price NULLS FIRST,
    product_description NULLS FIRST, is_current NULLS FIRST
LIMIT 30
"""

VERSION_STATS = """
SELECT count(*) AS total_rows, count(DISTINCT product_id) AS products, count(*) FILTER (is_current) AS current_rows,
    count(DISTINCT product_id) FILTER (versions > 1) AS products_with_history
FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS versions FROM product_versions)
"""

PRICE_LIST_AS_OF = """
SELECT product_id, unit_price, effective_start_ts, count(*) OVER (PARTITION BY product_id) AS versions_in_force
FROM product_versions
WHERE product_id IS NOT NULL
    AND effective_start_ts <= TIMESTAMPTZ '2026-01-20 00:00:00+00'
    AND effective_end_ts > TIMESTAMPTZ '2026-01-20 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY effective_start_ts DESC, unit_price DESC NULLS LAST) = 1
"""
