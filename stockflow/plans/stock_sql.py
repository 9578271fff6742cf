"""DuckDB reference SQL for the queries in `stock`."""

from stockflow.plans.inputs_sql import EVENT_CTES, FLOWS

_LAST_DAY = "(SELECT max(kafka_timestamp)::DATE FROM bronze_events)"

_LEDGER_CTES = f"""{EVENT_CTES},
ledger AS (
    SELECT *, row_number() OVER card AS entry_no, (sum(units) OVER card)::BIGINT AS balance
    FROM movements WINDOW card AS (PARTITION BY product_id, warehouse_id ORDER BY moved_at, event_id))"""

STOCK_LEVELS = f"WITH {EVENT_CTES} FROM stock"

STOCK_WITH_OPENING = f"""
WITH {EVENT_CTES}
SELECT product_id, product_description, warehouse_id, warehouse_country,
    sum(quantity_on_hand)::BIGINT AS quantity_on_hand,
    sum(movement_count)::BIGINT AS movement_count, max(last_movement_ts) AS last_movement_ts
FROM (FROM stock UNION ALL BY NAME FROM opening_stock) GROUP BY ALL
"""

LOW_STOCK = f"WITH {EVENT_CTES} SELECT * EXCLUDE (warehouse_country, movement_count) FROM stock WHERE quantity_on_hand < 10"

STOCK_BY_POSITION = f"""
WITH {EVENT_CTES}
SELECT product_id, warehouse_id,
    first(product_description ORDER BY event_ts DESC NULLS LAST, event_id DESC)
        FILTER (product_description IS NOT NULL) AS product_description,
    sum(quantity_change)::BIGINT AS quantity_on_hand, count(*) AS movement_count,
    count(DISTINCT (product_description, warehouse_country)) AS split_rows
FROM movements GROUP BY 1, 2
"""

LEDGER_ENTRIES = f"""
WITH {_LEDGER_CTES}
SELECT event_id, product_id, warehouse_id, moved_at, entry_no, quantity_change, balance FROM ledger
"""

DAILY_BALANCES = f"""
WITH {EVENT_CTES}
SELECT product_id, warehouse_id, stock_date,
    sum(if(moved_at::DATE = stock_date, units, 0))::BIGINT AS net_change, sum(units)::BIGINT AS closing_balance
FROM movements
JOIN (SELECT DISTINCT kafka_timestamp::DATE AS stock_date FROM bronze_events) ON moved_at::DATE <= stock_date
GROUP BY ALL
"""

LOW_STOCK_EPISODES = f"""
WITH {_LEDGER_CTES},
entries AS (
    SELECT *, count(*) FILTER (balance >= 10) OVER card AS run, lead(moved_at) OVER card AS next_at
    FROM ledger WINDOW card AS (PARTITION BY product_id, warehouse_id ORDER BY entry_no))
SELECT product_id, warehouse_id, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY run) AS episode_no,
    min(moved_at) AS started_at, last(next_at ORDER BY entry_no) AS ended_at,
    min(balance) AS lowest_balance, count(*) AS movement_count
FROM entries WHERE balance < 10 GROUP BY product_id, warehouse_id, run
"""

SHORTFALLS = f"""
WITH {_LEDGER_CTES},
replayed AS (
    SELECT product_id, warehouse_id, sum(units)::BIGINT AS book_balance,
        list_reduce(
            list([units, 0, 0] ORDER BY entry_no),
            lambda state, step: [greatest(state[1] + step[1], 0),
                                 state[2] - least(state[1] + step[1], 0),
                                 state[3] + (state[1] + step[1] < 0)::BIGINT],
            [0, 0, 0]::BIGINT[]) AS state
    FROM ledger GROUP BY 1, 2)
SELECT * EXCLUDE (state), state[1] AS floored_balance, state[2] AS shortfall_units, state[3] AS shortfall_movements
FROM replayed
"""

REMAINING_RECEIPTS = f"""
WITH {_LEDGER_CTES}
SELECT event_id, product_id, warehouse_id, moved_at AS received_at, units AS units_received,
    least(units, sum(greatest(units, 0)) OVER (pair ORDER BY entry_no) + sum(least(units, 0)) OVER pair)::BIGINT
        AS units_left,
    ({_LAST_DAY} - moved_at::DATE)::INTEGER AS age_days
FROM ledger WINDOW pair AS (PARTITION BY product_id, warehouse_id) QUALIFY units_left > 0
"""

DAYS_OF_COVER = f"""
WITH {EVENT_CTES},
positions AS (
    SELECT product_id, warehouse_id, sum(units)::BIGINT AS quantity_on_hand,
        sum(if(movement_type = 'SALE' AND units < 0 AND {_LAST_DAY} - event_ts::DATE BETWEEN 0 AND 27,
               -units, 0))::BIGINT AS units_sold
    FROM movements GROUP BY 1, 2)
SELECT *, 28 * greatest(quantity_on_hand, 0) / nullif(units_sold, 0) AS cover_days FROM positions
"""

TURNOVER = f"""
WITH {EVENT_CTES},
days AS (SELECT *, {_LAST_DAY} - unnest(range(28))::INTEGER AS day FROM movements),
closes AS (
    SELECT product_id, warehouse_id, day, sum(if(moved_at::DATE <= day, units, 0)) AS balance,
        sum(if(moved_at::DATE = day AND movement_type = 'SALE' AND units < 0, -units, 0)) AS sold
    FROM days GROUP BY ALL)
SELECT product_id, warehouse_id, sum(sold)::BIGINT AS units_sold, avg(balance) AS mean_balance,
    if(mean_balance > 0, units_sold / mean_balance, NULL) AS turns
FROM closes GROUP BY product_id, warehouse_id
"""

FLOW_ROLLUP = f"""
WITH {EVENT_CTES}
SELECT (3 - grouping(warehouse_id) - grouping(event_date) - grouping(movement_type))::INTEGER AS depth,
    warehouse_id, event_date, movement_type, {FLOWS}
FROM (SELECT *, event_ts::DATE AS event_date FROM movements)
GROUP BY ROLLUP (warehouse_id, event_date, movement_type) HAVING count(*) > 0
"""

RESTATED_DAYS = f"""
WITH {EVENT_CTES}
SELECT warehouse_id, event_ts::DATE AS event_date, count(*) FILTER (after_close) AS movements_after_close,
    sum(if(after_close, 0, units))::BIGINT AS net_at_close, sum(units)::BIGINT AS net_final
FROM (SELECT *, kafka_timestamp::DATE > event_ts::DATE AS after_close FROM movements)
GROUP BY 1, 2 HAVING movements_after_close > 0
"""

OUTLIER_MOVEMENTS = f"""
WITH {EVENT_CTES},
centred AS (
    SELECT event_id, product_id, warehouse_id, movement_type, quantity_change,
        median(quantity_change::DOUBLE) OVER (PARTITION BY movement_type) AS usual_quantity
    FROM movements WHERE movement_type IS NOT NULL AND quantity_change IS NOT NULL)
SELECT *, median(abs(quantity_change - usual_quantity)) OVER (PARTITION BY movement_type) AS usual_deviation
FROM centred QUALIFY usual_deviation > 0 AND abs(quantity_change - usual_quantity) > 10 * usual_deviation
"""

RECONCILED_TRANSFERS = f"""
WITH {EVENT_CTES},
sent AS (FROM movements WHERE movement_type = 'TRANSFER' AND units < 0),
ids AS (SELECT event_id FROM sent UNION SELECT event_id FROM transfer_notes WHERE event_id IS NOT NULL),
sides AS (
    SELECT event_id, product_id, warehouse_id AS from_warehouse_id,
        (SELECT to_warehouse_id FROM transfer_notes n WHERE n.event_id = ids.event_id AND to_warehouse_id IS NOT NULL
         ORDER BY note_id DESC LIMIT 1) AS to_warehouse_id,
        event_ts AS sent_at, -units AS units_sent,
        (SELECT coalesce(sum(units_received), 0)::BIGINT FROM transfer_notes n WHERE n.event_id = ids.event_id)
            AS units_received
    FROM ids LEFT JOIN sent USING (event_id)),
outcomes AS (
    SELECT *,
        CASE WHEN units_sent IS NULL THEN 'no_dispatch' WHEN to_warehouse_id IS NULL THEN 'unrouted'
             WHEN units_received = units_sent THEN 'received' WHEN units_received > units_sent THEN 'over'
             WHEN event_id IN (SELECT event_id FROM transfer_notes WHERE is_final) THEN 'short'
             ELSE 'in_transit' END AS status
    FROM sides)
SELECT * EXCLUDE (status), if(status = 'in_transit', units_sent - units_received, 0) AS units_in_transit, status
FROM outcomes
"""
