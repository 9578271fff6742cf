"""DuckDB reference SQL for the observed columns of the `planning` queries. Model outputs have no SQL equivalent."""

from stockflow.plans.inputs_sql import EVENT_CTES, KNOWN_TYPES

CURRENT_AND_PRIOR_WEEK_SALES = f"""
WITH {EVENT_CTES},
days AS (
    SELECT product_id, DATE '2026-03-09' + unnest(range(7))::INTEGER AS sale_date
    FROM (SELECT DISTINCT product_id FROM sales WHERE event_ts::DATE < DATE '2026-03-09'))
SELECT product_id, sale_date,
    sum(if(event_ts::DATE = sale_date, -units, 0))::BIGINT AS actual_units,
    sum(if(event_ts::DATE = sale_date - 7, -units, 0))::BIGINT AS units_a_week_before
FROM days JOIN sales USING (product_id) GROUP BY ALL
"""

WELL_STOCKED_OUTCOMES = f"""
WITH {EVENT_CTES}
SELECT product_id, warehouse_id, (sum(units) FILTER (event_ts::DATE < DATE '2026-03-09'))::BIGINT AS balance_at_cut,
    sum(units) FILTER (event_ts::DATE < DATE '2026-03-16') < 10 AS fell_low
FROM movements GROUP BY 1, 2 HAVING balance_at_cut >= 10
"""

MOVEMENT_MIX = f"""
WITH {EVENT_CTES}
SELECT product_id,
    avg((movement_type = 'SALE')::INTEGER) AS sale_share,
    avg((movement_type = 'RESTOCK')::INTEGER) AS restock_share,
    avg((movement_type = 'RETURN')::INTEGER) AS return_share,
    avg((movement_type = 'TRANSFER')::INTEGER) AS transfer_share,
    avg((movement_type = 'ADJUSTMENT')::INTEGER) AS adjustment_share
FROM movements WHERE movement_type IN {KNOWN_TYPES} GROUP BY ALL
"""
