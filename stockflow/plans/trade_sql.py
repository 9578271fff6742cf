"""DuckDB reference SQL for the queries in `trade`."""

from stockflow.plans.inputs_sql import EVENT_CTES, PRICE_HISTORY_CTES, PRODUCT_FILE_CTES

PRICED_MOVEMENTS = f"""
WITH {EVENT_CTES}, {PRODUCT_FILE_CTES}, {PRICE_HISTORY_CTES}
SELECT event_id, m.product_id, warehouse_id, movement_type, event_ts, quantity_change, unit_price,
    quantity_change * unit_price AS movement_value
FROM movements m
LEFT JOIN history h ON h.product_id = m.product_id AND effective_start_ts <= event_ts AND event_ts < effective_end_ts
"""

WAREHOUSE_VALUES = f"""
WITH {EVENT_CTES}, {PRODUCT_FILE_CTES}, {PRICE_HISTORY_CTES},
balances AS (SELECT product_id, warehouse_id, sum(units) AS balance FROM movements GROUP BY ALL)
SELECT warehouse_id, sum(greatest(balance, 0))::BIGINT AS units_on_hand,
    coalesce(sum(balance * unit_price) FILTER (balance > 0), 0) AS stock_value,
    count(*) FILTER (balance > 0 AND unit_price IS NULL) AS unpriced_products,
    count(*) FILTER (balance < 0) AS negative_products
FROM balances LEFT JOIN (FROM history WHERE is_current) USING (product_id) GROUP BY ALL
"""

PRICE_DISCONTINUITIES = f"""
WITH {EVENT_CTES}
SELECT event_id, product_id, event_ts, old_price, new_price,
    lag(event_id) OVER chain AS previous_event_id, lag(new_price) OVER chain AS previous_price
FROM updates WHERE event_ts IS NOT NULL
WINDOW chain AS (PARTITION BY product_id ORDER BY event_ts, event_id)
QUALIFY previous_event_id IS NOT NULL AND old_price IS DISTINCT FROM previous_price
"""

ELASTICITIES = f"""
SELECT product_id, count(*) AS sale_count,
    round(regr_slope(y, x), 6) AS elasticity, round(regr_intercept(y, x), 6) AS intercept
FROM (SELECT *, ln(unit_price) AS x, ln(-quantity_change::DOUBLE) AS y FROM ({PRICED_MOVEMENTS})
      WHERE movement_type = 'SALE' AND quantity_change < 0 AND unit_price > 0)
GROUP BY product_id HAVING count(*) >= 10 AND max(unit_price) - min(unit_price) > 0.001
"""

TOP_SELLERS = f"""
WITH {EVENT_CTES}
SELECT warehouse_id,
    (row_number() OVER (PARTITION BY warehouse_id ORDER BY sum(units), product_id))::INTEGER AS sales_rank,
    product_id, sum(-units)::BIGINT AS units_sold, count(*) AS sale_count
FROM sales GROUP BY warehouse_id, product_id QUALIFY sales_rank <= 10
"""

ABC_RANKING = f"""
WITH {EVENT_CTES},
sold AS (SELECT product_id, sum(-units)::BIGINT AS units_sold FROM sales GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER best AS sales_rank,
        sum(units_sold) OVER best AS so_far, sum(units_sold) OVER () AS overall
    FROM sold WINDOW best AS (ORDER BY units_sold DESC, product_id))
SELECT product_id, units_sold, sales_rank, so_far / overall AS cumulative_share,
    CASE WHEN 100 * (so_far - units_sold) < 80 * overall THEN 'A'
         WHEN 100 * (so_far - units_sold) < 95 * overall THEN 'B'
         ELSE 'C' END AS abc_class
FROM ranked
"""
