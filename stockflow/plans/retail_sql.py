"""DuckDB reference SQL for the queries in `retail`."""

from stockflow.plans.inputs_sql import PRODUCT_FILE_CTES

_INVOICE_LINE_CTES = """
stages AS (
    SELECT *, description IS NOT NULL AS described, described AND price > 0 AS priced,
        priced AND coalesce(invoice, '') NOT LIKE 'C%' AS invoiced,
        invoiced AND regexp_matches(stock_code, '^[0-9]{5}') AS coded
    FROM retail_transactions),
lines AS (SELECT * EXCLUDE (described, priced, invoiced, coded) FROM stages WHERE coded),
catalog AS (
    SELECT stock_code, arg_min(description, row_id) AS description, median(price) AS unit_price
    FROM lines GROUP BY 1)"""

CLEAN_LINES = f"WITH {_INVOICE_LINE_CTES} FROM lines"

CLEANING_FUNNEL = f"""
WITH {_INVOICE_LINE_CTES}
SELECT sheet_name, count(*) AS rows_read, count(*) FILTER (described) AS after_description,
    count(*) FILTER (priced) AS after_price, count(*) FILTER (invoiced) AS after_cancellations,
    count(*) FILTER (coded) AS after_code
FROM stages GROUP BY ALL
"""

PRODUCT_LIST = f"""
WITH {_INVOICE_LINE_CTES}
FROM catalog
ORDER BY if(regexp_full_match(stock_code, '[0-9]+'), stock_code, NULL)::BIGNUM NULLS LAST, stock_code LIMIT 300
"""

WAREHOUSE_LIST = f"""
WITH {_INVOICE_LINE_CTES}
SELECT printf('WH-%02d', row_number() OVER (ORDER BY count(*) DESC, country)) AS warehouse_id, country
FROM lines WHERE country IS NOT NULL GROUP BY country ORDER BY count(*) DESC, country LIMIT 8
"""

CATALOG_CHANGES = f"""
WITH {_INVOICE_LINE_CTES}, {PRODUCT_FILE_CTES},
file AS (
    FROM products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1)
SELECT coalesce(c.stock_code, f.product_id) AS stock_code, c.description, c.unit_price,
    f.product_description AS file_description, f.unit_price AS file_price,
    CASE WHEN f.product_id IS NULL THEN 'added'
         WHEN c.stock_code IS NULL THEN 'removed'
         WHEN c.description = f.product_description AND abs(c.unit_price - f.unit_price) < 0.001 THEN 'same'
         ELSE 'changed' END AS status
FROM catalog c FULL JOIN file f ON f.product_id = c.stock_code
"""

ALIAS_GROUPS = f"""
WITH RECURSIVE {_INVOICE_LINE_CTES},
uses AS MATERIALIZED (SELECT DISTINCT stock_code, nullif(trim(description, ' '), '') AS text FROM lines),
labels(stock_code, group_code) USING KEY (stock_code) AS (
    SELECT DISTINCT stock_code, stock_code FROM uses
    UNION ALL
    SELECT uses.stock_code, min(offer)
    FROM (SELECT text, min(group_code) AS offer FROM labels JOIN uses USING (stock_code) GROUP BY text)
    JOIN uses USING (text) JOIN recurring.labels known ON known.stock_code = uses.stock_code
    WHERE offer < known.group_code GROUP BY 1)
SELECT *, count(*) OVER (PARTITION BY group_code) AS group_size FROM labels
"""
