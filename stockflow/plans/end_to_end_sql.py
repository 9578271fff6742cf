"""DuckDB reference SQL for the expected results of the `end_to_end` queries."""

from stockflow.plans.inputs_sql import (
    EVENT_CTES,
    MESSAGE_CTES,
    PRODUCT_FILE_CTES,
    deduplicated_events_sql,
    validated_rows_sql,
    merged,
    stock_levels_sql,
)
from stockflow.plans.quality_sql import CHECKED_LAYERS

_TOPIC_CTES = f"""{MESSAGE_CTES},
new_judged AS ({validated_rows_sql("ingested")}),
new_clean AS ({deduplicated_events_sql("new_judged")})"""

_FIRST_RUN_CTES = f"""{_TOPIC_CTES}, {PRODUCT_FILE_CTES},
levels AS ({stock_levels_sql("new_clean")}),
dimension AS ({merged("seed", "new_clean")})"""

# Layer contents after loading the bronze history (`judged`, `clean`, `first_dimension`) and then the topic.
BOTH_RUNS_CTES = f"""{EVENT_CTES}, {_TOPIC_CTES},
added AS (FROM new_clean ANTI JOIN clean USING (event_id)),
all_judged AS (FROM judged UNION ALL BY NAME FROM new_judged),
all_clean AS (FROM clean UNION ALL BY NAME FROM added),
levels AS ({stock_levels_sql("all_clean")}),
first_dimension AS ({merged("product_versions", "clean")}),
dimension AS ({merged("first_dimension", "added")})"""

_PRICED_LEVELS = """
SELECT *,
    (SELECT max(unit_price) FROM dimension d WHERE d.product_id = levels.product_id AND is_current) AS current_price
FROM levels"""


def layer_summary_sql(validated_rows: str, clean: str, dimension: str) -> str:
    """Build SQL for the row count, distinct product count and total quantity of each table and mart."""
    return f"""
    SELECT 'bronze' AS table_name, count(*) AS row_count, count(DISTINCT product_id) AS product_count,
        sum(quantity_change)::BIGINT AS quantity_total
    FROM {validated_rows}
    UNION ALL
    SELECT 'quarantine', count(*), count(DISTINCT product_id), sum(quantity_change)::BIGINT
    FROM {validated_rows} WHERE quarantine_reason IS NOT NULL
    UNION ALL
    SELECT 'clean', count(*), count(DISTINCT product_id), sum(quantity_change)::BIGINT FROM {clean}
    UNION ALL
    SELECT 'stock_levels', count(*), count(DISTINCT product_id), sum(quantity_on_hand)::BIGINT FROM ({stock_levels_sql(clean)})
    UNION ALL
    SELECT 'dim_product', count(*), count(DISTINCT product_id), NULL FROM {dimension}
    UNION ALL
    SELECT 'low_stock_alerts', count(*), count(DISTINCT product_id), sum(quantity_on_hand)::BIGINT
    FROM ({stock_levels_sql(clean)}) WHERE quantity_on_hand < 10
    UNION ALL
    SELECT 'quarantine_summary', count(DISTINCT quarantine_reason), NULL, NULL FROM {validated_rows}"""


def _control_totals_sql(validated_rows: str, clean: str, dimension: str) -> str:
    quarantined_rows = f"{validated_rows} WHERE quarantine_reason IS NOT NULL"
    control_total_specs = {
        "inventory_events_raw": ("quantity_change", validated_rows),
        "inventory_events_quarantine": ("quantity_change", quarantined_rows),
        "inventory_events": ("quantity_change", clean),
        "stock_levels": ("quantity_on_hand", f"({stock_levels_sql(clean)})"),
        "dim_product": ("is_current::INTEGER", dimension),
        "low_stock_alerts": (
            "quantity_on_hand",
            f"({stock_levels_sql(clean)}) WHERE quantity_on_hand < 10",
        ),
        "quarantine_summary": (
            "events",
            f"(SELECT count(*) AS events FROM {quarantined_rows} GROUP BY quarantine_reason)",
        ),
    }
    return " UNION ALL ".join(
        f"SELECT '{table_name}' AS table_name, count(*) AS row_count, coalesce(sum({measure}), 0)::BIGINT AS control_total"
        f" FROM {source_sql}"
        for table_name, (measure, source_sql) in control_total_specs.items()
    )


FIRST_RUN_SUMMARY = f"WITH {_FIRST_RUN_CTES} {layer_summary_sql('new_judged', 'new_clean', 'dimension')}"

FIRST_RUN_REPORT = f"""
WITH {_FIRST_RUN_CTES},
judged AS (FROM new_judged), clean AS (FROM new_clean), stock_levels AS (FROM levels), dim_product AS (FROM dimension),
quarantine AS (FROM judged WHERE quarantine_reason IS NOT NULL)
SELECT *, max((status = 'FAIL')::INTEGER) OVER () AS exit_status FROM ({CHECKED_LAYERS})
"""

PRICED_STOCK_AFTER_CATCH_UP = f"WITH {BOTH_RUNS_CTES} {_PRICED_LEVELS}"

CONTROL_TOTALS_AFTER_EACH_RUN = f"""
WITH {BOTH_RUNS_CTES}
SELECT 1 AS run_no, * FROM ({_control_totals_sql("judged", "clean", "first_dimension")})
UNION ALL
SELECT 2, * FROM ({_control_totals_sql("all_judged", "all_clean", "dimension")})
"""

PRICED_STOCK_WITH_ALERTS = f"""
WITH {_FIRST_RUN_CTES}
SELECT *, coalesce(quantity_on_hand < 10, false) AS is_low FROM ({_PRICED_LEVELS})
"""
