"""DuckDB reference SQL for the queries in `bronze`."""

from stockflow.plans.inputs_sql import (
    MESSAGE_CTES,
    json_integer,
    json_number,
    json_text,
)

PARSED_MESSAGES = f"WITH {MESSAGE_CTES} FROM ingested"

REPARSED_ROWS = f"""
SELECT kafka_partition, kafka_offset,
    {json_text("event_id")} AS event_id,
    coalesce({json_text("product_id")}, {json_text("productId")}) AS product_id,
    {json_integer("quantity_change", "BIGINT")} AS quantity_change,
    {json_text("source_system")} AS source_system,
    {json_number("unit_cost")} AS unit_cost,
    {json_text("lot.code")} AS lot_code,
    if(json_type(body, '$.lot.pallets') = 'ARRAY', json_array_length(body, '$.lot.pallets')::INTEGER, NULL)
        AS pallet_count
FROM (SELECT kafka_partition, kafka_offset, if(json_valid(raw_json), raw_json, NULL) AS body FROM bronze_events)
"""

ARCHIVED_DAYS = """
SELECT kafka_timestamp::DATE AS arrival_date, count(*) AS row_count,
    coalesce(sum(strlen(raw_json)), 0)::BIGINT AS payload_bytes,
    min(kafka_timestamp) AS first_arrival, max(kafka_timestamp) AS last_arrival
FROM bronze_events GROUP BY ALL
"""
