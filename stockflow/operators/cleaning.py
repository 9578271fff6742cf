"""Split bronze rows into clean events and quarantined rows, and recover rows from quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.domain import ARRIVAL_ORDER, LATE_THRESHOLD_MINUTES, LOG_POSITION_COLUMNS
from stockflow.functions.clock import delay_seconds, parse_timestamp
from stockflow.functions.events import is_movement, is_price_update
from stockflow.functions.rules import is_valid, quarantine_reason, evaluate_rules
from stockflow.operators.keys import first_per_key, join_lookup, union_by_name
from stockflow.scratch import materialize


def with_timing(bronze: DataFrame) -> DataFrame:
    """Add `event_ts`, `late_by_minutes` and `is_late`; all are null if the event timestamp cannot be parsed.

    `is_late` is derived from the rounded minutes so that the two columns always agree in reports.
    """
    return (
        bronze.withColumn("event_ts", parse_timestamp(F.col("event_timestamp")))
        .withColumn("late_by_minutes", F.round(delay_seconds() / 60, 1))
        .withColumn("is_late", F.col("late_by_minutes") > LATE_THRESHOLD_MINUTES)
    )


def validate(bronze: DataFrame) -> DataFrame:
    """Add the timing columns, `is_invalid` and `quarantine_reason` to every bronze row."""
    return with_timing(bronze).withColumns(
        {"is_invalid": ~is_valid(), "quarantine_reason": quarantine_reason()}
    )


def get_quarantine_rows(bronze: DataFrame) -> DataFrame:
    """Return deliveries that fail validation, including duplicates, in the quarantine table schema."""
    return validate(bronze).where("is_invalid").selectExpr(*schemas.QUARANTINE.names)


def get_valid_deliveries(bronze: DataFrame) -> DataFrame:
    """Return deliveries that pass validation, including duplicates, in the clean table schema."""
    return with_timing(bronze.where(is_valid())).selectExpr(*schemas.CLEAN.names)


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the earliest delivery of each event, even if later deliveries have a different payload."""
    return first_per_key(deliveries, ["event_id"], ARRIVAL_ORDER)


def clean_events(bronze: DataFrame) -> DataFrame:
    """Build the clean table rows. Validate before deduplicating so an invalid delivery never displaces a valid one."""
    return deduplicate_deliveries(get_valid_deliveries(bronze))


def clean_price_updates(bronze: DataFrame) -> DataFrame:
    """Return the price updates from `clean_events`.

    An update can duplicate an earlier delivery of another type, so all event IDs must be shuffled.
    Descriptions of other event types are nulled first to reduce the shuffle size.
    """
    description = F.when(is_price_update(), F.col("product_description"))
    return clean_events(bronze.withColumn("product_description", description)).where(
        is_price_update()
    )


def exclude_existing_events(events: DataFrame, clean: DataFrame) -> DataFrame:
    """Return the `events` whose ID is not in the much larger `clean` table.

    An anti join can only broadcast its right side. Running a semi join first lets Spark broadcast
    a small enough batch, so the historical IDs are scanned but not shuffled.
    """
    events = materialize(events)
    existing_ids = clean.select("event_id").join(
        events.select("event_id"), "event_id", "left_semi"
    )
    return events.join(existing_ids, "event_id", "left_anti")


def count_rows_by_layer(**layers: DataFrame) -> DataFrame:
    """Count the rows and late events in each named layer."""
    counts = F.count("*").alias("n"), F.count_if("is_late").alias("late_events_kept")
    return union_by_name(
        df.select(F.lit(name).alias("layer"), *counts) for name, df in layers.items()
    )


def count_rule_outcomes(bronze: DataFrame) -> DataFrame:
    """Count bronze rows by event type and the outcome (true, false or null) of every rule.

    Rows with the verdict `undecided` pass validation, but the combined rules evaluate to null, so
    filtering on either the rules or their negation would drop them.
    """
    outcomes = evaluate_rules()
    rule_names = sorted(outcomes, key=lambda name: name != "missing_event_id")
    counts = (
        bronze.withColumns(outcomes)
        .groupBy("event_type", *rule_names)
        .agg(F.count("*").alias("row_count"))
    )
    has_violation = F.expr(" OR ".join(rule_names))
    verdict = (
        F.when(has_violation, "invalid")
        .when(~has_violation, "valid")
        .otherwise("undecided")
    )
    return counts.select(
        "event_type", *rule_names, verdict.alias("verdict"), "row_count"
    )


def fill_missing_ids(
    df: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Fill a null `product_id` from the description and a movement's null `warehouse_id` from the country.

    An ID is filled only when the dimension has exactly one matching ID.
    """
    product_lookup = _build_unambiguous_lookup(
        products, "product_description", "product_id"
    )
    warehouse_countries = warehouses.withColumnRenamed("country", "warehouse_country")
    warehouse_lookup = _build_unambiguous_lookup(
        warehouse_countries, "warehouse_country", "warehouse_id"
    )
    return (
        join_lookup(df, product_lookup, ["product_description"])
        .join(warehouse_lookup, "warehouse_country", "left")
        .withColumn("product_id", F.coalesce("product_id", "sole_product_id"))
        .withColumn(
            "warehouse_id",
            F.coalesce(
                "warehouse_id", F.when(is_movement(), F.col("sole_warehouse_id"))
            ),
        )
        .select(*df.columns)
    )


def repair_quarantined_rows(
    quarantine: DataFrame, clean: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Fill missing IDs in the quarantined rows and label every row with an `outcome`.

    The outcome is `still_invalid` if the row still fails validation, `duplicate` if its event is already
    in the clean table or has an earlier repaired delivery, and `recovered` otherwise.
    """
    filled = materialize(
        fill_missing_ids(
            quarantine.drop("raw_json", "is_invalid"), products, warehouses
        )
    )
    candidates = deduplicate_deliveries(filled.where(is_valid())).select(
        "event_id", *LOG_POSITION_COLUMNS
    )
    recovered = exclude_existing_events(candidates, clean).select(
        *LOG_POSITION_COLUMNS, F.lit("recovered").alias("outcome")
    )
    outcome = F.coalesce(
        "outcome", F.when(is_valid(), "duplicate").otherwise("still_invalid")
    )
    return filled.join(recovered, list(LOG_POSITION_COLUMNS), "left").withColumn(
        "outcome", outcome
    )


def _build_unambiguous_lookup(df: DataFrame, key: str, value: str) -> DataFrame:
    """Map each non-null key with exactly one distinct non-null `value` to that value, as `sole_<value>`."""
    bounds = (
        df.dropna(subset=[key])
        .groupBy(key)
        .agg(F.min(value).alias("least"), F.max(value).alias("greatest"))
    )
    return bounds.where("least = greatest").select(
        key, F.col("least").alias(f"sole_{value}")
    )
