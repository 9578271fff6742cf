"""Data quality checks. Each returns the violating rows, so an empty result means the check passed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.domain import (
    INBOUND_TYPES,
    MOVEMENT_TYPES,
    OUTBOUND_TYPES,
    STOCK_POSITION_KEY,
)
from stockflow.functions.aggregates import total
from stockflow.functions.clock import arrival_date
from stockflow.functions.events import is_movement
from stockflow.functions.rules import is_valid, evaluate_rules
from stockflow.operators.keys import union_by_name, aggregate_with_grand_total
from stockflow.scratch import materialize


def has_unknown_movement_type() -> Column:
    """Flag movements whose type is not in `MOVEMENT_TYPES`. Null types are not flagged."""
    return is_movement() & ~F.col("movement_type").isin(*MOVEMENT_TYPES)


def is_negative_restock() -> Column:
    """Flag restocks with a negative quantity."""
    return evaluate_rules()["negative_restock"]


def find_violations_by_layer(
    is_violation: Column, columns: list[str], **layers: DataFrame
) -> DataFrame:
    """Apply one check to several named layers to show where the violating rows are filtered out."""
    return union_by_name(
        df.where(is_violation).select(F.lit(name).alias("layer"), *columns)
        for name, df in layers.items()
    )


def find_sign_violations(events: DataFrame) -> DataFrame:
    """Return movements of a known type whose quantity is `missing`, `zero` or has the `wrong_sign`."""
    movement_type = F.col("movement_type")
    quantity = F.col("quantity_change")
    has_wrong_sign = (movement_type.isin(*OUTBOUND_TYPES) & (quantity > 0)) | (
        movement_type.isin(*INBOUND_TYPES) & (quantity < 0)
    )
    violation = (
        F.when(quantity.isNull(), "missing")
        .when(quantity == 0, "zero")
        .when(has_wrong_sign, "wrong_sign")
    )
    return events.where(
        is_movement() & movement_type.isin(*MOVEMENT_TYPES) & violation.isNotNull()
    ).select(
        "event_id",
        *STOCK_POSITION_KEY,
        movement_type,
        quantity,
        violation.alias("problem")
    )


def find_unknown_ids(events: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Return foreign keys in `events` that are missing from their dimension. Pass dimensions by ID column name."""
    referenced_ids = (
        events.unpivot(
            "kafka_timestamp", list(dimensions), "column_name", "unknown_value"
        )
        .dropna(subset=["unknown_value"])
        .groupBy("column_name", "unknown_value")
        .agg(
            F.count("*").alias("event_count"),
            F.min("kafka_timestamp").alias("first_seen"),
        )
    )
    known_ids = union_by_name(
        df.select(
            F.lit(column).alias("column_name"), F.col(column).alias("unknown_value")
        )
        for column, df in dimensions.items()
    )
    return referenced_ids.join(known_ids.distinct(), known_ids.columns, "left_anti")


def find_row_count_mismatch(
    bronze: DataFrame,
    clean: DataFrame,
    quarantine: DataFrame,
    recovered: DataFrame | None = None,
) -> DataFrame:
    """Return one row with the `missing` count if the bronze row count differs from clean plus quarantine.

    `recovered` rows appear in both clean and quarantine, and are counted once.
    """
    signed_layers = [(bronze, 1), (clean, -1), (quarantine, -1), (recovered, 1)]
    signs = union_by_name(
        df.select(F.lit(sign).alias("sign"))
        for df, sign in signed_layers
        if df is not None
    )
    return signs.agg(total("sign").alias("missing")).where(F.col("missing") != 0)


def reconcile_daily_counts(
    bronze: DataFrame, stored_tables: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Reconcile bronze, clean and quarantine row counts per arrival date, with a grand total under a null date.

    `repeats_n` is the number of rows explained by deduplication. It is derived from bronze alone, so
    rows missing from `stored_tables` (clean, quarantine) for any other reason show up as a
    discrepancy. If `stored_tables` is omitted, the expected counts are derived from bronze instead.
    """

    def count_per_day(df: DataFrame, count_name: str, *extra_aggs: Column) -> DataFrame:
        return df.groupBy(arrival_date()).agg(
            F.count("*").alias(count_name), *extra_aggs
        )

    first_arrivals = (
        bronze.where(is_valid())
        .groupBy("event_id")
        .agg(F.min("kafka_timestamp").alias("kafka_timestamp"))
    )
    counts = [
        count_per_day(bronze, "bronze_n", F.count_if(is_valid()).alias("valid_n")),
        count_per_day(first_arrivals, "original_n"),
    ]
    clean_count = total("original_n")
    quarantine_count = total("bronze_n") - total("valid_n")
    if stored_tables:
        counts += map(count_per_day, stored_tables, ("clean_n", "quarantine_n"))
        clean_count = total("clean_n")
        quarantine_count = total("quarantine_n")
    daily_counts = aggregate_with_grand_total(
        materialize(union_by_name(counts)),
        "arrival_date",
        total("bronze_n").alias("bronze_n"),
        clean_count.alias("clean_n"),
        quarantine_count.alias("quarantine_n"),
        (total("valid_n") - total("original_n")).alias("repeats_n"),
    )
    return daily_counts.withColumn(
        "balanced", F.col("bronze_n") == F.col("clean_n") + F.col("quarantine_n")
    )
