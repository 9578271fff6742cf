"""Silver layer queries for the clean and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession

from stockflow import schemas
from stockflow.domain import LOG_POSITION_COLUMNS, STOCK_POSITION_KEY
from stockflow.jobs.silver import rebuild, repair
from stockflow.operators.cleaning import (
    count_rows_by_layer,
    count_rule_outcomes,
    validate,
)
from stockflow.operators.feed import count_by
from stockflow.plans.inputs import Inputs
from stockflow.streaming.runner import await_all
from stockflow.streaming.silver import start_bounded_clean, start_quarantine


def silver_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze rows that fail validation into the quarantine table and return that table."""
    inputs = Inputs(spark, data_dir)
    layers = inputs.empty_layers()
    await_all(
        start_quarantine(
            inputs.bronze_stream(), layers.quarantine, layers.options("quarantine")
        )
    )
    return layers.quarantine.read()


def silver_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into clean and quarantine and return the clean table, deduplicated within the watermark."""
    inputs = Inputs(spark, data_dir)
    layers = inputs.empty_layers()
    await_all(
        start_bounded_clean(
            inputs.bronze_stream(), layers.clean, layers.options("clean")
        ),
        start_quarantine(
            inputs.bronze_stream(), layers.quarantine, layers.options("quarantine")
        ),
    )
    return layers.clean.read()


def silver_clean_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean and quarantine tables from the full bronze history and return the clean table."""
    inputs = Inputs(spark, data_dir)
    layers = inputs.empty_layers()
    rebuild(inputs.bronze(), layers.clean, layers.quarantine)
    return layers.clean.read()


def silver_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze row's lateness and validation result as a dry run, without writing any table."""
    validated = validate(Inputs(spark, data_dir).bronze())
    return validated.select(
        *LOG_POSITION_COLUMNS,
        "event_id",
        *schemas.TIMING.names,
        "is_invalid",
        "quarantine_reason"
    )


def silver_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and late events in the clean and quarantine tables."""
    inputs = Inputs(spark, data_dir)
    return count_rows_by_layer(clean=inputs.events(), quarantine=inputs.quarantine())


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mart of rejected events by reason."""
    return Inputs(spark, data_dir).mart("quarantine_summary")


def quarantine_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by reason, most frequent first."""
    return count_by(Inputs(spark, data_dir).quarantine(), "quarantine_reason")


def validation_rule_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per combination of validation rule outcomes, including rules that evaluate to null."""
    return count_rule_outcomes(Inputs(spark, data_dir).bronze())


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined events into the clean table by filling in missing IDs, and return each row's outcome."""
    inputs = Inputs(spark, data_dir)
    layers = inputs.empty_layers()
    rebuild(inputs.bronze(), layers.clean, layers.quarantine)
    outcomes = repair(
        layers.clean,
        layers.quarantine,
        layers.recovered,
        inputs.versions(),
        inputs.warehouses(),
    )
    return outcomes.select(
        *LOG_POSITION_COLUMNS,
        "event_id",
        "quarantine_reason",
        *STOCK_POSITION_KEY,
        "outcome"
    )
