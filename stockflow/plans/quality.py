"""Data quality queries: the full suite report and individual checks that return their violations."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.domain import LOG_POSITION_COLUMNS, STOCK_KEY
from stockflow.jobs.dimension import merge_prices, seed_if_missing
from stockflow.jobs.quality import run_checks
from stockflow.operators import checks, history_checks
from stockflow.operators.marts import with_marts
from stockflow.operators.stock import stock_levels
from stockflow.operators.suite import INPUT_RULES, find_rule_violations
from stockflow.plans.inputs import Inputs
from stockflow.scratch import materialize


def quality_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers and marts from the bronze history and return PASS or FAIL for each of the 18 checks."""
    inputs = Inputs(spark, data_dir)
    required_columns = (
        "event_id",
        "event_type",
        *STOCK_KEY,
        "movement_type",
        "quantity_change",
        "new_price",
        "event_ts",
    )
    clean = inputs.stored_events(*required_columns)
    dimension = inputs.empty_layers().dim_product
    seed_if_missing(dimension, inputs.versions())
    merge_prices(dimension, clean)
    layers = {
        "bronze": inputs.bronze(),
        "quarantine": materialize(
            inputs.quarantine().select("quarantine_reason", "kafka_timestamp")
        ),
        "clean": clean,
        "stock_levels": materialize(stock_levels(clean)),
        "dim_product": dimension.read(),
    }
    return run_checks(with_marts(layers))


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the input tables that violate a declared not-null, unique or accepted-values rule."""
    inputs = Inputs(spark, data_dir)
    return find_rule_violations(
        {name: inputs.read(name) for name in INPUT_RULES}, INPUT_RULES
    )


def check_movement_types_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movements with an unknown type in the bronze and clean layers."""
    inputs = Inputs(spark, data_dir)
    is_violation = checks.has_unknown_movement_type()
    columns = [*LOG_POSITION_COLUMNS, "event_id", "movement_type"]
    return checks.find_violations_by_layer(
        is_violation, columns, bronze=inputs.bronze(), clean=inputs.events()
    )


def check_restock_never_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative restocks in the bronze and clean layers; the clean layer must have none."""
    inputs = Inputs(spark, data_dir)
    is_violation = checks.is_negative_restock()
    columns = [*LOG_POSITION_COLUMNS, "event_id", "quantity_change"]
    return checks.find_violations_by_layer(
        is_violation, columns, bronze=inputs.bronze(), clean=inputs.events()
    )


def check_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze row counts with clean, quarantined and duplicate counts, per day and overall."""
    inputs = Inputs(spark, data_dir)
    return checks.reconcile_daily_counts(
        inputs.bronze(), inputs.stored and (inputs.events(), inputs.quarantine())
    )


def check_versions_no_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of versions of the same product with overlapping effective periods."""
    return history_checks.overlapping_versions(Inputs(spark, data_dir).versions())


def check_one_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that do not have exactly one current version."""
    return history_checks.wrong_current_counts(Inputs(spark, data_dir).versions())


def check_version_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, inverted periods, duplicate start times and incorrect current flags in the price history."""
    return history_checks.continuity_problems(Inputs(spark, data_dir).versions())


def check_unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and warehouse IDs referenced by clean events but missing from the dimension tables."""
    inputs = Inputs(spark, data_dir)
    return checks.find_unknown_ids(
        inputs.events(), product_id=inputs.versions(), warehouse_id=inputs.warehouses()
    )


def check_movement_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean movements whose quantity is null, zero or has the wrong sign for the movement type."""
    return checks.find_sign_violations(Inputs(spark, data_dir).events())
