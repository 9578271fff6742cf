"""End-to-end plans: initial load, incremental load, catalog publishing, quality gate and continuous streaming."""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import folders
from stockflow.domain import LOW_STOCK_UNITS
from stockflow.layers import Layers, build_and_validate
from stockflow.operators.dimension import seed_versions
from stockflow.operators.overview import (
    compute_control_totals,
    with_current_price,
    summarize_tables,
)
from stockflow.plans.inputs import Inputs
from stockflow.scratch import create_scratch_folder, get_shared_root
from stockflow.sources.catalog import NAMES, Catalog


def load_history_then_topic(inputs: Inputs, layers: Layers) -> Iterator[int]:
    """Load empty layers from the bronze history and then from the topic, yielding the run number after each load."""
    layers.bronze.append(inputs.bronze())
    layers.catch_up(starting_versions=inputs.versions())
    yield 1
    layers.catch_up(inputs.topic())
    yield 2


def all_layers_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline once on empty storage, and return the size of each table and mart."""
    inputs = Inputs(spark, data_dir)
    layers = inputs.empty_layers()
    build_and_validate(layers, inputs.topic(), seed_versions(inputs.products()))
    return summarize_tables(layers.read())


def all_layers_gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate from empty storage as the `run` command does, and return the report with its exit status."""
    inputs = Inputs(spark, data_dir)
    report_df, exit_status = build_and_validate(
        inputs.empty_layers(), inputs.topic(), seed_versions(inputs.products())
    )
    return report_df.withColumn("exit_status", F.lit(exit_status))


def all_layers_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers from the bronze history, catch up with the topic, and return stock with current prices."""
    inputs = Inputs(spark, data_dir)
    layers = inputs.empty_layers()
    list(load_history_then_topic(inputs, layers))
    return with_current_price(layers.stock_levels.read(), layers.dim_product.read())


def all_layers_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the layers in two runs, and return the control totals a new session reads via the catalog after each.

    Uses the configured catalog schemas. Raises ValueError if a real deployment already uses them.
    """
    catalog = Catalog.from_settings(spark)
    totals_path = create_scratch_folder(spark, "sightings")
    existing_location = catalog.describe("bronze").get("location")
    scratch_root = folders.qualify_path(spark, get_shared_root(spark))
    if (
        existing_location
        and folders.exists(spark, existing_location)
        and not folders.qualify_path(spark, existing_location).startswith(scratch_root)
    ):
        raise ValueError(
            f"the layers in {existing_location} have the name {catalog.name('bronze')}; set other schemas"
        )

    for run_no in load_history_then_topic(
        Inputs(spark, data_dir), Layers(spark, create_scratch_folder(spark, "layers"))
    ):
        totals_df = compute_control_totals(spark.newSession(), map(catalog.name, NAMES))
        totals_df.select(F.lit(run_no).alias("run_no"), "*").write.parquet(
            totals_path, mode="append"
        )
    return spark.read.parquet(totals_path)


def all_layers_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five streams concurrently until the topic is drained, and return stock, prices and low-stock flags.

    The `follow` command runs the same streams indefinitely.
    """
    inputs = Inputs(spark, data_dir)
    layers = inputs.empty_layers()
    with layers.follow(
        inputs.topic(), seed_versions(inputs.products()), timedelta(seconds=1)
    ) as streams:
        streams.settle()
    stock_df = with_current_price(layers.stock_levels.read(), layers.dim_product.read())
    return stock_df.withColumn(
        "is_low", F.coalesce(F.col("quantity_on_hand") < LOW_STOCK_UNITS, F.lit(False))
    )
