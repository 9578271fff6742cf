"""Queries for the product dimension and its price history."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.jobs.dimension import merge_prices, rebuild_history, seed_if_missing
from stockflow.jobs.lists import export_products
from stockflow.operators import dimension
from stockflow.plans.inputs import Inputs
from stockflow.sources.csv_files import read_product_file
from stockflow.sources.tables import Table
from stockflow.streaming.prices import HISTORY_COLUMNS, start_price_history
from stockflow.streaming.runner import await_all

PRICE_LIST_INSTANT = datetime(2026, 1, 20, tzinfo=timezone.utc)


def dim_product_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the dimension table from the product file, and return it."""
    inputs = Inputs(spark, data_dir)
    dim_table = inputs.empty_layers().dim_product
    seed_if_missing(dim_table, dimension.seed_versions(inputs.products()))
    return dim_table.read()


def dim_product_seed_from_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a new installation: derive the product file from invoice lines, and seed the dimension from it."""
    inputs = Inputs(spark, data_dir)
    layers = inputs.empty_layers()
    product_file = layers.path("product_file")
    export_products(inputs.invoice_lines(), product_file)
    seed_if_missing(
        layers.dim_product,
        dimension.seed_versions(read_product_file(spark, product_file)),
    )
    return layers.dim_product.read()


def dim_product_upsert(
    spark: SparkSession, data_dir: str, skip_stale: bool = False
) -> DataFrame:
    """Upsert all clean price updates as one batch into a copy of the dimension table, and return it."""
    inputs = Inputs(spark, data_dir)
    dim_table = inputs.empty_layers().dim_product
    seed_if_missing(dim_table, inputs.versions())
    merge_prices(dim_table, inputs.price_updates(), skip_stale=skip_stale)
    return dim_table.read()


def dim_product_upsert_skip_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `dim_product_upsert`, skipping updates that have no event time or predate the version they would close."""
    return dim_product_upsert(spark, data_dir, skip_stale=True)


def dim_product_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the dimension from the product file, stream price updates in weekly batches, and return it."""
    inputs = Inputs(spark, data_dir)
    layers = inputs.empty_layers()
    seed_if_missing(layers.dim_product, dimension.seed_versions(inputs.products()))

    clean = Table(spark, layers.path("clean_events"))
    clean.append(inputs.events().select(*HISTORY_COLUMNS, "kafka_timestamp"))
    partitions = clean.partitions()
    for num_weeks in range(1, len(partitions) + 1):
        await_all(
            start_price_history(
                clean.stream(partitions[:num_weeks]),
                layers.dim_product,
                layers.options("dim_product"),
            )
        )
    return layers.dim_product.read()


def price_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the dimension table with the full history in event-time order, and return it."""
    inputs = Inputs(spark, data_dir)
    dim_table = inputs.empty_layers().dim_product
    rebuild_history(dim_table, inputs.events(), inputs.products())
    return dim_table.read()


def dim_product_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension with its version history repaired: no gaps, no overlaps and one current row per product."""
    return dimension.repair_versions(Inputs(spark, data_dir).versions()).versions


def dim_product_repair_set_aside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows rejected during the history repair, each with its rejection reason."""
    return dimension.repair_versions(Inputs(spark, data_dir).versions()).set_aside


def latest_price_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price update for each product by event time."""
    return dimension.get_latest_prices(Inputs(spark, data_dir).price_updates())


def products_without_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with price updates but no current row: either new or orphaned by a failed merge."""
    inputs = Inputs(spark, data_dir)
    return dimension.find_missing_current_versions(inputs.events(), inputs.versions())


def dim_product_history_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 version rows across the products that have a price history."""
    return dimension.list_version_history(Inputs(spark, data_dir).versions())


def dim_product_version_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dimension's rows, products, current rows and products with history."""
    return dimension.compute_version_stats(Inputs(spark, data_dir).versions())


def dim_product_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = PRICE_LIST_INSTANT
) -> DataFrame:
    """Return the point-in-time price list as of `instant`."""
    return dimension.get_prices_as_of(
        Inputs(spark, data_dir).versions(), F.lit(instant)
    )
