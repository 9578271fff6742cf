"""Queries on the invoice history and the product and warehouse reference data derived from it."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.jobs.lists import export_products, export_warehouses
from stockflow.operators import retail, sketches
from stockflow.plans.inputs import Inputs
from stockflow.scratch import create_scratch_folder


def reference_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product list: the first 300 stock codes with their description and median price."""
    return export_products(
        Inputs(spark, data_dir).invoice_lines(),
        f"{create_scratch_folder(spark, 'lists')}/products",
    )


def reference_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the warehouse list: one for each of the top eight countries by invoice line count."""
    return export_warehouses(
        Inputs(spark, data_dir).invoice_lines(),
        f"{create_scratch_folder(spark, 'lists')}/warehouses",
    )


def retail_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-cancelled invoice lines with a description, a positive price and a valid product stock code."""
    return retail.clean_invoice_lines(Inputs(spark, data_dir).invoice_lines())


def retail_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoice lines remaining after each cleaning rule, per sheet."""
    return retail.compute_cleaning_funnel(Inputs(spark, data_dir).invoice_lines())


def reference_catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the full catalog derived from the invoice lines against the product file."""
    catalog = retail.catalog(retail_clean_rows(spark, data_dir))
    return retail.diff_catalog(catalog, Inputs(spark, data_dir).products())


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes connected by shared descriptions to find possible aliases of the same product."""
    return retail.find_alias_groups(retail_clean_rows(spark, data_dir))


def approx_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median price per stock code in a single pass."""
    return sketches.estimate_median_prices(retail_clean_rows(spark, data_dir))
