"""Derive the product and warehouse lists from invoice lines and write them as CSV."""

import logging

from pyspark.sql import DataFrame

from stockflow.functions.aggregates import total
from stockflow.operators.retail import (
    clean_invoice_lines,
    compute_cleaning_funnel,
    build_product_list,
    build_warehouse_list,
)
from stockflow.scratch import materialize
from stockflow.sources.csv_files import write_csv, write_product_file

logger = logging.getLogger(__name__)


def export_products(invoice_lines: DataFrame, path: str, size: int = 300) -> DataFrame:
    """Write the product file used to seed the dimension and return its rows."""
    input_count, clean_count = (
        compute_cleaning_funnel(invoice_lines)
        .agg(total("rows_read"), total("after_code"))
        .first()
    )
    logger.info(
        "%d invoice lines read, %d left after cleaning", input_count, clean_count
    )
    products = materialize(build_product_list(clean_invoice_lines(invoice_lines), size))
    write_product_file(products, path)
    return products


def export_warehouses(invoice_lines: DataFrame, path: str, size: int = 8) -> DataFrame:
    """Write the warehouse file and return its rows."""
    warehouses = materialize(
        build_warehouse_list(clean_invoice_lines(invoice_lines), size)
    )
    write_csv(warehouses, path)
    return warehouses
