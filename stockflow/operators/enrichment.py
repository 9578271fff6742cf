"""Enrich events with dimension attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.dimension import get_current_products
from stockflow.operators.keys import join_lookup


def enrich_events(
    events: DataFrame, versions: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Add the current product description, current price and warehouse country to each event.

    No event is dropped or duplicated, even if its product has zero or multiple current rows.
    """
    products = get_current_products(versions).select(
        "product_id",
        "is_current",
        F.col("product_description").alias("current_description"),
        F.col("unit_price").alias("current_price"),
    )
    warehouse_countries = warehouses.select(
        "warehouse_id", F.col("country").alias("site_country")
    )
    return (
        join_lookup(events, products, ["product_id"])
        .join(warehouse_countries, "warehouse_id", "left")
        .select(
            *events.columns,
            F.isnotnull("is_current").alias("product_known"),
            "current_description",
            "current_price",
            "site_country",
        )
    )
