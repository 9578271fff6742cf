"""Product rankings by units sold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.events import is_sale, units_out
from stockflow.operators.keys import top_per_key
from stockflow.operators.ordered import (
    OrderedGroups,
    group_sum,
    row_number,
    running_sum,
)


def get_top_sellers(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` products by units sold per warehouse, breaking ties by ascending product ID."""
    sales_totals = (
        events.where(is_sale())
        .groupBy("warehouse_id", "product_id")
        .agg(F.sum(units_out()).alias("units_sold"), F.count("*").alias("sale_count"))
    )
    top_sellers = top_per_key(
        sales_totals,
        ["warehouse_id"],
        [F.desc("units_sold"), "product_id"],
        limit,
        "sales_rank",
    )
    return top_sellers.select(
        "warehouse_id", "sales_rank", "product_id", "units_sold", "sale_count"
    )


def compute_abc_ranking(
    events: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank sold products by units and assign ABC classes from the cumulative share of higher-ranked products.

    A product that crosses a class threshold stays in the higher class.
    """
    sales_totals = (
        events.where(is_sale())
        .groupBy("product_id")
        .agg(F.sum(units_out()).alias("units_sold"))
    )
    units = F.col("units_sold")
    ranked = OrderedGroups.of(sales_totals, [], [units.desc(), "product_id"]).scan(
        sales_rank=row_number(), so_far=running_sum(units), all_units=group_sum(units)
    )
    scaled_preceding_units = 100 * (F.col("so_far") - units)
    abc_class = (
        F.when(scaled_preceding_units < a_percent * F.col("all_units"), "A")
        .when(scaled_preceding_units < b_percent * F.col("all_units"), "B")
        .otherwise("C")
    )
    return ranked.rows.select(
        "product_id",
        "units_sold",
        "sales_rank",
        (F.col("so_far") / F.col("all_units")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
