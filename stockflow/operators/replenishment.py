"""Restock orders and transfers that keep every warehouse out of low stock for the forecast period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.domain import LOW_STOCK_UNITS, STOCK_POSITION_KEY
from stockflow.functions.aggregates import sum_if
from stockflow.functions.events import is_movement, net_units, sells_units, units_out
from stockflow.operators.dimension import get_current_products


def compute_stock_targets(
    events: DataFrame,
    forecast: DataFrame,
    warehouses: DataFrame,
    threshold: int = LOW_STOCK_UNITS,
) -> DataFrame:
    """Compute stock on hand, expected demand and `target_units` per product and known warehouse.

    Each product's forecast is split across warehouses in proportion to historical sales. The target
    is that demand plus `threshold` units of safety stock.
    """
    positions = (
        events.where(is_movement())
        .groupBy(*STOCK_POSITION_KEY)
        .agg(
            F.sum(net_units()).alias("quantity_on_hand"),
            sum_if(sells_units(), units_out()).alias("sold"),
        )
        .join(warehouses, "warehouse_id", "left_semi")
    )
    demand = forecast.groupBy("product_id").agg(
        F.sum("forecast_units").alias("product_demand")
    )
    # Per-product window partitions hold at most one row per known warehouse, here and in `allocate_stock`.
    sales_share = F.try_divide(
        "sold", F.sum("sold").over(Window.partitionBy("product_id"))
    )
    expected_demand = F.round(
        F.coalesce(sales_share * F.col("product_demand"), F.lit(0.0)), 3
    )
    return positions.join(demand, "product_id", "left").select(
        *STOCK_POSITION_KEY,
        "quantity_on_hand",
        (F.col("quantity_on_hand") < threshold).alias("is_low"),
        expected_demand.alias("forecast_units"),
        (threshold + F.ceil(expected_demand)).alias("target_units"),
    )


def allocate_stock(targets: DataFrame) -> DataFrame:
    """Fill shortages from `compute_stock_targets` with other warehouses' surplus, and order the remainder.

    The warehouse with the lowest stock is filled first, starting from the largest surplus. Shortages and
    surpluses are matched on their running totals: each interval between consecutive totals maps one source
    to one destination. `from_warehouse_id` is null when the surplus is exhausted and `units` must be ordered.
    """
    shortage = F.col("target_units") - F.col("quantity_on_hand")
    is_short = shortage > 0
    priority = F.when(is_short, F.col("quantity_on_hand")).otherwise(shortage)
    priority_window = Window.partitionBy("product_id", is_short).orderBy(
        priority, "warehouse_id"
    )
    boundaries = (
        targets.where(shortage != 0)
        .withColumn("end", F.sum(F.abs(shortage)).over(priority_window))
        .groupBy("product_id", "end")
        .agg(
            F.max(F.when(is_short, F.col("warehouse_id"))).alias("receiver"),
            F.max(F.when(~is_short, F.col("warehouse_id"))).alias("giver"),
        )
    )
    descending_window = Window.partitionBy("product_id").orderBy(F.desc("end"))

    def backward_fill(column: str) -> Column:
        return F.last(column, ignorenulls=True).over(descending_window)

    allocations = boundaries.select(
        "product_id",
        backward_fill("receiver").alias("warehouse_id"),
        backward_fill("giver").alias("from_warehouse_id"),
        (F.col("end") - F.lead("end", default=0).over(descending_window)).alias(
            "units"
        ),
    )
    return allocations.dropna(subset=["warehouse_id"])


def build_plan_lines(targets: DataFrame, versions: DataFrame) -> DataFrame:
    """Enrich the orders and transfers from `allocate_stock` with stock targets and their value at the current price.

    `product_known` is false for IDs without a current version, such as new, empty or padded IDs.
    """
    products = get_current_products(versions).select(
        "product_id", "product_description", "unit_price", "is_current"
    )
    return (
        allocate_stock(targets)
        .join(products, "product_id", "left")
        .join(targets, list(STOCK_POSITION_KEY))
        .select(
            "product_id",
            "product_description",
            F.isnotnull("is_current").alias("product_known"),
            "warehouse_id",
            F.when(F.isnull("from_warehouse_id"), "order")
            .otherwise("transfer")
            .alias("action"),
            "from_warehouse_id",
            "units",
            (F.col("units") * F.col("unit_price")).alias("line_value"),
            "quantity_on_hand",
            "is_low",
            "forecast_units",
            "target_units",
        )
    )


def with_supply_terms(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Add order quantities, lead times and shipping costs to the output of `build_plan_lines`.

    Orders get `order_units` (units rounded up to whole packs) and `lead_time_days`; transfers get
    `shipping_cost` at the source warehouse's rate. Missing or invalid terms are treated as unknown,
    and an unknown pack size defaults to 1.
    """
    is_order = F.col("action") == "order"
    pack_size = F.when(F.col("pack_size") > 0, F.col("pack_size")).otherwise(1)
    with_site = lines.withColumn(
        "site", F.coalesce("from_warehouse_id", "warehouse_id")
    )
    return with_site.join(
        terms.withColumnRenamed("warehouse_id", "site"), ["product_id", "site"], "left"
    ).select(
        *lines.columns,
        F.when(is_order, F.col("units") + F.pmod(-F.col("units"), pack_size)).alias(
            "order_units"
        ),
        F.when(
            is_order & (F.col("lead_time_days") >= 0), F.col("lead_time_days")
        ).alias("lead_time_days"),
        F.when(~is_order, F.col("units") * F.col("transfer_cost")).alias(
            "shipping_cost"
        ),
    )
