"""Sales, pricing and stock valuation queries."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.domain import STOCK_POSITION_KEY
from stockflow.operators import pricing, sales
from stockflow.plans.inputs import Inputs


def movements_priced_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each movement at the price in effect at its event time."""
    inputs = Inputs(spark, data_dir)
    return pricing.join_movements_to_prices(inputs.events(), inputs.products())


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each warehouse's stock at current prices and count the products that cannot be valued."""
    inputs = Inputs(spark, data_dir)
    events = inputs.stored_events(
        "event_id",
        "event_type",
        *STOCK_POSITION_KEY,
        "quantity_change",
        "new_price",
        "event_ts"
    )
    return pricing.compute_stock_valuation(
        events, pricing.get_current_prices(events, inputs.products())
    )


def price_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price updates whose `old_price` differs from the previous update's `new_price`."""
    return pricing.find_price_discontinuities(Inputs(spark, data_dir).events())


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of units per sale for each product."""
    return pricing.estimate_elasticities(movements_priced_as_of(spark, data_dir))


def top_sellers_per_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold for each warehouse."""
    return sales.get_top_sellers(Inputs(spark, data_dir).events())


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products by cumulative share of units sold."""
    return sales.compute_abc_ranking(Inputs(spark, data_dir).events())
