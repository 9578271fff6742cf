"""Planning queries: demand forecasting, low-stock risk, product segmentation and replenishment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.domain import HISTORY_START, STOCK_POSITION_KEY
from stockflow.functions.clock import arrival_date
from stockflow.operators.forecast import (
    aggregate_daily_sales,
    forecast_week,
    with_actual_sales,
)
from stockflow.operators.replenishment import (
    build_plan_lines,
    compute_stock_targets,
    with_supply_terms,
)
from stockflow.operators.risk import predict_low_stock_risk
from stockflow.operators.segments import compute_movement_mix, segment_products
from stockflow.plans.inputs import Inputs
from stockflow.scratch import materialize

# Models are trained on data before this date and evaluated on the week starting on it.
BACKTEST_CUTOFF = date(2026, 3, 9)


def demand_forecast(
    spark: SparkSession, data_dir: str, cut: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Return forecast and actual daily unit sales per product for the week starting at the cutoff."""
    sales = materialize(aggregate_daily_sales(Inputs(spark, data_dir).events()))
    return with_actual_sales(
        forecast_week(sales, cut), sales.where(F.col("sale_date") >= cut)
    )


def low_stock_risk(
    spark: SparkSession, data_dir: str, cut: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Return the week-ahead low-stock probability and actual outcome for positions well stocked at the cutoff."""
    return predict_low_stock_risk(Inputs(spark, data_dir).events(), cut)


def product_movement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four segments by their mix of movement types."""
    return segment_products(compute_movement_mix(Inputs(spark, data_dir).events()))


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers and orders to resolve all low stock and cover demand for the week after the last arrival date."""
    inputs = Inputs(spark, data_dir)
    forecast_start = (
        inputs.bronze().agg(F.max(arrival_date()) + 1).first()[0]
        or HISTORY_START.date()
    )
    events = inputs.stored_events(
        "event_type",
        *STOCK_POSITION_KEY,
        "movement_type",
        "quantity_change",
        "event_ts"
    )
    forecast = forecast_week(materialize(aggregate_daily_sales(events)), forecast_start)
    lines = build_plan_lines(
        materialize(compute_stock_targets(events, forecast, inputs.warehouses())),
        inputs.versions(),
    )
    return with_supply_terms(lines, inputs.supply_terms())
