"""Stock queries: stock levels, the stock ledger and reports derived from them."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.jobs.stock import merge_movements, get_or_create_stock_table
from stockflow.operators import ledger, stock
from stockflow.operators.feed import arrival_days, last_arrival_day
from stockflow.operators.transfers import reconcile_transfers
from stockflow.plans.inputs import Inputs
from stockflow.scratch import create_scratch_folder
from stockflow.streaming.runner import await_all
from stockflow.streaming.stock import LEVEL_COLUMNS, start_stock_levels


def stock_levels_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the clean event stream into stock levels per product and warehouse and return that table."""
    inputs = Inputs(spark, data_dir)
    layers = inputs.empty_layers()
    await_all(
        start_stock_levels(
            inputs.event_stream(*LEVEL_COLUMNS),
            layers.stock_levels,
            layers.options("stock_levels"),
        )
    )
    return layers.stock_levels.read()


def stock_levels_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the clean movements into a stored copy of the opening stock and return that table."""
    inputs = Inputs(spark, data_dir)
    stock_table = get_or_create_stock_table(
        spark, create_scratch_folder(spark, "stock"), inputs.read("opening_stock")
    )
    merge_movements(stock_table, inputs.events(), batch=1)
    return stock_table.read().drop("last_batch")


def low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mart of stock rows with fewer than ten units."""
    return Inputs(spark, data_dir).mart("low_stock_alerts")


def stock_by_product_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock per product and warehouse, combining rows split by description changes."""
    return stock.aggregate_stock_by_position(Inputs(spark, data_dir).events())


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stock ledger: every movement with its running balance in event-time order."""
    return ledger.build_ledger(Inputs(spark, data_dir).events())


def daily_stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closing balance per product and warehouse for each date on which events arrived."""
    inputs = Inputs(spark, data_dir)
    return ledger.compute_daily_balances(inputs.events(), arrival_days(inputs.bronze()))


def low_stock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods below ten units per product and warehouse, with their lowest balance and end time."""
    return ledger.find_low_stock_periods(Inputs(spark, data_dir).events())


def stock_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortfalls where outbound movements exceeded recorded stock, per product and warehouse."""
    return ledger.compute_shortfalls(Inputs(spark, data_dir).events())


def stock_aging_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts still on hand under FIFO, with their age."""
    inputs = Inputs(spark, data_dir)
    return ledger.get_remaining_fifo_receipts(
        inputs.events(), last_arrival_day(inputs.bronze())
    )


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of cover per product and warehouse from the sales rate of the last four weeks."""
    inputs = Inputs(spark, data_dir)
    return stock.compute_days_of_cover(
        inputs.events(), last_arrival_day(inputs.bronze())
    )


def stock_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover per product and warehouse over the last four weeks to identify slow-moving stock."""
    inputs = Inputs(spark, data_dir)
    return stock.compute_turnover(inputs.events(), last_arrival_day(inputs.bronze()))


def movement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up inbound and outbound units by warehouse, day and movement type, with subtotals and a grand total."""
    return stock.compute_flow_rollup(Inputs(spark, data_dir).events())


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily warehouse totals restated by movements that arrived after the day closed."""
    return stock.find_restated_days(Inputs(spark, data_dir).events())


def movement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movements with outlier quantities for their type, such as data entry errors."""
    return stock.find_outlier_movements(Inputs(spark, data_dir).events())


def transfer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile transfers with receipts, flagging those in transit, short or received without a dispatch."""
    inputs = Inputs(spark, data_dir)
    return reconcile_transfers(inputs.events(), inputs.read("transfer_notes"))
