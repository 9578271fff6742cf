"""Stock aggregates and reports. Functions take clean events and filter them to stock movements."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.domain import STOCK_KEY, STOCK_POSITION_KEY
from stockflow.functions.aggregates import total, sum_if
from stockflow.functions.clock import utc_date
from stockflow.functions.events import (
    is_movement,
    has_event_time,
    movement_timestamp,
    net_units,
    sells_units,
    units_in,
    units_out,
)
from stockflow.operators.keys import join_lookup, union_by_name
from stockflow.operators.medians import compute_exact_medians, value_counts
from stockflow.scratch import materialize


def stock_levels(events: DataFrame) -> DataFrame:
    """Aggregate movements into stock table rows, as a batch or streaming aggregation.

    The description and the country are part of the key, so a renamed product has several rows.
    """
    return (
        events.where(is_movement())
        .groupBy(*STOCK_KEY)
        .agg(
            F.sum("quantity_change").alias("quantity_on_hand"),
            F.count("*").alias("movement_count"),
            F.max("event_ts").alias("last_movement_ts"),
        )
    )


def merge_stock_batch(
    stored_levels: DataFrame, batch_levels: DataFrame, batch_id: int
) -> DataFrame:
    """Add a batch's totals to `stored_levels`, for keys that are new or whose `last_batch` precedes `batch_id`.

    If a quantity or timestamp is null on one side, the other side's value is used.
    """
    is_stored = F.isnotnull("last_batch")

    def merge_column(aggregate: Callable[[Column], Column], name: str) -> Column:
        stored_value = aggregate(F.when(is_stored, F.col(name)))
        return (
            F.when(F.max("last_batch") >= batch_id, stored_value)
            .otherwise(aggregate(F.col(name)))
            .alias(name)
        )

    return (
        union_by_name([stored_levels, batch_levels])
        .groupBy(*STOCK_KEY)
        .agg(
            merge_column(F.sum, "quantity_on_hand"),
            merge_column(F.sum, "movement_count"),
            merge_column(F.max, "last_movement_ts"),
            F.greatest(F.max("last_batch"), F.lit(batch_id)).alias("last_batch"),
        )
    )


def aggregate_stock_by_position(events: DataFrame) -> DataFrame:
    """Aggregate stock per product and warehouse, with the latest description and the number of stock rows merged."""
    stock_rows = (
        events.where(is_movement())
        .groupBy(*STOCK_KEY)
        .agg(
            F.sum("quantity_change").alias("units"),
            F.count("*").alias("movements"),
            F.max(F.struct("event_ts", "event_id")).alias("latest"),
        )
    )
    description_order = F.when(
        F.col("product_description").isNotNull(), F.col("latest")
    )
    return stock_rows.groupBy(*STOCK_POSITION_KEY).agg(
        F.max_by("product_description", description_order).alias("product_description"),
        F.sum("units").alias("quantity_on_hand"),
        F.sum("movements").alias("movement_count"),
        F.count("*").alias("split_rows"),
    )


def compute_days_of_cover(
    events: DataFrame, as_of_date: Column, period_days: int = 28
) -> DataFrame:
    """Compute days of cover per stock position, using the sales rate of the period ending on `as_of_date`.

    `cover_days` is null if there are no sales in the period, and 0 if there are sales but no stock.
    """
    is_recent = F.date_diff(as_of_date, utc_date("event_ts")).between(
        0, period_days - 1
    )
    positions = (
        events.where(is_movement())
        .withColumn("counts_as_sold", sells_units() & is_recent)
        .groupBy(*STOCK_POSITION_KEY)
        .agg(
            total(net_units()).alias("quantity_on_hand"),
            sum_if(F.col("counts_as_sold"), units_out()).alias("units_sold"),
        )
    )
    available_units = F.greatest("quantity_on_hand", F.lit(0))
    return positions.withColumn(
        "cover_days", F.try_divide(period_days * available_units, F.col("units_sold"))
    )


def compute_turnover(
    events: DataFrame, as_of_date: Column, period_days: int = 28
) -> DataFrame:
    """Compute inventory turnover per stock position for the period ending on `as_of_date`.

    `turns` is units sold divided by the mean closing balance, or null if that balance is not positive.
    Each movement is weighted by the number of closing balances it affects, which avoids computing daily balances.
    """
    age_days = F.col("age")
    days_in_effect = F.least(age_days + 1, F.lit(period_days))
    positions = (
        events.where(is_movement())
        .withColumn("age", F.date_diff(as_of_date, utc_date(movement_timestamp())))
        .groupBy(*STOCK_POSITION_KEY)
        .agg(
            sum_if(
                sells_units() & age_days.between(0, period_days - 1), units_out()
            ).alias("units_sold"),
            (sum_if(age_days >= 0, net_units() * days_in_effect) / period_days).alias(
                "mean_balance"
            ),
        )
    )
    return positions.withColumn(
        "turns", F.try_divide("units_sold", F.greatest("mean_balance", F.lit(0.0)))
    )


def flow_aggregates() -> list[Column]:
    """Return the aggregate expressions for `movement_count`, `units_in` and `units_out`."""
    return [
        F.count("*").alias("movement_count"),
        F.sum(units_in()).alias("units_in"),
        F.sum(units_out()).alias("units_out"),
    ]


def compute_flow_rollup(events: DataFrame) -> DataFrame:
    """Roll up units in and out by warehouse, day and movement type, with subtotals.

    `depth` is the number of columns a row is grouped by. It distinguishes a subtotal from a
    group whose key is null.
    """
    dimensions = ("warehouse_id", "event_date", "movement_type")
    movements = events.where(is_movement()).withColumn(
        "event_date", utc_date("event_ts")
    )
    # Pre-aggregate to the finest grain, because a rollup duplicates each input row once per grouping set.
    base_totals = movements.groupBy(*dimensions).agg(*flow_aggregates())
    measures = [name for name in base_totals.columns if name not in dimensions]
    depth = (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth")
    totals = base_totals.rollup(*dimensions).agg(
        depth, *(F.sum(name).alias(name) for name in measures)
    )
    return totals.select("depth", *dimensions, *measures)


def hourly_flows(events: DataFrame) -> DataFrame:
    """Aggregate units in and out per warehouse and hourly event-time window, for batch or streaming input."""
    hourly_flows = (
        events.where(is_movement() & has_event_time())
        .groupBy("warehouse_id", F.window("event_ts", "1 hour"))
        .agg(*flow_aggregates(), F.count_if("is_late").alias("late_count"))
    )
    return hourly_flows.withColumn("window", F.col("window.start")).withColumnRenamed(
        "window", "hour_start"
    )


def find_restated_days(events: DataFrame) -> DataFrame:
    """Find the days, per warehouse, with movements that arrived after the end of the UTC day."""
    arrived_after_close = utc_date("kafka_timestamp") > utc_date("event_ts")
    daily_totals = (
        events.where(is_movement() & has_event_time())
        .groupBy("warehouse_id", utc_date("event_ts").alias("event_date"))
        .agg(
            F.count_if(arrived_after_close).alias("movements_after_close"),
            sum_if(~arrived_after_close, net_units()).alias("net_at_close"),
            total(net_units()).alias("net_final"),
        )
    )
    return daily_totals.where(F.col("movements_after_close") > 0)


def find_outlier_movements(events: DataFrame, tolerance: float = 10) -> DataFrame:
    """Find movements more than `tolerance` median absolute deviations (MAD) from the median of their type.

    Both medians are exact and are computed from value counts rather than from individual movements.
    """
    columns = ["event_id", *STOCK_POSITION_KEY, "movement_type", "quantity_change"]
    type_key = ["movement_type"]
    movements = materialize(
        events.where(is_movement())
        .select(*columns)
        .dropna(subset=[*type_key, "quantity_change"])
    )
    deviation = F.abs(F.col("quantity_change") - F.col("usual_quantity"))

    counts = materialize(value_counts(movements, type_key, "quantity_change"))
    medians = compute_exact_medians(
        counts, type_key, "quantity_change", "usual_quantity"
    )
    deviations = join_lookup(counts, medians, type_key).withColumn(
        "deviation", deviation
    )
    mad_stats = compute_exact_medians(
        deviations, [*type_key, "usual_quantity"], "deviation", "usual_deviation"
    )

    with_stats = join_lookup(
        movements, mad_stats.where(F.col("usual_deviation") > 0), type_key, "inner"
    )
    return with_stats.where(deviation > tolerance * F.col("usual_deviation")).select(
        *columns, "usual_quantity", "usual_deviation"
    )
