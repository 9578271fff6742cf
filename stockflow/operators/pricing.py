"""Event-time price history, and the valuation of movements and stock based on it.

`events` holds cleaned events, and `products` holds the line-numbered records of the product file.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.domain import (
    HISTORY_START,
    OPEN_END_TS,
    PRICE_UPDATE,
    STOCK_POSITION_KEY,
)
from stockflow.functions.aggregates import sum_if
from stockflow.functions.clock import to_microseconds
from stockflow.functions.events import (
    is_movement,
    is_price_update,
    is_sale,
    has_event_time,
    net_units,
    sells_units,
    units_out,
)
from stockflow.operators.dimension import build_version_history, get_latest_prices
from stockflow.operators.keys import first_per_key, union_by_name
from stockflow.operators.ordered import OrderedGroups, forward_fill, lag, running_sum
from stockflow.scratch import materialize

RESPONSE_PERIOD = timedelta(hours=1)


def with_opening_prices(events: DataFrame, products: DataFrame) -> DataFrame:
    """Append each product's first price in the product file as a synthetic update at `HISTORY_START`.

    Synthetic updates have a null `event_id`, so a real update at the same timestamp takes precedence.
    """
    priced_products = products.where(
        "product_id IS NOT NULL AND unit_price IS NOT NULL"
    )
    opening_prices = first_per_key(priced_products, ["product_id"], ["line_no"]).select(
        "product_id",
        "product_description",
        F.lit(PRICE_UPDATE).alias("event_type"),
        F.col("unit_price").alias("new_price"),
        F.lit(HISTORY_START).alias("event_ts"),
    )
    return union_by_name([events, opening_prices])


def build_price_history(events: DataFrame, products: DataFrame) -> DataFrame:
    """Build the SCD Type 2 price history in event-time order, with no gaps or overlaps."""
    updates = with_opening_prices(
        events.where(is_price_update() & has_event_time()), products
    )
    deduplicated = first_per_key(
        updates, ["product_id", "event_ts"], [F.desc_nulls_last("event_id")]
    ).select(
        "product_id",
        "product_description",
        F.col("new_price").alias("unit_price"),
        F.col("event_ts").alias("effective_start_ts"),
    )
    ordered_updates = OrderedGroups.of(
        deduplicated, ["product_id"], ["effective_start_ts"]
    )
    with_previous = ordered_updates.scan(price_before=lag(F.col("unit_price")))
    return build_version_history(
        with_previous.where(~F.col("unit_price").eqNullSafe(F.col("price_before")))
    )


def get_current_prices(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return the latest (product_id, unit_price) rows of `build_price_history`, without building the history."""
    return get_latest_prices(
        with_opening_prices(events.where(has_event_time()), products)
    ).select("product_id", "unit_price")


def join_movements_to_prices(events: DataFrame, products: DataFrame) -> DataFrame:
    """As-of join each movement to the price effective at its event time, and compute its signed value.

    Prices and movements share one timeline per product, on which the last known price is
    forward-filled. A price update sorts before a movement with the same timestamp.
    """
    passthrough_columns = [
        "event_id",
        *STOCK_POSITION_KEY,
        "movement_type",
        "event_ts",
        "quantity_change",
    ]
    relevant_events = events.where(
        is_movement() | (is_price_update() & has_event_time())
    )
    timeline = with_opening_prices(relevant_events, products).select(
        *passthrough_columns,
        is_movement().alias("moves"),
        F.when(is_price_update(), F.col("new_price")).alias("price")
    )
    priced_timeline = OrderedGroups.of(
        timeline, ["product_id"], ["event_ts", "moves", "event_id"]
    ).scan(last_price=forward_fill(F.col("price")))
    unit_price = F.when(F.col("event_ts") < F.lit(OPEN_END_TS), F.col("last_price"))
    return priced_timeline.rows.where("moves").select(
        *passthrough_columns,
        unit_price.alias("unit_price"),
        (F.col("quantity_change") * unit_price).alias("movement_value")
    )


def compute_stock_valuation(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Value each warehouse's positive balances at `prices`, and count unpriced and negative-balance products."""
    balances = (
        events.where(is_movement())
        .groupBy(*STOCK_POSITION_KEY)
        .agg(F.sum(net_units()).alias("balance"))
    )
    balance = F.col("balance")
    return (
        balances.join(prices, "product_id", "left")
        .groupBy("warehouse_id")
        .agg(
            sum_if(balance > 0, balance).alias("units_on_hand"),
            sum_if(balance > 0, balance * F.col("unit_price")).alias("stock_value"),
            F.count_if((balance > 0) & F.isnull("unit_price")).alias(
                "unpriced_products"
            ),
            F.count_if(balance < 0).alias("negative_products"),
        )
    )


def find_price_discontinuities(events: DataFrame) -> DataFrame:
    """Find updates whose `old_price` differs from the previous `new_price`, indicating a missing or stale update."""
    passthrough_columns = [
        "event_id",
        "product_id",
        "event_ts",
        "old_price",
        "new_price",
    ]
    updates = events.where(is_price_update() & has_event_time()).select(
        *passthrough_columns
    )
    with_previous = OrderedGroups.of(
        updates, ["product_id"], ["event_ts", "event_id"]
    ).scan(
        previous_event_id=lag(F.col("event_id")), previous_price=lag(F.col("new_price"))
    )
    matches_previous = F.col("old_price").eqNullSafe(F.col("previous_price"))
    return with_previous.rows.where(
        F.col("previous_event_id").isNotNull() & ~matches_previous
    )


def estimate_elasticities(
    priced_movements: DataFrame, min_sales: int = 10, min_price_range: float = 0.001
) -> DataFrame:
    """Fit a log-log OLS regression of sale quantity on price per product, from `join_movements_to_prices` output."""
    log_quantity = F.log(units_out())
    log_price = F.log("unit_price")
    regressions = (
        priced_movements.where(sells_units() & (F.col("unit_price") > 0))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.round(F.regr_slope(log_quantity, log_price), 6).alias("elasticity"),
            F.round(F.regr_intercept(log_quantity, log_price), 6).alias("intercept"),
            (F.max("unit_price") - F.min("unit_price")).alias("price_range"),
        )
    )
    has_sufficient_data = (F.col("sale_count") >= min_sales) & (
        F.col("price_range") > min_price_range
    )
    return regressions.where(has_sufficient_data).drop("price_range")


def build_price_and_sale_timeline(events: DataFrame) -> DataFrame:
    """Select timestamped price updates and sales into one narrow table; only sales have `units`. Supports streaming."""
    return events.where(has_event_time() & (is_price_update() | is_sale())).select(
        "product_id",
        F.unix_micros("event_ts").alias("event_micros"),
        "event_id",
        "kafka_timestamp",
        F.when(is_price_update(), F.col("new_price")).alias("new_price"),
        F.when(is_movement(), units_out()).alias("units"),
    )


def filter_affected_timeline(
    timeline: DataFrame, new_rows: DataFrame, period: timedelta = RESPONSE_PERIOD
) -> DataFrame:
    """Return the price updates whose aggregates `new_rows` can affect, and the sales needed to recompute them.

    Time is divided into buckets of one `period`. A row can affect updates in its own bucket and the
    previous one, and those updates depend on sales up to and including the next bucket.
    """
    period_micros = to_microseconds(period)
    event_micros = F.col("event_micros")
    bucket_start = event_micros - F.pmod(event_micros, F.lit(period_micros))
    offset = F.col("step")
    with_offsets = new_rows.withColumn(
        "step", F.explode(F.lit([-period_micros, 0, period_micros]))
    )
    buckets = materialize(
        with_offsets.groupBy("product_id", (bucket_start + offset).alias("slot")).agg(
            F.bool_or(offset <= 0).alias("changed")
        )
    )
    # Filter on the earliest bucket as a literal so that data skipping can prune older files.
    (earliest_bucket,) = buckets.agg(F.min("slot")).first()
    candidates = (
        timeline.where(event_micros >= F.lit(earliest_bucket))
        .withColumn("slot", bucket_start)
        .join(buckets, ["product_id", "slot"])
    )
    return candidates.where("changed OR units IS NOT NULL").select(*timeline.columns)


def aggregate_sales_after_price_changes(
    timeline: DataFrame, period: timedelta = RESPONSE_PERIOD
) -> DataFrame:
    """Aggregate sales in [event_ts, event_ts + period) for each update from `build_price_and_sale_timeline`.

    Joining updates to sales would generate every update-sale pair for a hot key. Instead, each update
    takes the difference between the product's running totals at the end and start of its period.
    """
    sale_sign, start_sign, end_sign = 0, -1, 1
    signs = F.when(
        F.isnull("units"), F.array(F.lit(start_sign), F.lit(end_sign))
    ).otherwise(F.array(F.lit(sale_sign)))
    sign = F.col("sign")
    points = timeline.withColumn("sign", F.explode(signs)).withColumn(
        "at",
        F.col("event_micros")
        + F.when(sign == end_sign, to_microseconds(period)).otherwise(0),
    )
    running_totals = OrderedGroups.of(
        points, ["product_id"], ["at", F.asc_nulls_first("units")]
    ).scan(
        sales_so_far=running_sum((sign == sale_sign).cast("int")),
        units_so_far=running_sum(F.coalesce("units", F.lit(0))),
    )
    sales_per_update = (
        running_totals.rows.where(sign != sale_sign)
        .groupBy(
            "event_id",
            "product_id",
            F.timestamp_micros("event_micros").alias("event_ts"),
            "new_price",
        )
        .agg(
            F.sum(sign * F.col("sales_so_far")).alias("sale_count"),
            F.sum(sign * F.col("units_so_far")).alias("units_sold"),
        )
    )
    return sales_per_update.where(F.col("sale_count") > 0)
