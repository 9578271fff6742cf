"""Forecast daily units sold per product for the week starting on a cutoff date."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.clock import utc_date
from stockflow.functions.events import is_sale, has_event_time, units_out

HORIZON_DAYS = 7

# Sale sizes are capped at this multiple of the typical size, because larger ones are mostly data entry errors.
MAX_PLAUSIBLE_SALE_UNITS = 10


def aggregate_daily_sales(events: DataFrame) -> DataFrame:
    """Count `sales` by product, `sale_date` (UTC event date) and `size` (units per sale)."""
    return (
        events.where(is_sale() & has_event_time())
        .groupBy(
            "product_id",
            utc_date("event_ts").alias("sale_date"),
            units_out().alias("size"),
        )
        .agg(F.count("*").alias("sales"))
    )


def forecast_week(
    sales: DataFrame, cutoff: date, profile_weeks: int = 5, half_life_days: float = 56
) -> DataFrame:
    """Return a week of daily `forecast_units` from `cutoff` for each product with earlier sales.

    `sales` is the output of `aggregate_daily_sales`. Most products sell too rarely to estimate their own
    weekly seasonality, so the forecast is top-down. Total demand is the mean for each weekday over the
    last `profile_weeks`, counting every day since the first sale, including days without sales. It is then
    allocated by each product's share of past sales, exponentially decayed with `half_life_days`.
    """
    past_sales = sales.where(F.col("sale_date") < cutoff).withColumn(
        "age", F.date_diff(F.lit(cutoff), "sale_date")
    )
    geometric_mean = F.exp(F.sum(F.col("sales") * F.log("size")) / F.sum("sales"))
    typical_size, max_age_days = (
        past_sales.agg(geometric_mean, F.max("age")).fillna(1).first()
    )
    capped_sales = past_sales.withColumn(
        "units",
        F.col("sales")
        * F.least("size", F.lit(MAX_PLAUSIBLE_SALE_UNITS * typical_size)),
    )

    observed_days = min(max_age_days, 7 * profile_weeks)
    days_since_weekday = (F.min("age") - 1) % 7 + 1
    weekday_profile = (
        capped_sales.where(F.col("age") <= observed_days)
        .groupBy(F.weekday("sale_date").alias("weekday"))
        .agg(
            (
                F.sum("units") / (F.floor((observed_days - days_since_weekday) / 7) + 1)
            ).alias("range_units")
        )
    )
    decayed_units = F.sum(F.col("units") * F.pow(0.5, F.col("age") / half_life_days))
    product_weights = capped_sales.groupBy("product_id").agg(
        decayed_units.alias("weight")
    )
    share = F.try_divide("weight", capped_sales.agg(decayed_units).scalar())

    horizon = F.sequence(
        F.lit(cutoff), F.lit(cutoff + timedelta(days=HORIZON_DAYS - 1))
    )
    product_days = product_weights.select(
        "product_id", share.alias("share"), F.explode(horizon).alias("sale_date")
    )
    # The profile has one row per weekday, so at most seven rows are broadcast.
    joined = product_days.join(
        F.broadcast(weekday_profile), F.weekday("sale_date") == F.col("weekday"), "left"
    )
    forecast_units = F.round(
        F.coalesce(F.col("share") * F.col("range_units"), F.lit(0.0)), 6
    )
    return joined.select(
        "product_id", "sale_date", forecast_units.alias("forecast_units")
    )


def with_actual_sales(forecast: DataFrame, sales: DataFrame) -> DataFrame:
    """Add `actual_units` to a forecast from the output of `aggregate_daily_sales`, using 0 for days without sales."""
    actuals = sales.groupBy("product_id", "sale_date").agg(
        F.sum(F.col("sales") * F.col("size")).alias("actual_units")
    )
    return forecast.join(actuals, ["product_id", "sale_date"], "left").fillna(
        {"actual_units": 0}
    )
