"""Approximate aggregates using mergeable sketches, which shuffle a few kilobytes per group instead of raw values."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.aggregates import total
from stockflow.functions.clock import arrival_date, delay_seconds
from stockflow.functions.events import has_event_time
from stockflow.operators.keys import aggregate_with_grand_total

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_REGISTER_BITS = 15

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

# The count error is at most 3.5 / _MAX_TRACKED_VALUES, as a fraction of all rows.
_MAX_TRACKED_VALUES = 10_000

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_NUM_MERGE_GROUPS = 512


def estimate_daily_distinct_counts(bronze: DataFrame) -> DataFrame:
    """Count rows and estimate distinct events and products per arrival date, plus a grand total with a null date."""

    def build_sketch(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _REGISTER_BITS
        ).alias(column)

    daily_sketches = bronze.groupBy(arrival_date()).agg(
        F.count("*").alias("rows"), build_sketch("event_id"), build_sketch("product_id")
    )
    return aggregate_with_grand_total(
        daily_sketches,
        "arrival_date",
        total("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("event_id")).alias("approx_event_ids"),
        F.hll_sketch_estimate(F.hll_union_agg("product_id")).alias("approx_products"),
    )


def estimate_lateness_quantiles(events: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 and the exact maximum of the arrival delay per warehouse."""
    percents = (50, 95, 99)
    quantiles = F.percentile_approx(
        delay_seconds(), [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        events.where(has_event_time())
        .groupBy("warehouse_id")
        .agg(
            F.count("*").alias("event_count"),
            *(
                quantiles[index].alias(f"p{percent}_seconds")
                for index, percent in enumerate(percents)
            ),
            F.max(delay_seconds()).alias("max_seconds"),
        )
    )


def estimate_median_prices(clean_lines: DataFrame) -> DataFrame:
    """Return the approximate median price per stock code, with the exact line count and price range."""
    return clean_lines.groupBy("stock_code").agg(
        F.count("*").alias("line_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.percentile_approx("price", 0.5, _QUANTILE_ACCURACY).alias("approx_median"),
    )


def find_frequent_values(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Find all values in at least `min_share` of non-null rows, and none below half that share, in a single pass."""
    top_k = math.ceil(2 / min_share)
    max_tracked = max(_MAX_TRACKED_VALUES, 10 * top_k)
    partial_sketches = (
        df.dropna(subset=[column])
        .select(
            F.col(column).alias("value"),
            (F.spark_partition_id() % _NUM_MERGE_GROUPS).alias("part"),
        )
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    top_values = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    # Group by a constant: on empty input, a global aggregate would try to merge zero sketches and fail.
    summary = partial_sketches.groupBy(F.lit("all")).agg(
        top_values.alias("top"), F.sum("rows").alias("total_rows")
    )
    candidates = summary.select(
        F.inline("top").alias(column, "approx_rows"), "total_rows"
    )
    return candidates.where(
        F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows")
    )
