"""Compare sketch-based estimates with exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockflow.operators import sketches
from stockflow.plans.feed import (
    approx_daily_distincts,
    approx_hot_products,
    approx_lateness_quantiles,
)
from stockflow.plans.retail import approx_median_prices
from stockflow.plans.retail_sql import CLEAN_LINES
from stockflow.plans.silver_sql import CLEAN_EVENTS
from tests.support import MONDAY, collect_records, values


def assert_quantile(estimate, samples, quantile, rank_error):
    assert sum(value < estimate for value in samples) <= (quantile + rank_error) * len(
        samples
    )
    assert sum(value <= estimate for value in samples) >= (quantile - rank_error) * len(
        samples
    )


def test_daily_distinct_counts(spark, tables):
    ids_by_day = defaultdict(list)
    for day, *ids in values(
        tables.sql(
            "SELECT kafka_timestamp::DATE, event_id, product_id FROM bronze_events"
        )
    ):
        ids_by_day[day].append(ids)
        ids_by_day[None].append(ids)

    estimates = values(approx_daily_distincts(spark, tables.folder))
    assert Counter(day for day, *_ in estimates) == Counter(ids_by_day.keys())
    for day, row_count, *approx_counts in estimates:
        exact_counts = [len(set(column) - {None}) for column in zip(*ids_by_day[day])]
        assert row_count == len(ids_by_day[day])
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_lateness_quantiles(spark, tables):
    delays_by_warehouse = defaultdict(list)
    for warehouse_id, arrival_ts, event_ts in values(
        tables.sql(CLEAN_EVENTS), "warehouse_id", "kafka_timestamp", "event_ts"
    ):
        if event_ts:
            delays_by_warehouse[warehouse_id].append(
                int(arrival_ts.timestamp()) - int(event_ts.timestamp())
            )

    estimates = collect_records(approx_lateness_quantiles(spark, tables.folder))
    assert len(estimates) == len(delays_by_warehouse)
    for row in estimates:
        delays = delays_by_warehouse[row["warehouse_id"]]
        assert (row["event_count"], row["max_seconds"]) == (len(delays), max(delays))
        for percentile in (50, 95, 99):
            assert row[f"p{percentile}_seconds"] in delays
            assert_quantile(
                row[f"p{percentile}_seconds"], delays, percentile / 100, 0.005
            )


def test_median_prices(spark, tables):
    prices = defaultdict(list)
    for stock_code, price in values(tables.sql(CLEAN_LINES), "stock_code", "price"):
        prices[stock_code].append(price)

    estimates = values(approx_median_prices(spark, tables.folder))
    assert len(estimates) == len(prices)
    for stock_code, line_count, min_price, max_price, median in estimates:
        assert (line_count, min_price, max_price) == (
            len(prices[stock_code]),
            min(prices[stock_code]),
            max(prices[stock_code]),
        )
        assert_quantile(median, prices[stock_code], 0.5, 0.01)


def assert_heavy_hitters(result_df, exact_counts):
    total = exact_counts.total()
    approx_counts = {
        product_id: count
        for product_id, count, reported_total in values(result_df)
        if reported_total == total
    }
    assert {
        product_id
        for product_id, count in exact_counts.items()
        if count >= 0.01 * total
    } <= approx_counts.keys()
    for product_id, count in approx_counts.items():
        assert exact_counts[product_id] >= 0.005 * total
        assert abs(count - exact_counts[product_id]) <= 0.0025 * total


def test_hot_products(spark, tables):
    counts = tables.sql(
        "SELECT product_id, count(*) FROM bronze_events WHERE product_id IS NOT NULL GROUP BY 1"
    )
    assert_heavy_hitters(
        approx_hot_products(spark, tables.folder), Counter(dict(values(counts)))
    )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    row_count = 300_000
    id_col = F.col("id")
    product_col = (
        F.when(id_col < 3_000, "hot")
        .when(id_col < 4_400, "warm")
        .otherwise(id_col.cast("string"))
    )
    df = (
        spark.range(row_count)
        .repartition(8)
        .select(
            product_col.alias("product_id"),
            id_col.cast("string").alias("event_id"),
            F.lit(MONDAY).alias("kafka_timestamp"),
        )
    )
    exact_counts = Counter(map(str, range(4_400, row_count)), hot=3_000, warm=1_400)
    assert_heavy_hitters(sketches.find_frequent_values(df, "product_id"), exact_counts)
    for _, _, *distinct_counts in values(sketches.estimate_daily_distinct_counts(df)):
        assert distinct_counts == pytest.approx(
            [row_count, len(exact_counts)], rel=0.05
        )


def test_sketches_handle_empty_tables(spark, empty):
    assert values(approx_daily_distincts(spark, empty.folder)) == [(None, 0, 0, 0)]
    for query in (approx_hot_products, approx_lateness_quantiles, approx_median_prices):
        assert query(spark, empty.folder).isEmpty()
