"""Tests for the models on holdout weeks and for replenishment against a greedy reference implementation."""

from collections import Counter
from datetime import datetime, time, timedelta, timezone
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.operators.forecast import aggregate_daily_sales, forecast_week
from stockflow.operators.replenishment import (
    allocate_stock,
    build_plan_lines,
    compute_stock_targets,
    with_supply_terms,
)
from stockflow.operators.risk import predict_low_stock_risk
from stockflow.operators.segments import (
    SHARE_COLUMNS,
    compute_movement_mix,
    segment_products,
)
from stockflow.plans import planning, planning_sql
from stockflow.plans.inputs import Inputs
from stockflow.plans.planning import BACKTEST_CUTOFF
from stockflow.plans.stock_sql import DAYS_OF_COVER
from tests.support import (
    assert_dataframes_equal,
    at,
    events,
    create_dataframe,
    make_stock_movement,
    collect_records,
    values,
    make_product_version,
    versions,
)


def filter_before_cutoff(df):
    return df.where(
        F.col("event_ts") < datetime.combine(BACKTEST_CUTOFF, time.min, timezone.utc)
    )


def test_every_product_with_sales_gets_daily_forecast(spark, tables):
    actual_sales = tables.sql(planning_sql.CURRENT_AND_PRIOR_WEEK_SALES)
    forecast_df = planning.demand_forecast(spark, tables.folder)
    assert_dataframes_equal(
        forecast_df.drop("forecast_units"),
        actual_sales.drop_columns("units_a_week_before"),
    )
    assert all(
        0 <= units < float("inf") for (units,) in values(forecast_df, "forecast_units")
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    def sum_squared_errors(table, prediction_col):
        return sum(
            (actual - predicted) ** 2
            for actual, predicted in values(table, "actual_units", prediction_col)
        )

    baseline_sse = sum_squared_errors(
        sample.sql(planning_sql.CURRENT_AND_PRIOR_WEEK_SALES), "units_a_week_before"
    )
    assert (
        sum_squared_errors(
            planning.demand_forecast(spark, sample.folder), "forecast_units"
        )
        <= 0.9 * baseline_sse
    )


def test_forecast_reproduces_stable_weekly_seasonality(spark):
    weekly_pattern = [6, 5, 4, 4, 8, 2, 0]
    sales = [
        make_stock_movement(
            -scale * weekly_pattern[day % 7], at(days=day), product_id=product
        )
        for product, scale in (("big", 3), ("small", 1))
        for day in range(21)
    ]
    forecast_df = forecast_week(
        aggregate_daily_sales(events(spark, *sales)), at(days=21).date()
    )
    assert [units for *_, units in values(forecast_df)] == [
        3 * units for units in weekly_pattern
    ] + weekly_pattern


def test_forecast_mean_includes_zero_sales_days(spark):
    forecast_df = forecast_week(
        aggregate_daily_sales(events(spark, make_stock_movement(-100))),
        at(weeks=5).date(),
    )
    assert [units for *_, units in values(forecast_df)] == [20, 0, 0, 0, 0, 0, 0]


def test_forecast_beats_seasonal_naive_baseline_with_skew_and_outliers(spark):
    rng, units_sold, sales = Random(8), Counter(), []
    for _ in range(6000):
        product, day = (
            "busy" if rng.random() < 1 / 3 else str(rng.randrange(40))
        ), rng.randrange(42)
        quantity = rng.randint(1, 20) * (100 if day < 28 and rng.random() < 0.01 else 1)
        units_sold[product, at(days=day).date()] += quantity
        sales.append(make_stock_movement(-quantity, at(days=day), product_id=product))
    forecast = values(
        forecast_week(aggregate_daily_sales(events(spark, *sales)), at(days=35).date())
    )
    forecast_sse = sum(
        (units_sold[product, day] - units) ** 2 for product, day, units in forecast
    )
    assert forecast_sse <= 0.9 * sum(
        (units_sold[p, day] - units_sold[p, day - timedelta(days=7)]) ** 2
        for p, day, _ in forecast
    )


def test_holdout_data_does_not_leak_into_predictions(spark, sample):
    events_df = Inputs(spark, sample.folder).events()
    train_df = filter_before_cutoff(events_df)
    assert_dataframes_equal(
        forecast_week(aggregate_daily_sales(events_df), BACKTEST_CUTOFF),
        forecast_week(aggregate_daily_sales(train_df), BACKTEST_CUTOFF),
    )
    assert_dataframes_equal(
        *(
            predict_low_stock_risk(df, BACKTEST_CUTOFF).drop("fell_low")
            for df in (events_df, train_df)
        )
    )


def test_every_well_stocked_position_gets_risk_score(spark, tables):
    risk_df = planning.low_stock_risk(spark, tables.folder)
    assert_dataframes_equal(
        risk_df.drop("risk"), tables.sql(planning_sql.WELL_STOCKED_OUTCOMES)
    )
    assert all(0 <= risk <= 1 for (risk,) in values(risk_df, "risk"))


def test_low_stock_risk_meets_minimum_roc_auc(spark, sample):
    scores, labels = map(
        np.array,
        zip(*values(planning.low_stock_risk(spark, sample.folder), "risk", "fell_low")),
    )
    score_diffs = np.subtract.outer(scores[labels], scores[~labels])
    assert (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2 >= 0.7


def compute_centroid_distances(segments_df):
    """Return the feature vectors and their distances to the assigned and nearest centroids."""
    matrix = np.array(values(segments_df, "segment", *SHARE_COLUMNS))
    labels = matrix[:, 0].astype(int)
    features = matrix[:, 1:]
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    return features, distances[np.arange(len(features)), labels], distances.min(axis=1)


def test_every_product_is_assigned_to_nearest_centroid(spark, tables):
    segments_df = planning.product_movement_segments(spark, tables.folder)
    assert_dataframes_equal(
        segments_df.drop("segment"), tables.sql(planning_sql.MOVEMENT_MIX)
    )
    _, assigned_distances, nearest_distances = compute_centroid_distances(segments_df)
    assert (assigned_distances <= nearest_distances + 0.01).all()


def test_segments_explain_at_least_half_of_variance(spark, sample):
    features, assigned_distances, _ = compute_centroid_distances(
        planning.product_movement_segments(spark, sample.folder)
    )
    assert (assigned_distances**2).sum() <= (
        (features - features.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize(
    "kinds",
    [["SALE"], ["SALE", "RETURN"], ["SALE", "RETURN", "TRANSFER", "ADJUSTMENT"]],
)
def test_low_cardinality_input_gets_one_segment_per_movement_mix(spark, kinds):
    movements = [
        make_stock_movement(1, product_id=str(n), movement_type=movement_type)
        for n, movement_type in enumerate(["SALE"] * 200 + kinds)
    ]
    segments_df = segment_products(compute_movement_mix(events(spark, *movements)))
    assert (
        len(set(values(segments_df, "segment")))
        == len(set(values(segments_df, "segment", *SHARE_COLUMNS)))
        == len(kinds)
    )


def test_replenishment_transfers_surplus_before_ordering(spark):
    events_df = events(
        spark,
        make_stock_movement(20),
        make_stock_movement(-15),
        make_stock_movement(30, warehouse_id="WH-02"),
        make_stock_movement(-5, warehouse_id="WH-02"),
        make_stock_movement(500, warehouse_id="unknown"),
        make_stock_movement(7, product_id="10001 "),
    )
    forecast_df = spark.createDataFrame(
        [("10001", 20.0)], "product_id string, forecast_units double"
    )
    warehouses_df = create_dataframe(
        spark,
        schemas.WAREHOUSES,
        [{"warehouse_id": "WH-01"}, {"warehouse_id": "WH-02"}],
    )
    plan_df = build_plan_lines(
        compute_stock_targets(events_df, forecast_df, warehouses_df),
        versions(spark, make_product_version(2.0)),
    )
    assert values(
        plan_df,
        "warehouse_id",
        "action",
        "from_warehouse_id",
        "units",
        "line_value",
        "target_units",
    ) == [
        ("WH-01", "order", None, 3, None, 10),
        ("WH-01", "order", None, 10, 20.0, 25),
        ("WH-01", "transfer", "WH-02", 10, 20.0, 25),
    ]

    supply_terms = [
        ("10001", "WH-01", 4, 6, 9.0),
        ("10001", "WH-02", 1, 1, 0.5),
        ("10001 ", "WH-01", -2, 0, None),
    ]
    enriched_df = with_supply_terms(
        plan_df, spark.createDataFrame(supply_terms, schemas.SUPPLY_TERMS)
    )
    assert values(
        enriched_df, "product_known", "order_units", "lead_time_days", "shipping_cost"
    ) == [
        (False, 3, None, None),
        (True, None, None, 5.0),
        (True, 12, 4, None),
    ]


def test_allocation_matches_unit_by_unit_greedy_reference(spark, distributed):
    rng = Random(5)
    targets, expected = [], []
    for product in map(str, range(60)):
        warehouses = [
            (f"WH-{n}", rng.randrange(-3, 25), rng.randrange(10, 14))
            for n in range(rng.randrange(1, 7))
        ]
        targets += [(product, *warehouse) for warehouse in warehouses]
        by_stock_asc = sorted(
            warehouses, key=lambda warehouse: (warehouse[1], warehouse[0])
        )
        by_surplus_desc = sorted(
            warehouses,
            key=lambda warehouse: (warehouse[2] - warehouse[1], warehouse[0]),
        )
        surplus_units = iter(
            [
                warehouse_id
                for warehouse_id, stock, target in by_surplus_desc
                for _ in range(stock - target)
            ]
        )
        shortage_units = [
            warehouse_id
            for warehouse_id, stock, target in by_stock_asc
            for _ in range(stock, target)
        ]
        allocations = [
            (warehouse_id, next(surplus_units, None)) for warehouse_id in shortage_units
        ]
        expected += [
            (product, *allocation, allocations.count(allocation))
            for allocation in set(allocations)
        ]

    schema = "product_id string, warehouse_id string, quantity_on_hand long, target_units long"
    assert sorted(
        values(allocate_stock(spark.createDataFrame(targets, schema))), key=str
    ) == sorted(expected, key=str)


def test_replenishment_resolves_low_stock_in_all_known_warehouses(spark, tables):
    known_positions = tables.sql(
        f"FROM ({DAYS_OF_COVER}) SEMI JOIN warehouse_sites USING (warehouse_id)"
    )
    stock = {
        (product, warehouse): units
        for product, warehouse, units, *_ in values(known_positions)
    }
    plan_lines = collect_records(planning.replenishment_plan(spark, tables.folder))
    for line in plan_lines:
        assert line["units"] > 0
        stock[line["product_id"], line["warehouse_id"]] += line["units"]
        if line["action"] == "transfer":
            stock[line["product_id"], line["from_warehouse_id"]] -= line["units"]
    assert min(stock.values()) >= 10
    assert all(
        stock[line["product_id"], line["warehouse_id"]] == line["target_units"]
        for line in plan_lines
    )


@pytest.mark.parametrize(
    "query",
    [
        planning.demand_forecast,
        planning.low_stock_risk,
        planning.product_movement_segments,
        planning.replenishment_plan,
    ],
)
def test_planning_queries_return_no_rows_for_empty_input(spark, empty, query):
    assert query(spark, empty.folder).isEmpty()
