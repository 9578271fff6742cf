"""Test reports on small inputs against hand-calculated results."""

from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.operators.stock import compute_turnover, find_outlier_movements
from stockflow.operators.transfers import reconcile_transfers
from stockflow.plans import stock, trade
from tests.support import (
    at,
    events,
    create_dataframe,
    make_stock_movement,
    values,
    write_tables,
)


def test_turnover_is_units_sold_divided_by_mean_closing_balance(spark):
    movements_df = events(
        spark,
        make_stock_movement(50, at(days=-5)),
        make_stock_movement(-10, at(days=-1)),
        make_stock_movement(-20, at(days=2)),
        make_stock_movement(-4, at(days=3), movement_type="TRANSFER"),
        make_stock_movement(-9, at(days=4)),
        make_stock_movement(-3, at(days=0), product_id="oversold"),
    )
    # The four daily closing balances are 40, 40, 20 and 16.
    result_df = compute_turnover(movements_df, F.lit(at(days=3).date()), period_days=4)
    assert values(result_df, "units_sold", "mean_balance", "turns") == [
        (3, -3.0, None),
        (20, 29.0, 20 / 29),
    ]


def test_shortfalls_are_counted_when_balance_is_floored_at_zero(spark, tmp_path):
    # The running balance, floored at zero, is 5, 0 (shortfall of 3), 4, 4, 0, 0 (shortfall of 2), 6.
    movements = [
        make_stock_movement(quantity, at(hours=hour))
        for hour, quantity in enumerate([5, -8, 4, None, -4, -2, 6])
    ]
    result_df = stock.stock_shortfall(
        spark, write_tables(tmp_path, bronze_events=movements[::-1]).folder
    )
    assert values(
        result_df,
        "book_balance",
        "floored_balance",
        "shortfall_units",
        "shortfall_movements",
    ) == [(1, 6, 5, 2)]


def test_fifo_consumes_oldest_receipts_regardless_of_withdrawal_time(spark, tmp_path):
    movements = [
        make_stock_movement(quantity, at(days=day))
        for day, quantity in enumerate([-3, 10, 6, -9, 7, 0])
    ]
    sold_out_movements = [
        make_stock_movement(quantity, product_id="gone") for quantity in (4, -4)
    ]
    result_df = stock.stock_aging_fifo(
        spark,
        write_tables(tmp_path, bronze_events=movements + sold_out_movements).folder,
    )
    assert values(result_df, "units_received", "units_left", "age_days") == [
        (6, 4, 3),
        (7, 7, 1),
    ]


def test_abc_class_uses_cumulative_share_of_preceding_products(spark, tmp_path):
    sales = [
        make_stock_movement(-units, product_id=product_id)
        for product_id, units in zip("abdcfe", [40, 40, 5, 5, 5, 5])
    ]
    result_df = trade.abc_classes(
        spark, write_tables(tmp_path, bronze_events=sales).folder
    )
    assert values(
        result_df, "sales_rank", "product_id", "cumulative_share", "abc_class"
    ) == [
        (1, "a", 0.4, "A"),
        (2, "b", 0.8, "A"),
        (3, "c", 0.85, "B"),
        (4, "d", 0.9, "B"),
        (5, "e", 0.95, "B"),
        (6, "f", 1.0, "C"),
    ]


def test_outliers_exceed_ten_mads_from_movement_type_median(spark):
    # The median is 30. The absolute deviations are 21, 2, 1, 0, 0, 0, 2, 20 and 21, so their median (MAD) is 2.
    restocks = [
        make_stock_movement(quantity)
        for quantity in (9, 28, 29, 30, 30, 30, 32, 50, 51, None)
    ]
    zero_mad_sales = [make_stock_movement(quantity) for quantity in (-1, -1, -1, -900)]
    outliers_df = find_outlier_movements(events(spark, *restocks, *zero_mad_sales))
    assert values(
        outliers_df, "quantity_change", "usual_quantity", "usual_deviation"
    ) == [(9, 30, 2), (51, 30, 2)]


def test_transfer_reconciliation_assigns_each_status(spark):
    notes_by_event_id = {
        "received": [("WH-02", None, None), ("WH-03", 6, False), (None, 4, True)],
        "over": [("WH-02", 6, False), ("WH-02", 6, False)],
        "short": [("WH-02", 9, True), ("WH-02", -2, False)],
        "in_transit": [("WH-02", 3, None)],
        "unrouted": [(None, 10, True)],
        "no_dispatch": [("WH-09", 5, True)],
        None: [("WH-02", 1, True)],
    }
    flattened_notes = [
        (event_id, *note)
        for event_id, notes in notes_by_event_id.items()
        for note in notes
    ]
    note_rows = [
        dict(zip(schemas.TRANSFER_NOTES.names, (note_id, at(days=1), *note)))
        for note_id, note in enumerate(flattened_notes)
    ]
    dispatches = [
        make_stock_movement(-10, event_id=event_id, movement_type="TRANSFER")
        for event_id in [*list(notes_by_event_id)[:5], "without notes"]
    ]
    non_dispatches = make_stock_movement(
        0, event_id="no_dispatch", movement_type="TRANSFER"
    ), make_stock_movement(-10)
    result_df = reconcile_transfers(
        events(spark, *dispatches, *non_dispatches),
        create_dataframe(spark, schemas.TRANSFER_NOTES, note_rows),
    )
    assert values(
        result_df,
        "event_id",
        "to_warehouse_id",
        "units_received",
        "units_in_transit",
        "status",
    ) == [
        ("in_transit", "WH-02", 3, 7, "in_transit"),
        ("no_dispatch", "WH-09", 5, 0, "no_dispatch"),
        ("over", "WH-02", 12, 0, "over"),
        ("received", "WH-03", 10, 0, "received"),
        ("short", "WH-02", 7, 0, "short"),
        ("unrouted", None, 10, 0, "unrouted"),
        ("without notes", None, 0, 0, "unrouted"),
    ]
