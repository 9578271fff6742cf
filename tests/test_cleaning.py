"""Tests for event time parsing, validation and deduplication."""

from stockflow.operators.cleaning import (
    clean_events,
    get_quarantine_rows,
    validate,
    with_timing,
)
from stockflow.plans.drills import silver_clean_restart
from stockflow.plans.drills_sql import RESTART_OUTCOMES
from stockflow.plans.silver import silver_clean_stream
from stockflow.plans.silver_sql import VALID_DELIVERIES
from tests.support import (
    at,
    bronze,
    make_stock_movement,
    make_price_update,
    make_raw_row,
    collect_records,
    values,
)


def test_event_time_parses_only_iso_datetimes(spark):
    expected_ts = at(hours=9.5)
    cases = {
        "2026-02-02T09:30:00.123456+00:00": at(hours=9.5, microseconds=123_456),
        "2026-02-02T09:30:00.123456789Z": at(hours=9.5, microseconds=123_456),
        " 2026-02-02T09:30:00Z ": expected_ts,
        "2026-02-02T04:30:00-05:00": expected_ts,
        "2026-02-02T15:00:00+0530": expected_ts,
        "2026-02-02T10:30+01": expected_ts,
        "2026-02-02T09:30:00": expected_ts,
        "2026-02-02 09:30": expected_ts,
        "2026-02-31T09:30:00.000000+00:00": None,
        "2026-02-02T09:30:00 Europe/Paris": None,
        "2026-02-02": None,
        "09:30:00": None,
        "09:30:00.000000+00:00": None,
        "2026": None,
        "": None,
    }
    bronze_df = bronze(spark, *(make_raw_row(event_timestamp=text) for text in cases))
    assert dict(values(with_timing(bronze_df), "event_timestamp", "event_ts")) == cases


def test_lateness_is_rounded_before_threshold_check(spark):
    rows = [
        make_raw_row(at(seconds=0.9), arrives=at(seconds=delay))
        for delay in (-3, 1800, 1802.999, 1803)
    ]
    timing_df = with_timing(bronze(spark, *rows, make_raw_row(event_timestamp=None)))
    expected = [(None, None), (-0.1, False), (30.0, False), (30.0, False), (30.1, True)]
    assert values(timing_df, "late_by_minutes", "is_late") == expected


def test_quarantine_reason_is_first_failed_rule(spark):
    cases = [
        (
            make_stock_movement(
                -5, movement_type="RESTOCK", product_id=None, event_id=None
            ),
            "missing_product_id",
        ),
        (
            make_stock_movement(-5, movement_type="RESTOCK", warehouse_id=None),
            "negative_restock",
        ),
        (
            make_price_update(0.0, movement_type="RESTOCK", quantity_change=-1),
            "negative_restock",
        ),
        (make_stock_movement(5, warehouse_id=None, event_id=None), "missing_warehouse"),
        (make_price_update(None, event_id=None), "invalid_price"),
        (make_price_update(0.0), "invalid_price"),
        (make_stock_movement(5, event_id=None), "other"),
    ]
    quarantine_df = get_quarantine_rows(bronze(spark, *(row for row, _ in cases)))
    assert values(quarantine_df, "kafka_offset", "quarantine_reason") == [
        (row["kafka_offset"], reason) for row, reason in cases
    ]


def test_rules_evaluating_to_null_do_not_reject_rows(spark):
    bronze_df = bronze(
        spark,
        make_price_update(2.0),
        make_stock_movement(None),
        make_stock_movement(-5, movement_type=None),
        make_stock_movement(-5, movement_type="restock", product_id="", event_id=""),
        make_raw_row(event_timestamp="not set"),
    )
    assert values(validate(bronze_df), "is_invalid") == [(False,)] * 5
    assert clean_events(bronze_df).count() == 5


def test_deduplication_keeps_first_valid_arrival(spark):
    bronze_df = bronze(
        spark,
        make_stock_movement(1, at(hours=1), event_id="same", warehouse_id=None),
        make_stock_movement(
            2, at(hours=2), event_id="same", kafka_partition=1, kafka_offset=1
        ),
        make_stock_movement(
            3, at(hours=2), event_id="same", kafka_partition=0, kafka_offset=9
        ),
        make_stock_movement(
            4, at(hours=2), event_id="same", kafka_partition=0, kafka_offset=8
        ),
        make_stock_movement(5, at(hours=0), event_id="same", arrives=at(days=9)),
    )
    assert values(clean_events(bronze_df), "quantity_change") == [(4,)]


def test_stream_deduplicates_to_one_intact_valid_delivery_per_event(spark, tables):
    deliveries = tables.sql(VALID_DELIVERIES)
    clean_df = silver_clean_stream(spark, tables.folder)
    assert values(clean_df, "event_id") == sorted(set(values(deliveries, "event_id")))
    assert set(values(clean_df)) <= set(values(deliveries))


def test_restart_drops_exactly_the_events_behind_the_watermark(spark, tables):
    expected = tables.sql(RESTART_OUTCOMES)
    result_df = silver_clean_restart(spark, tables.folder)
    assert values(result_df, "event_id", "outcome") == values(
        expected, "event_id", "outcome"
    )
    assert ("too_late",) in values(expected, "outcome")

    duplicate_allowed = dict(values(expected, "event_id", "may_repeat"))
    for row in collect_records(result_df):
        allowed_counts = (
            {0}
            if row["outcome"] == "too_late"
            else {1, 2} if duplicate_allowed[row["event_id"]] else {1}
        )
        assert row["stored_rows"] in allowed_counts
