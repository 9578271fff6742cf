"""End-to-end tests for the pipeline layers and their data quality checks."""

import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.functions import rules
from stockflow.jobs.quality import report_exit_status, get_failed_checks
from stockflow.layers import Layers, Policy, build_and_validate
from stockflow.operators.suite import Check, build_suite_report
from stockflow.plans.end_to_end import all_layers_catalog
from stockflow.scratch import materialize
from stockflow.session import session_settings
from stockflow.sources.catalog import SCHEMA_SETTINGS
from stockflow.sources.tables import FORMAT_SETTING
from stockflow.sources.topics import FolderTopic
from stockflow.streaming.runner import await_all
from stockflow.streaming.silver import start_quarantine
from stockflow.streaming.stock import start_stock_levels
from tests.support import (
    at,
    bronze,
    events,
    create_dataframe,
    messages,
    make_stock_movement,
    make_price_update,
    values,
    make_product_version,
    versions,
)


@pytest.fixture
def topic(tmp_path):
    (tmp_path / "topic").mkdir()
    return FolderTopic(str(tmp_path / "topic"))


def read_stock_levels(layers):
    return values(layers.stock_levels.read(), "product_id", "quantity_on_hand")


def test_incremental_run_processes_only_new_messages(spark, layers, topic):
    original_event = make_stock_movement(20, event_id="again")
    topic.publish(
        messages(
            spark,
            original_event,
            make_price_update(2.0),
            make_stock_movement(1, product_id=None),
        )
    )
    report_df, exit_status = build_and_validate(
        layers, topic, versions(spark, make_product_version(1.0))
    )
    assert values(report_df, "violations", "status") == [(0, "PASS")] * 18
    assert exit_status == 0

    duplicate_event = make_stock_movement(99, at(days=30), event_id="again")
    topic.publish(
        messages(
            spark,
            duplicate_event,
            make_stock_movement(-15, at(days=-30), arrives=at(days=30)),
        )
    )
    Layers(spark, layers.root).catch_up(
        topic, versions(spark, make_product_version(1.0))
    )
    assert read_stock_levels(layers) == [("10001", 5)]
    assert values(layers.dim_product.read(), "unit_price", "is_current") == [
        (1.0, False),
        (2.0, True),
    ]
    assert values(spark.sql("SELECT quantity_on_hand FROM gold.low_stock_alerts")) == [
        (5,)
    ]
    assert values(spark.sql("SELECT event_count FROM gold.quarantine_summary")) == [
        (1,)
    ]

    files_before = set(Path(layers.root).rglob("*.parquet"))
    layers.catch_up(topic)
    assert set(Path(layers.root).rglob("*.parquet")) == files_before


def test_streaming_keeps_stock_prices_and_alerts_current(spark, layers, topic):
    with layers.follow(
        topic, versions(spark, make_product_version(1.0)), timedelta(milliseconds=100)
    ) as streams:
        topic.publish(messages(spark, make_stock_movement(4)))
        streams.settle()
        assert values(spark.table("gold.low_stock_alerts"), "quantity_on_hand") == [
            (4,)
        ]

        topic.publish(messages(spark, make_stock_movement(6), make_price_update(2.0)))
        streams.settle()
        assert spark.table("gold.low_stock_alerts").isEmpty()
        assert values(layers.dim_product.read().where("is_current"), "unit_price") == [
            (2.0,)
        ]
    assert not spark.streams.active

    topic.publish(messages(spark, make_stock_movement(1)))
    layers.catch_up(topic)
    assert read_stock_levels(layers) == [("10001", 11)]


@pytest.mark.parametrize("name", ["bronze", "clean"])
def test_streaming_does_not_read_partially_written_backlog(
    spark, layers, topic, monkeypatch, name
):
    table = layers.tables()[name]
    original_append = table.append

    def append_out_of_order(df):
        df = materialize(df)
        is_second_week = F.col("kafka_timestamp") >= at(days=7)
        original_append(df.where(is_second_week))
        time.sleep(3)
        original_append(df.where(~is_second_week))

    monkeypatch.setattr(table, "append", append_out_of_order)
    first_week_events = make_stock_movement(4, event_id="again"), make_price_update(2.0)
    second_week_events = make_stock_movement(
        99, at(days=8), event_id="again"
    ), make_price_update(3.0, at(days=8))
    topic.publish(messages(spark, *first_week_events, *second_week_events))
    with layers.follow(
        topic, versions(spark, make_product_version(1.0)), timedelta(milliseconds=100)
    ) as streams:
        streams.settle()
    assert read_stock_levels(layers) == [("10001", 4)]
    assert values(layers.dim_product.read().where("is_current"), "unit_price") == [
        (3.0,)
    ]


@pytest.mark.parametrize(
    ("settings", "kept"),
    [({}, [1, 2, 8]), ({"latenessAllowanceHours": "3"}, [1, 2, 4])],
)
def test_policy_controls_deduplication_and_late_event_handling(
    spark, layers, settings, kept
):
    first_batch = make_stock_movement(1, event_id="old"), make_stock_movement(
        2, at(days=9), event_id="recent"
    )
    second_batch = (
        make_stock_movement(2, at(days=9), event_id="recent", arrives=at(days=10)),
        make_stock_movement(4, at(days=10), event_id="old"),
        make_stock_movement(8, at(days=1), arrives=at(days=10)),
    )
    with session_settings(
        spark, {f"spark.stockflow.{name}": value for name, value in settings.items()}
    ):
        for batch in (first_batch, second_batch, ()):
            layers.bronze.append(bronze(spark, *batch))
            Layers(spark, layers.root).catch_up()
    assert values(layers.clean.read(), "quantity_change") == [
        (units,) for units in kept
    ]


@pytest.mark.parametrize(("skip", "price"), [(False, 1.0), (True, 2.0)])
def test_policy_controls_stale_price_handling(spark, layers, skip, price):
    layers.bronze.append(bronze(spark, make_price_update(1.0, arrives=at(days=2))))
    seed_df = versions(spark, make_product_version(2.0, at(days=1)))
    Layers(spark, layers.root, Policy(skip_stale_prices=skip)).catch_up(
        starting_versions=seed_df
    )
    assert values(layers.dim_product.read().where("is_current"), "unit_price") == [
        (price,)
    ]


def test_rebuild_applies_new_validation_rule_to_full_history(
    spark, layers, monkeypatch
):
    layers.bronze.append(
        bronze(
            spark,
            make_stock_movement(20),
            make_stock_movement(9000),
            make_stock_movement(9000, product_id="gone"),
        )
    )
    layers.catch_up()
    layers.bronze.append(
        bronze(spark, make_stock_movement(1), make_stock_movement(1, product_id=None))
    )

    monkeypatch.setitem(rules.VALIDATION_RULES, "implausible", "quantity_change > 1000")
    layers.rebuild()
    assert read_stock_levels(layers) == [("10001", 21)]
    reason_counts = values(
        spark.table("gold.quarantine_summary"), "quarantine_reason", "event_count"
    )
    assert reason_counts == [("implausible", 2), ("missing_product_id", 1)]


def test_rebuild_reseeds_prices_and_next_run_is_incremental(spark, layers, topic):
    topic.publish(
        messages(
            spark, make_stock_movement(20, event_id="again"), make_price_update(2.0)
        )
    )
    layers.catch_up(topic, versions(spark, make_product_version(1.0)))
    bronze_files = set(Path(layers.bronze.path).rglob("*.parquet"))

    Layers(spark, layers.root).rebuild(versions(spark, make_product_version(1.5)))
    assert set(Path(layers.bronze.path).rglob("*.parquet")) == bronze_files
    topic.publish(
        messages(
            spark, make_stock_movement(20, event_id="again"), make_stock_movement(1)
        )
    )
    Layers(spark, layers.root).catch_up(topic)
    assert values(spark.table("gold.stock_levels"), "quantity_on_hand") == [(21,)]
    assert values(spark.table("gold.dim_product"), "unit_price") == [(1.5,), (2.0,)]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_published_views_expose_new_batches_to_other_sessions(
    spark, tmp_path, file_format
):
    reader_session = spark.newSession()
    root = str(tmp_path / "with blank's")
    with session_settings(
        spark, {FORMAT_SETTING: file_format, SCHEMA_SETTINGS["gold"]: "shop"}
    ):
        layers = Layers(spark, root)
    layers.publish()
    assert reader_session.table("shop.low_stock_alerts").isEmpty()

    for week, (quantity, expected_alerts) in enumerate([(5, [(5,)]), (20, [])]):
        layers.bronze.append(
            bronze(spark, make_stock_movement(1, at(weeks=week), product_id=None))
        )
        layers.clean.append(events(spark, make_stock_movement(quantity)))
        await_all(
            start_quarantine(
                layers.bronze.stream(), layers.quarantine, layers.options("quarantine")
            )
        )
        await_all(
            start_stock_levels(
                layers.clean.stream(),
                layers.stock_levels,
                layers.options("stock_levels"),
            )
        )
        assert (
            values(
                reader_session.sql("SELECT quantity_on_hand FROM shop.low_stock_alerts")
            )
            == expected_alerts
        )
        assert values(
            reader_session.sql("SELECT event_count FROM shop.quarantine_summary")
        ) == [(week + 1,)]
    assert values(
        reader_session.read.load(layers.stock_levels.path, file_format),
        "quantity_on_hand",
    ) == [(25,)]


def test_publish_does_not_overwrite_unrelated_table(spark, layers):
    spark.range(3).write.saveAsTable("default.stock_levels")
    with session_settings(spark, {SCHEMA_SETTINGS["gold"]: "default"}), pytest.raises(
        ValueError, match="taken"
    ):
        Layers(spark, layers.root).publish()
    assert spark.table("default.stock_levels").count() == 3


def test_trial_run_does_not_replace_views_of_existing_deployment(spark, layers, sample):
    layers.bronze.append(bronze(spark, make_stock_movement(1)))
    layers.publish()
    with pytest.raises(ValueError, match="other schemas"):
        all_layers_catalog(spark, sample.folder)


def test_repaired_event_updates_stock_exactly_once(spark, layers):
    warehouses_df = create_dataframe(
        spark, schemas.WAREHOUSES, [{"warehouse_id": "WH-01", "country": "Northland"}]
    )
    layers.bronze.append(
        bronze(
            spark,
            make_stock_movement(20),
            make_stock_movement(5, event_id="lost", product_id=None, warehouse_id=None),
        )
    )
    layers.catch_up(starting_versions=versions(spark, make_product_version(1.0)))

    assert values(layers.repair(warehouses_df), "outcome") == [("recovered",)]
    assert values(layers.repair(warehouses_df), "outcome") == [("duplicate",)]
    layers.bronze.append(bronze(spark, make_stock_movement(5, event_id="lost")))
    layers.catch_up()
    assert read_stock_levels(layers) == [("10001", 25)]


def test_every_check_fails_on_invalid_data(spark):
    def make_null_df(*columns):
        return spark.range(1).select(
            *(F.lit(None).cast("string").alias(name) for name in columns)
        )

    invalid_events = [
        make_stock_movement(
            -1, event_id=None, product_id=None, movement_type="RESTOCK"
        ),
        *(
            make_stock_movement(1, event_id="twice", movement_type="sale")
            for _ in range(2)
        ),
        *(make_stock_movement(1, event_type="stock_count") for _ in range(3)),
    ]
    reasons_df = spark.createDataFrame(
        [(None,), ("other",), ("other",)], "quarantine_reason string"
    )
    report_df = build_suite_report(
        {
            "bronze": events(spark),
            "clean": bronze(spark, *invalid_events),
            "quarantine": reasons_df,
            "stock_levels": make_null_df("product_id", "warehouse_id"),
            "dim_product": versions(
                spark,
                make_product_version(1.0),
                make_product_version(2.0, at(days=1)),
                {},
            ),
            "low_stock_alerts": make_null_df("product_id"),
            "quarantine_summary": reasons_df,
        }
    )
    results = values(report_df, "check_name", "violations", "status")
    assert [status for *_, status in results] == ["FAIL"] * 18
    multi_violation_checks = {
        check: violations for check, violations, _ in results if violations != 1
    }
    assert multi_violation_checks == {
        "movement_types_known": 2,
        "versions_no_overlap": 2,
        "one_current_version": 2,
    }
    assert "clean.unique_event_id (1)" in get_failed_checks(report_df)
    assert report_exit_status(report_df) == 1


def test_suite_supports_custom_checks(spark):
    numbers_df = spark.range(10)
    checks = [
        Check("numbers", "small", F.col("id") > 6),
        Check("numbers", "not_negative", F.col("id") < 0),
        Check("numbers", "complete", numbers_df.agg(12 - F.count("*"))),
    ]
    report_df = build_suite_report({"numbers": numbers_df}, checks).drop("table_name")
    assert values(report_df) == [
        ("complete", 2, "FAIL"),
        ("not_negative", 0, "PASS"),
        ("small", 3, "FAIL"),
    ]
