"""Test every streaming query across multiple micro-batches, a failure and a restart."""

import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stockflow.domain import STOCK_KEY, STOCK_POSITION_KEY
from stockflow.operators.pricing import (
    build_price_and_sale_timeline,
    filter_affected_timeline,
)
from stockflow.plans import monitors_sql, silver_sql, stock_sql
from stockflow.plans.drills import run_until_failure, split_by_arrival_time
from stockflow.plans.inputs import Inputs
from stockflow.session import session_settings
from stockflow.sources.tables import KeyedTable, Table
from stockflow.streaming import feed, prices, silver, stock
from stockflow.streaming.progress import progress_log
from stockflow.streaming.runner import await_all, start_appending
from tests.support import (
    assert_dataframes_equal,
    at,
    bronze,
    events,
    make_stock_movement,
    make_price_update,
    values,
    make_product_version,
    versions,
)


@pytest.fixture
def inputs(spark, awkward):
    return Inputs(spark, awkward.folder)


def make_event_keyed_table(layers, name):
    return Table(layers.spark, layers.path(name), keys=["event_id"])


def in_arrival_order(df):
    first_df, remaining_df = split_by_arrival_time(df, at(days=21, hours=12))
    return [first_df, *split_by_arrival_time(remaining_df, at(days=34))]


def split_by_offset_hash(df):
    return [
        df.where(F.pmod(F.hash("kafka_offset"), F.lit(3)) == bucket)
        for bucket in range(3)
    ]


def run_with_failure_and_retry(layers, batches, start_query):
    """Run the query once per batch, failing and retrying the second run, then run it again with no new data."""
    source = Table(layers.spark, layers.path("source"))
    options = layers.options("tested")
    for batch_index, batch_df in enumerate(batches):
        source.append(batch_df)
        if batch_index == 1:
            run_until_failure(
                lambda failing_options: start_query(
                    source.stream(), options=failing_options
                ),
                options,
            )
        await_all(start_query(source.stream(), options=options))
    await_all(start_query(source.stream(), options=options))


def test_quarantine(layers, inputs, awkward):
    start_query = partial(silver.start_quarantine, quarantine=layers.quarantine)
    run_with_failure_and_retry(
        layers, split_by_offset_hash(inputs.bronze()), start_query
    )
    assert_dataframes_equal(
        layers.quarantine.read(), awkward.sql(silver_sql.QUARANTINED_ROWS)
    )


def test_exact_cleaning(layers, inputs, awkward):
    run_with_failure_and_retry(
        layers,
        in_arrival_order(inputs.bronze()),
        partial(silver.start_exact_clean, clean=layers.clean),
    )
    assert_dataframes_equal(layers.clean.read(), awkward.sql(silver_sql.CLEAN_EVENTS))


def test_bounded_cleaning_deduplicates_and_drops_late_events(spark, layers):
    epoch_timestamp = "1970-01-01T00:00:00Z"
    batches = [
        [make_stock_movement(1, at(hours=12), event_id="flood") for _ in range(40)]
        + [make_stock_movement(2, event_timestamp=epoch_timestamp)],
        [
            make_stock_movement(1, at(hours=12), event_id="flood"),
            make_stock_movement(-1, at(hours=9)),
            make_stock_movement(3, at(hours=9, microseconds=1)),
            make_stock_movement(4, event_timestamp=None),
            make_stock_movement(5, at(hours=11), event_id="during the failure"),
        ],
        [make_stock_movement(5, at(hours=11), event_id="during the failure")],
    ]
    start_query = partial(silver.start_bounded_clean, clean=layers.clean)
    run_with_failure_and_retry(
        layers, [bronze(spark, *rows) for rows in batches], start_query
    )
    assert values(layers.clean.read(), "quantity_change") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


@pytest.mark.parametrize(
    "start", [silver.start_exact_clean, silver.start_bounded_clean]
)
def test_cleaning_resumes_on_skewed_batch_after_single_row_batch(spark, layers, start):
    offsets = F.expr("explode(sequence(0L, 9999))")
    duplicates_df = bronze(spark, make_stock_movement(2, event_id="flood")).withColumn(
        "kafka_offset", offsets
    )
    run_with_failure_and_retry(
        layers,
        [bronze(spark, make_stock_movement(1, kafka_partition=1)), duplicates_df],
        partial(start, clean=layers.clean),
    )
    assert values(layers.clean.read(), "quantity_change") == [(1,), (2,)]


def test_exact_cleaning_deduplicates_across_batches_without_reading_clean_table(
    spark, layers, monkeypatch
):
    monkeypatch.setattr(layers.clean, "read", None)
    for batch in (
        [make_stock_movement(1, event_id="old")],
        [make_stock_movement(2, at(days=-99), event_id="old"), make_stock_movement(3)],
    ):
        layers.bronze.append(bronze(spark, *batch))
        await_all(
            silver.start_exact_clean(
                layers.bronze.stream(), layers.clean, layers.options("clean")
            )
        )
    assert values(spark.read.parquet(layers.clean.path), "quantity_change") == [
        (1,),
        (3,),
    ]


def test_exact_cleaning_scans_once_and_partially_deduplicates_before_single_shuffle(
    spark, layers, capsys
):
    layers.bronze.append(
        bronze(
            spark,
            make_stock_movement(2, at(hours=1), event_id="twice"),
            make_stock_movement(1, event_id="twice"),
        )
    )
    query = silver.start_exact_clean(
        layers.bronze.stream(), layers.clean, layers.options("clean")
    )
    await_all(query)
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]
    assert values(layers.clean.read(), "quantity_change") == [(1,)]


def test_recovered_events_suppress_duplicates_in_same_and_later_batches(spark, layers):
    layers.recovered.append(
        events(
            spark,
            *(
                make_stock_movement(9, at(days=1), event_id=event_id)
                for event_id in ("now", "later")
            ),
        )
    )
    for batch in (
        [make_stock_movement(1, event_id="now"), make_stock_movement(2)],
        [make_stock_movement(3, event_id="later"), make_stock_movement(4)],
    ):
        layers.bronze.append(bronze(spark, *batch))
        options = layers.options("clean")
        await_all(
            silver.start_exact_clean(
                layers.bronze.stream(), layers.clean, options, layers.recovered.stream()
            )
        )
    assert values(layers.clean.read(), "quantity_change") == [(2,), (4,)]


def test_events_dropped_by_watermark_are_logged(spark, layers, caplog):
    with progress_log(spark):
        for batch in (
            [make_stock_movement(1, at(days=1))],
            [make_stock_movement(2), make_stock_movement(3)],
        ):
            layers.bronze.append(bronze(spark, *batch))
            await_all(
                silver.start_bounded_clean(
                    layers.bronze.stream(), layers.clean, layers.options("clean")
                )
            )
        deadline = time.monotonic() + 30
        while "too late" not in caplog.text and time.monotonic() < deadline:
            time.sleep(0.1)
    assert "2 rows dropped as too late" in caplog.text


@pytest.mark.parametrize(
    ("provider", "saved_as"), [(None, "*.changelog"), ("HDFSBacked", "*.delta")]
)
def test_large_state_uses_rocksdb_unless_provider_is_configured(
    spark, layers, provider, saved_as
):
    provider_class = (
        f"org.apache.spark.sql.execution.streaming.state.{provider}StateStoreProvider"
    )
    layers.clean.append(events(spark, make_stock_movement(1)))
    with session_settings(
        spark,
        (
            {"spark.sql.streaming.stateStore.providerClass": provider_class}
            if provider
            else {}
        ),
    ):
        await_all(
            stock.start_stock_levels(
                layers.clean.stream(), layers.stock_levels, layers.options("stock")
            )
        )
    assert any(Path(layers.options("stock").checkpoint).rglob(saved_as))


def test_stock_levels(spark, layers, inputs, awkward):
    stock_levels = KeyedTable(spark, layers.path("levels"), STOCK_KEY)
    run_with_failure_and_retry(
        layers,
        split_by_offset_hash(inputs.events()),
        partial(stock.start_stock_levels, stock=stock_levels),
    )
    assert_dataframes_equal(stock_levels.read(), awkward.sql(stock_sql.STOCK_LEVELS))


def test_hourly_flows(spark, layers, inputs, awkward):
    hourly_flows = KeyedTable(spark, layers.path("hours"), stock.HOURLY_KEY)
    run_with_failure_and_retry(
        layers,
        split_by_offset_hash(inputs.events()),
        partial(stock.start_hourly_flows, hours=hourly_flows),
    )
    assert_dataframes_equal(hourly_flows.read(), awkward.sql(monitors_sql.HOURLY_FLOWS))


def test_low_stock_alerts(spark, layers, inputs, awkward):
    alerts = make_event_keyed_table(layers, "alerts")
    balances = KeyedTable(spark, layers.path("balances"), STOCK_POSITION_KEY)
    start_query = partial(
        stock.start_low_stock_alerts, alerts=alerts, balances=balances
    )
    run_with_failure_and_retry(layers, in_arrival_order(inputs.events()), start_query)
    assert_dataframes_equal(
        alerts.read(), awkward.sql(monitors_sql.THRESHOLD_CROSSINGS)
    )


def test_alerts_recover_from_failure_between_alert_and_balance_writes(
    spark, layers, monkeypatch
):
    alerts = make_event_keyed_table(layers, "alerts")
    balances = KeyedTable(spark, layers.path("balances"), STOCK_POSITION_KEY)
    start_query = partial(
        stock.start_low_stock_alerts,
        layers.clean.stream(),
        alerts,
        balances,
        layers.options("alerts"),
    )
    layers.clean.append(events(spark, make_stock_movement(9)))
    await_all(start_query())

    def raise_disk_full(*_):
        raise OSError("the disk is full")

    layers.clean.append(
        events(
            spark,
            make_stock_movement(0, at(hours=1)),
            make_stock_movement(1, at(hours=2)),
        )
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the disk is full"
    ):
        patch.setattr(balances, "upsert", raise_disk_full)
        await_all(start_query())
    await_all(start_query())
    assert values(alerts.read(), "balance", "alert") == [(9, "raised"), (10, "cleared")]
    assert values(balances.read(), "balance") == [(10,)]


def test_price_responses(spark, layers, inputs, awkward):
    timeline = make_event_keyed_table(layers, "timeline")
    responses = KeyedTable(spark, layers.path("result"), ["event_id"])
    start_query = partial(
        prices.start_price_responses, seen=timeline, responses=responses
    )
    run_with_failure_and_retry(
        layers, split_by_offset_hash(inputs.events()), start_query
    )
    assert_dataframes_equal(
        responses.read(), awkward.sql(monitors_sql.SALES_AFTER_CHANGES)
    )


def test_late_sale_recomputes_full_totals_for_affected_price_updates(spark, layers):
    timeline = make_event_keyed_table(layers, "timeline")
    responses = KeyedTable(spark, layers.path("result"), ["event_id"])
    batches = [
        [
            make_stock_movement(-1, at(minutes=0)),
            make_stock_movement(-2, at(minutes=100)),
            make_stock_movement(-4, at(minutes=110)),
        ],
        [
            make_price_update(1.0, at(minutes=-30)),
            make_price_update(2.0, at(minutes=0)),
            make_price_update(3.0, at(minutes=50)),
        ],
        [make_stock_movement(-8, at(minutes=59))],
        [],
    ]
    start_query = partial(
        prices.start_price_responses, seen=timeline, responses=responses
    )
    run_with_failure_and_retry(
        layers, [events(spark, *rows) for rows in batches], start_query
    )
    assert values(responses.read(), "new_price", "units_sold") == [
        (1.0, 1),
        (2.0, 9),
        (3.0, 10),
    ]


def test_affected_timeline_excludes_days_between_late_and_new_events(spark):
    timeline_df = build_price_and_sale_timeline(
        events(spark, *(make_price_update(day + 1.0, at(days=day)) for day in range(9)))
    )
    batch_df = build_price_and_sale_timeline(
        events(
            spark,
            make_stock_movement(-1, at(minutes=30)),
            make_stock_movement(-1, at(days=8, minutes=30)),
        )
    )
    assert values(filter_affected_timeline(timeline_df, batch_df), "new_price") == [
        (1.0,),
        (9.0,),
    ]


def test_rejection_rates(spark, layers, inputs, awkward):
    rates = KeyedTable(spark, layers.path("rates"), feed.RATE_KEY)
    run_with_failure_and_retry(
        layers,
        split_by_offset_hash(inputs.bronze()),
        partial(feed.start_rejection_rates, rates=rates),
    )
    assert_dataframes_equal(rates.read(), awkward.sql(monitors_sql.REJECTION_RATES))


def test_sessions(spark, layers, inputs, awkward):
    sessions = KeyedTable(spark, layers.path("sessions"), ["warehouse_id"])
    run_with_failure_and_retry(
        layers,
        split_by_offset_hash(inputs.bronze()),
        partial(feed.start_sessions, sessions=sessions),
    )
    assert_dataframes_equal(sessions.read(), awkward.sql(monitors_sql.SENDING_SESSIONS))


def test_enrichment_uses_dimension_as_of_processing_time(spark, layers, inputs):
    enriched = Table(spark, layers.path("enriched"))
    for price in (1, 2):
        layers.dim_product.replace(versions(spark, make_product_version(float(price))))
        layers.clean.append(events(spark, make_stock_movement(price)))
        stream_df = layers.clean.stream()
        options = layers.options("enrichment")
        await_all(
            silver.start_enrichment(
                stream_df,
                layers.dim_product.read,
                inputs.warehouses(),
                enriched,
                options,
            )
        )
    assert values(enriched.read(), "quantity_change", "current_price") == [
        (1, 1.0),
        (2, 2.0),
    ]


def test_batch_ids_do_not_collide_across_streams(spark, layers):
    target = Table(spark, layers.path("target"))
    layers.bronze.append(bronze(spark, make_stock_movement(1)))
    for job_name in ("one", "other"):
        await_all(
            start_appending(layers.bronze.stream(), target, layers.options(job_name))
        )
    assert target.read().count() == 2


def test_failure_injection_propagates_unexpected_errors(spark, layers):
    layers.bronze.append(bronze(spark, make_stock_movement(1)))
    with pytest.raises(StreamingQueryException, match="SchemaMismatchError"):
        run_until_failure(
            partial(start_appending, layers.bronze.stream(), layers.clean),
            layers.options("wrong"),
        )
