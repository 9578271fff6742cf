"""Tests for the physical plan properties needed to handle large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from stockflow.operators.dimension import (
    get_latest_prices,
    merge_scd2_versions,
    seed_versions,
)
from stockflow.operators.history_checks import overlapping_versions
from stockflow.operators.keys import join_lookup
from stockflow.operators.messages import parse_messages
from stockflow.plans import dimension, quality, retail, stock
from stockflow.plans.inputs import Inputs
from stockflow.scratch import materialize
from stockflow.session import session_settings
from stockflow.sources.tables import KeyedTable
from tests.support import at, events, make_price_update, make_product_version, versions

# Disable automatic broadcast joins and lower the AQE thresholds so a few kilobytes for one key count as skew.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def capture_final_plan(df, capsys):
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


def make_skewed_dataframe(spark):
    return spark.range(0, 50_000, numPartitions=8).withColumn(
        "key", F.greatest("id", F.lit(49_000))
    )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, capsys):
    facts_df = make_skewed_dataframe(spark)
    assert "BroadcastHashJoin" in capture_final_plan(
        join_lookup(facts_df, facts_df.groupBy("key").count(), ["key"]), capsys
    )
    with session_settings(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" in capture_final_plan(
            join_lookup(facts_df, facts_df.groupBy("key").count(), ["key"]), capsys
        )


def test_lookup_of_few_keys_does_not_shuffle_table(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_skewed_dataframe(spark))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "hashpartitioning" not in capture_final_plan(
            table.lookup(spark.range(49_001, 49_004).toDF("key")), capsys
        )


def test_scd2_merge_uses_single_skew_join_for_hot_product(spark, capsys):
    prices_df = make_skewed_dataframe(spark).selectExpr(
        "string(key) AS product_id",
        "'RAKE' AS product_description",
        "double(id) AS unit_price",
    )
    latest_prices_df = materialize(
        get_latest_prices(events(spark, make_price_update(2.0, product_id="49000")))
    )
    with session_settings(spark, SKEW_JOIN_SETTINGS):
        plan = capture_final_plan(
            merge_scd2_versions(seed_versions(prices_df), latest_prices_df), capsys
        ).partition("Initial Plan")[0]
    assert plan.count("SortMergeJoin") == plan.count("SortMergeJoin(skew=true)") == 1


def test_events_are_partially_deduplicated_before_shuffle(spark, sample, capsys):
    plan = capture_final_plan(
        Inputs(spark, sample.folder).events().select("event_id"), capsys
    )
    assert re.search(r"row_number\(\), 1, Partial", plan)


def test_reports_prune_raw_json_and_description_columns(spark, sample, capsys):
    scans = re.findall(
        r"ReadSchema: .*",
        capture_final_plan(stock.days_of_cover(spark, sample.folder), capsys),
    )
    assert scans and not any(
        "raw_json" in scan or "product_description" in scan for scan in scans
    )


def test_filters_are_pushed_down_to_scans(spark, sample, capsys):
    assert "GreaterThan(price,0.0)" in capture_final_plan(
        retail.retail_clean_rows(spark, sample.folder), capsys
    )
    assert "LessThanOrEqual(effective_start_ts" in capture_final_plan(
        dimension.dim_product_as_of(spark, sample.folder), capsys
    )


def test_messages_are_parsed_once_without_shuffle(spark, sample, capsys):
    plan = capture_final_plan(
        parse_messages(Inputs(spark, sample.folder).messages()), capsys
    )
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("query", "writer", "scans"),
    [
        (quality.quality_suite_report, "stockflow.jobs.quality.materialize", 1),
        (
            quality.check_layer_reconciliation,
            "stockflow.operators.checks.materialize",
            2,
        ),
    ],
)
def test_quality_checks_avoid_recomputing_layers(
    spark, sample, capsys, monkeypatch, query, writer, scans
):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(writer, explain_and_materialize)
    query(spark, sample.folder).explain("formatted")
    assert capsys.readouterr().out.count("bronze_events.parquet") == scans


def test_duplicate_overlapping_pairs_span_multiple_partitions(spark, distributed):
    overlaps_df = overlapping_versions(
        versions(
            spark,
            *[make_product_version(1.0), make_product_version(2.0, at(days=1))] * 30,
        )
    )
    assert overlaps_df.select(F.spark_partition_id()).distinct().count() > 1
