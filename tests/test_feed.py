"""Tests for the event feed's offset gap and freshness audits."""

import pytest

from stockflow.operators.feed import compute_freshness, find_offset_gaps
from stockflow.plans.feed_sql import OFFSET_GAPS
from stockflow.plans.inputs import Inputs
from tests.support import assert_dataframes_equal, at, bronze, make_raw_row, values


@pytest.mark.parametrize("block_bits", [0, 1, 3])
def test_offset_gaps_are_independent_of_block_size(spark, awkward, block_bits):
    assert_dataframes_equal(
        find_offset_gaps(Inputs(spark, awkward.folder).bronze(), block_bits),
        awkward.sql(OFFSET_GAPS),
    )


def test_freshness_reports_ingestion_lag_and_idle_time_per_partition(spark):
    bronze_df = bronze(
        spark,
        make_raw_row(
            at(hours=1), kafka_partition=0, ingestion_timestamp=at(hours=1, seconds=10)
        ),
        make_raw_row(
            at(hours=3), kafka_partition=0, ingestion_timestamp=at(hours=3, seconds=30)
        ),
        make_raw_row(at(hours=2), kafka_partition=1),
    )
    actual = values(
        compute_freshness(bronze_df),
        "kafka_partition",
        "mean_wait_seconds",
        "max_wait_seconds",
        "quiet_seconds",
    )
    assert actual == [(0, 20.0, 30, 0), (1, 0.0, 0, 3600)]
