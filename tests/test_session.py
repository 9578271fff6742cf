"""Tests for Spark session configuration."""

import pytest

from stockflow.session import build_session, session_settings
from stockflow.streaming.state import small_state_scope

TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_defaults_do_not_override_explicit_settings(spark):
    assert spark.conf.get(TIMESTAMP_TYPE_KEY) == "TIMESTAMP_MICROS"
    with session_settings(spark, {TIMESTAMP_TYPE_KEY: "INT96"}):
        assert build_session().conf.get(TIMESTAMP_TYPE_KEY) == "INT96"


def test_settings_are_restored_after_exception(spark):
    with pytest.raises(KeyError), session_settings(
        spark, {SHUFFLE_PARTITIONS_KEY: "3", "spark.stockflow.workbook": "/sheets"}
    ):
        raise KeyError
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_KEY),
        spark.conf.get("spark.stockflow.workbook", None),
    ) == ("8", None)


@pytest.mark.parametrize("on_cluster", [False, True])
def test_state_partitions_are_capped_only_in_local_mode(spark, monkeypatch, on_cluster):
    if on_cluster:
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: "4000"}), small_state_scope(
        spark
    ):
        assert int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)) == (
            4000 if on_cluster else spark.sparkContext.defaultParallelism
        )
