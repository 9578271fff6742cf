"""Health checks and metrics for the event feed."""

from pyspark.sql import DataFrame, SparkSession

from stockflow import schemas
from stockflow.operators import feed, sketches
from stockflow.plans.inputs import Inputs


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows per event type, highest count first, to verify a load."""
    return feed.count_by(Inputs(spark, data_dir).bronze(), "event_type")


def bronze_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bronze row count with the exact number of distinct event IDs."""
    return feed.summarize_duplicates(Inputs(spark, data_dir).bronze())


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered events, including payload changes and deliveries further apart than the watermark delay."""
    return feed.find_redeliveries(Inputs(spark, data_dir).bronze())


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Kafka offset ranges missing from the bronze table, which indicate message loss."""
    return feed.find_offset_gaps(Inputs(spark, data_dir).bronze())


def bronze_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest ingested offset and ingestion latency per Kafka partition to detect stalled partitions."""
    return feed.compute_freshness(Inputs(spark, data_dir).bronze())


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message skew across the topic's partitions and the most frequent key in each."""
    return feed.compute_partition_skew(Inputs(spark, data_dir).messages())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types that producers send to detect drift from the declared schema."""
    return feed.detect_schema_drift(Inputs(spark, data_dir).messages())


def watermark_delay_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid rows that each candidate watermark delay would have dropped."""
    return feed.simulate_watermark_drops(Inputs(spark, data_dir).bronze())


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings and distinct values in each payload column per event type."""
    columns = [name for name in schemas.PAYLOAD.names if name != "event_type"]
    return feed.profile_columns(Inputs(spark, data_dir).bronze(), "event_type", columns)


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct event and product counts per day and overall, as a cheap routine duplicate check."""
    return sketches.estimate_daily_distinct_counts(Inputs(spark, data_dir).bronze())


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of arrival delay per warehouse."""
    return sketches.estimate_lateness_quantiles(Inputs(spark, data_dir).events())


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products (heavy hitters) in the event log, with approximate counts."""
    return sketches.find_frequent_values(Inputs(spark, data_dir).bronze(), "product_id")
