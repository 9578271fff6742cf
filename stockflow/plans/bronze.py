"""Queries that ingest, replay and archive the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.aggregates import total
from stockflow.functions.clock import arrived_on
from stockflow.operators.messages import reparse_bronze, to_messages
from stockflow.plans.inputs import Inputs
from stockflow.scratch import create_scratch_folder
from stockflow.sources.archive import DailyArchive
from stockflow.sources.topics import topic_from_settings
from stockflow.streaming.bronze import start_ingest
from stockflow.streaming.runner import await_all


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pending messages into the bronze table, one row per message, and return the table."""
    inputs = Inputs(spark, data_dir)
    layers = inputs.empty_layers()
    await_all(start_ingest(inputs.topic(), layers.bronze, layers.options("bronze")))
    return layers.bronze.read()


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze events to the destination topic as keyed JSON messages, and return the messages."""
    messages = to_messages(Inputs(spark, data_dir).bronze())
    published = topic_from_settings(
        spark, "destination", create_scratch_folder(spark, "topic")
    ).publish(messages)
    return published.select(
        *(F.col(name).cast(dtype) for name, dtype in messages.dtypes)
    )


def bronze_reparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse the stored raw payloads with the extended schema into a new table, and return it."""
    table_path = create_scratch_folder(spark, "reparsed")
    reparse_bronze(Inputs(spark, data_dir).bronze()).write.parquet(
        table_path, mode="append"
    )
    return spark.read.parquet(table_path)


def bronze_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive bronze events by arrival date, reload the latest day, and return statistics per archived day."""
    bronze = Inputs(spark, data_dir).bronze()
    archive = DailyArchive(spark, create_scratch_folder(spark, "archive"))
    archive.store(bronze)
    if days := archive.days():
        archive.store(bronze.where(arrived_on(days[-1])))
    return (
        archive.read()
        .groupBy("arrival_date")
        .agg(
            F.count("*").alias("row_count"),
            total(F.octet_length("raw_json")).alias("payload_bytes"),
            F.min("kafka_timestamp").alias("first_arrival"),
            F.max("kafka_timestamp").alias("last_arrival"),
        )
    )
