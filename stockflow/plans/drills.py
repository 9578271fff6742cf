"""Recovery drills: deliver real input in two parts, stop or fail a stream, and measure what it stored.

They show on a given cluster and file system that a restart neither loses nor doubles anything.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.events import is_movement
from stockflow.functions.rules import is_valid
from stockflow.jobs.dimension import seed_if_missing
from stockflow.operators.keys import union_by_name
from stockflow.plans.inputs import Inputs
from stockflow.scratch import materialize
from stockflow.sources.tables import Table
from stockflow.sources.topics import FolderTopic
from stockflow.streaming.bronze import start_ingest
from stockflow.streaming.prices import HISTORY_COLUMNS, start_price_history
from stockflow.streaming.runner import StreamOptions, await_all
from stockflow.streaming.silver import start_bounded_clean
from stockflow.streaming.stock import LEVEL_COLUMNS, start_stock_levels

# What arrived before these instants is delivered first, the rest after the stop.
HISTORY_CUTOFF = datetime(2026, 2, 23, 12, tzinfo=timezone.utc)
TOPIC_CUTOFF = datetime(2026, 3, 23, 12, tzinfo=timezone.utc)


class PlannedFailure(RuntimeError):
    """The failure that a drill causes on purpose."""


def run_until_failure(
    start: Callable[[StreamOptions], StreamingQuery], options: StreamOptions
) -> None:
    """Fail a stream at the worst moment: its next batch is stored, but its progress is not recorded."""

    def fail(batch_number: int) -> None:
        raise PlannedFailure(f"batch {batch_number} fails as part of a recovery drill")

    try:
        await_all(start(replace(options, after_batch=fail)))
    except StreamingQueryException as error:
        if PlannedFailure.__name__ not in str(error):
            raise


def split_by_arrival_time(
    rows: DataFrame, pause: datetime
) -> tuple[DataFrame, DataFrame]:
    """The rows that arrived before an instant, and the rest."""
    early = F.col("kafka_timestamp") < F.lit(pause)
    return rows.where(early), rows.where(~early)


def bronze_ingest_restart(
    spark: SparkSession, data_dir: str, pause: datetime = TOPIC_CUTOFF
) -> DataFrame:
    """Ingest across a stop, a failed run and a restart, and return what each log partition has stored."""
    inputs = Inputs(spark, data_dir)
    layers = inputs.empty_layers()
    topic = FolderTopic(layers.path("topic"))
    start = partial(start_ingest, topic, layers.bronze)
    options = layers.options("bronze")
    early, late = split_by_arrival_time(inputs.messages(), pause)

    topic.publish(early)
    await_all(start(options))
    topic.publish(late)
    run_until_failure(start, options)
    await_all(start(options))

    return (
        layers.bronze.read()
        .groupBy("kafka_partition")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("kafka_offset").alias("distinct_offsets"),
            F.min("kafka_offset").alias("first_offset"),
            F.max("kafka_offset").alias("last_offset"),
            F.count_distinct("event_id").alias("distinct_event_ids"),
        )
    )


def silver_clean_restart(
    spark: SparkSession, data_dir: str, pause: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Clean in two runs with a bounded memory of ids, and return which run stored each event, if any."""
    inputs = Inputs(spark, data_dir)
    layers = inputs.empty_layers()
    sightings = [inputs.bronze().where(is_valid()).select("event_id")]
    bronze = Table(spark, layers.path("parsed_rows"))
    for run_no, delivery in enumerate(
        split_by_arrival_time(inputs.bronze().drop("raw_json"), pause), start=1
    ):
        bronze.append(delivery)
        await_all(
            start_bounded_clean(bronze.stream(), layers.clean, layers.options("clean"))
        )
        sightings.append(
            materialize(
                layers.clean.read().select("event_id", F.lit(run_no).alias("after_run"))
            )
        )

    after_first, after_second = (
        F.count_if(F.col("after_run") == run_no) for run_no in (1, 2)
    )
    outcome = (
        F.when(after_first > 0, "first_run")
        .when(after_second > 0, "second_run")
        .otherwise("too_late")
    )
    return (
        union_by_name(sightings)
        .groupBy("event_id")
        .agg(outcome.alias("outcome"), after_second.alias("stored_rows"))
    )


def stock_levels_refresh(
    spark: SparkSession, data_dir: str, pause: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """The stock table after each of three runs: on the early movements, on the rest, and on nothing new."""
    inputs = Inputs(spark, data_dir)
    layers = inputs.empty_layers()
    movements = materialize(
        inputs.events().where(is_movement()).select(*LEVEL_COLUMNS, "kafka_timestamp")
    )
    early, late = split_by_arrival_time(movements, pause)
    clean = Table(spark, layers.path("clean_movements"))

    def refresh(run_no: int) -> DataFrame:
        await_all(
            start_stock_levels(
                clean.stream(), layers.stock_levels, layers.options("stock_levels")
            )
        )
        return materialize(
            layers.stock_levels.read().select(F.lit(run_no).alias("run_no"), "*")
        )

    clean.append(early)
    first = refresh(1)
    clean.append(late)
    return union_by_name([first, refresh(2), refresh(3)])


def dim_product_crash_recovery(
    spark: SparkSession, data_dir: str, pause: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Merge two batches of price updates, of which the second fails once, and return the dimension."""
    inputs = Inputs(spark, data_dir)
    layers = inputs.empty_layers()
    seed_if_missing(layers.dim_product, inputs.versions())
    updates = materialize(
        inputs.price_updates().select(*HISTORY_COLUMNS, "kafka_timestamp")
    )
    early, late = split_by_arrival_time(updates, pause)
    clean = Table(spark, layers.path("clean_updates"), updates.schema)
    start = partial(start_price_history, clean.stream(), layers.dim_product)
    options = layers.options("dim_product")

    clean.append(early)
    await_all(start(options))
    clean.append(late)
    run_until_failure(start, options)
    await_all(start(options))
    return layers.dim_product.read()
