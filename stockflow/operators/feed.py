"""Event feed audits: volume, duplicates, lateness and schema drift."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stockflow import schemas
from stockflow.domain import ARRIVAL_ORDER, ALLOWED_LATENESS
from stockflow.functions.aggregates import first_and_last_seen, total, sum_if
from stockflow.functions.clock import arrival_date, format_interval, to_microseconds
from stockflow.functions.events import has_event_time
from stockflow.functions.payload import field_types
from stockflow.functions.rules import is_valid
from stockflow.operators.cleaning import get_valid_deliveries, with_timing
from stockflow.operators.keys import join_lookup
from stockflow.operators.ordered import OrderedGroups, max_before, lag
from stockflow.scratch import materialize

CANDIDATE_DELAY_MINUTES = (30, 60, 120, 180, 360, 1440)
SESSION_GAP = timedelta(minutes=30)


def arrival_days(bronze: DataFrame) -> Column:
    """Return the array of distinct UTC arrival dates as a scalar subquery."""
    return (
        bronze.select(arrival_date())
        .distinct()
        .agg(F.collect_list("arrival_date"))
        .scalar()
    )


def last_arrival_day(bronze: DataFrame) -> Column:
    """Return the latest UTC arrival date as a scalar subquery."""
    return bronze.agg(F.max(arrival_date())).scalar()


def count_by(df: DataFrame, column: str) -> DataFrame:
    """Return the row count `n` for each value of `column`, sorted by descending count."""
    return df.groupBy(column).agg(F.count("*").alias("n")).orderBy(F.desc("n"), column)


def summarize_duplicates(bronze: DataFrame) -> DataFrame:
    """Return one row comparing total rows with distinct event IDs. Rows with a null ID count as duplicates."""
    row_count = F.count("*")
    distinct_id_count = F.count_distinct("event_id")
    return bronze.agg(
        row_count.alias("total_rows"),
        distinct_id_count.alias("distinct_event_ids"),
        (row_count - distinct_id_count).alias("duplicate_count"),
        F.count_if(F.isnull("event_id")).alias("null_id_rows"),
    )


def find_redeliveries(
    bronze: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return redelivered events with payload variant counts, flagging those that span more than `allowed_lateness`."""
    variants = (
        bronze.dropna(subset=["event_id"])
        .groupBy(*schemas.PAYLOAD.names)
        .agg(F.count("*").alias("deliveries"), *first_and_last_seen())
    )
    events = variants.groupBy("event_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("payload_variants"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    span_micros = F.unix_micros("last_seen") - F.unix_micros("first_seen")
    return events.where(F.col("deliveries") > 1).withColumn(
        "beyond_allowance", span_micros > to_microseconds(allowed_lateness)
    )


def find_offset_gaps(bronze: DataFrame, block_bits: int = 10) -> DataFrame:
    """Return the missing offset ranges between the stored rows of each Kafka partition.

    Blocks of 2^`block_bits` offsets are first reduced to the boundaries of their contiguous runs, so
    only those boundaries need to be sorted across the whole partition.
    """
    offset = F.col("kafka_offset")
    block_window = Window.partitionBy(
        "kafka_partition", F.shiftright(offset, block_bits)
    ).orderBy(offset)
    runs = bronze.select(
        *ARRIVAL_ORDER,
        (~F.lag(offset).over(block_window).eqNullSafe(offset - 1)).alias("starts_run"),
        (~F.lead(offset).over(block_window).eqNullSafe(offset + 1)).alias("ends_run"),
    )
    run_boundaries = OrderedGroups.of(
        runs.where("starts_run OR ends_run"), ["kafka_partition"], ["kafka_offset"]
    )
    run_starts = run_boundaries.scan(before=lag(offset)).rows.where("starts_run")
    gaps = run_starts.select(
        "kafka_partition",
        (F.col("before") + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - F.col("before") - 1).alias("missing_count"),
        F.col("kafka_timestamp").alias("resumed_at"),
    )
    return gaps.where(F.col("missing_count") > 0)


def compute_freshness(bronze: DataFrame) -> DataFrame:
    """Compute the latest ingested offset, ingestion lag and idle time for each Kafka partition.

    `quiet_seconds` is the time between the partition's last arrival and the last arrival in any partition.
    """
    ingestion_lag = F.unix_seconds("ingestion_timestamp") - F.unix_seconds(
        "kafka_timestamp"
    )
    partition_stats = bronze.groupBy("kafka_partition").agg(
        F.max("kafka_offset").alias("last_offset"),
        F.max("kafka_timestamp").alias("last_arrival"),
        F.max("ingestion_timestamp").alias("last_load"),
        F.avg(ingestion_lag).alias("mean_wait_seconds"),
        F.max(ingestion_lag).alias("max_wait_seconds"),
    )
    latest_arrival = bronze.agg(F.max(F.unix_seconds("kafka_timestamp"))).scalar()
    return partition_stats.withColumn(
        "quiet_seconds", latest_arrival - F.unix_seconds("last_arrival")
    )


def compute_partition_skew(messages: DataFrame) -> DataFrame:
    """Compute the message count, message share, size in bytes and most frequent key for each Kafka partition."""
    key_stats = messages.groupBy("kafka_partition", "message_key").agg(
        F.count("*").alias("messages"),
        total(F.octet_length("message_value")).alias("bytes"),
    )
    keyed_message_count = F.when(F.isnotnull("message_key"), F.col("messages"))
    frequency_order = F.when(
        F.isnotnull("message_key"), F.struct(-F.col("messages"), "message_key")
    )
    partition_stats = materialize(
        key_stats.groupBy("kafka_partition").agg(
            F.sum("messages").alias("message_count"),
            F.sum("bytes").alias("value_bytes"),
            F.count("message_key").alias("distinct_keys"),
            F.make_valid_utf8(
                F.min_by("message_key", frequency_order).cast("string")
            ).alias("top_key"),
            F.coalesce(F.max(keyed_message_count), F.lit(0)).alias("top_key_count"),
        )
    )
    share = (
        F.col("message_count") / partition_stats.agg(F.sum("message_count")).scalar()
    )
    return partition_stats.select(
        *partition_stats.columns[:2],
        share.alias("message_share"),
        *partition_stats.columns[2:],
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """List the observed top-level fields and JSON types, and whether the payload schema declares each field."""
    fields = messages.select(
        "kafka_timestamp", F.inline(field_types(F.col("message_value").cast("string")))
    )
    return (
        fields.groupBy("field_name", "json_type")
        .agg(F.count("*").alias("message_count"), *first_and_last_seen())
        .withColumn("declared", F.col("field_name").isin(schemas.PAYLOAD.names))
    )


def profile_columns(df: DataFrame, group_by: str, columns: Sequence[str]) -> DataFrame:
    """Compute row, null, empty string and exact distinct counts for each of `columns` per `group_by` value."""

    def cast_to_string(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0, the only case where equal numbers cast to different strings.
        value = (
            F.col(name) + 0.0
            if df.schema[name].dataType == DoubleType()
            else F.col(name)
        )
        return value.cast("string").alias(name)

    unpivoted = df.select(group_by, *map(cast_to_string, columns)).unpivot(
        group_by, list(columns), "column_name", "value"
    )
    value_counts = unpivoted.groupBy(group_by, "column_name", "value").agg(
        F.count("*").alias("rows")
    )
    return value_counts.groupBy(group_by, "column_name").agg(
        F.sum("rows").alias("row_count"),
        sum_if(F.isnull("value"), F.col("rows")).alias("null_count"),
        sum_if(F.col("value") == "", F.col("rows")).alias("empty_count"),
        F.count("value").alias("distinct_count"),
    )


def simulate_watermark_drops(
    bronze: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Count the valid rows with an event time that each candidate watermark delay would have dropped.

    Rows with the same `ingestion_timestamp` are treated as one micro-batch, whose watermark is the
    maximum event time of all earlier batches minus the delay.
    """
    event_times = materialize(
        get_valid_deliveries(bronze).select("ingestion_timestamp", "event_ts")
    ).where(has_event_time())
    batches = event_times.groupBy("ingestion_timestamp").agg(
        F.max("event_ts").alias("newest")
    )
    prior_max_times = (
        OrderedGroups.of(batches, [], ["ingestion_timestamp"])
        .scan(front=max_before(F.col("newest")))
        .rows
    )
    lateness_micros = F.unix_micros("front") - F.unix_micros("event_ts")
    delay_aggs = (
        F.struct(
            F.lit(minutes).alias("delay_minutes"),
            F.count("*").alias("timed_rows"),
            F.count_if(
                lateness_micros >= to_microseconds(timedelta(minutes=minutes))
            ).alias("dropped_rows"),
        )
        for minutes in delay_minutes
    )
    aggregated = join_lookup(event_times, prior_max_times, ["ingestion_timestamp"]).agg(
        F.array(*delay_aggs).alias("candidates")
    )
    drop_counts = aggregated.select(F.inline("candidates"))
    return drop_counts.withColumn(
        "dropped_share", F.try_divide("dropped_rows", "timed_rows")
    )


def compute_rejection_rates(bronze: DataFrame) -> DataFrame:
    """Compute rejection rates and late row counts over one-hour arrival windows that slide every 15 minutes.

    Supports batch and streaming input.
    """
    validated = with_timing(bronze).select(
        "kafka_timestamp", is_valid().alias("valid"), "is_late"
    )
    window_counts = validated.groupBy(
        F.window("kafka_timestamp", "1 hour", "15 minutes")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(~F.col("valid")).alias("invalid_count"),
        F.count_if(F.col("valid") & F.col("is_late")).alias("late_count"),
    )
    return window_counts.select(
        F.col("window.start").alias("window_start"),
        "row_count",
        "invalid_count",
        "late_count",
        (F.col("invalid_count") / F.col("row_count")).alias("invalid_share"),
    )


def sessionize_by_warehouse(
    bronze: DataFrame, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each warehouse's rows into sessions separated by more than `session_gap` of inactivity.

    Supports batch and streaming input.
    """
    return (
        bronze.dropna(subset=["warehouse_id"])
        .groupBy(
            "warehouse_id",
            F.session_window("kafka_timestamp", format_interval(session_gap)),
        )
        .agg(*first_and_last_seen(), F.count("*").alias("row_count"))
        .drop("session_window")
    )
