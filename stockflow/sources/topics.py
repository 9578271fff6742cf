"""Event topics backed by Kafka or by a folder of Parquet files with the same message envelope.

Both return the columns of `schemas.MESSAGES`, and both publish `message_key` and `message_value`.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import folders, schemas
from stockflow.sources.dataset import stream_parquet

KAFKA_FORMAT = "kafka"
PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"

# Maps the columns of Spark's Kafka source to their names in the message envelope.
_KAFKA_COLUMN_MAPPING = {
    "key": "message_key",
    "value": "message_value",
    "timestamp": "kafka_timestamp",
    "partition": "kafka_partition",
    "offset": "kafka_offset",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, `spark-sql-kafka-0-10`, on the classpath."""

    servers: str
    name: str
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    login_module: str = PLAIN_LOGIN_MODULE
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    """Extra connector options, such as `maxOffsetsPerTrigger`. They override the options set by this class."""

    def connection_options(self) -> dict[str, str]:
        """Return the broker connection options, using SASL/PLAIN over TLS if a username is set."""
        options = {"kafka.bootstrap.servers": self.servers}
        if self.username:
            credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password or '')}"
            options["kafka.security.protocol"] = "SASL_SSL"
            options["kafka.sasl.mechanism"] = "PLAIN"
            options["kafka.sasl.jaas.config"] = (
                f"{self.login_module} required {credentials};"
            )
        return {**options, **self.options}

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages from the earliest offset. Large Kafka partitions are split across tasks."""
        reader = spark.readStream.format(KAFKA_FORMAT).options(
            subscribe=self.name,
            startingOffsets="earliest",
            minPartitions=spark.sparkContext.defaultParallelism,
        )
        kafka_df = reader.load(**self.connection_options())
        return kafka_df.select(
            *(F.col(name).alias(alias) for name, alias in _KAFKA_COLUMN_MAPPING.items())
        )

    def publish(self, messages_df: DataFrame) -> DataFrame:
        """Publish the messages with at-least-once delivery and return them. The broker assigns their offsets."""
        kafka_df = messages_df.select(
            F.col("message_key").alias("key"), F.col("message_value").alias("value")
        )
        kafka_df.write.save(
            format=KAFKA_FORMAT,
            mode="append",
            topic=self.name,
            **self.connection_options(),
        )
        return messages_df


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic: either a Kafka topic export or a landing folder used in place of Kafka."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    """Extra file source options, such as `maxBytesPerTrigger`."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all existing and new messages in the folder."""
        return stream_parquet(spark, self.path, schemas.MESSAGES, **self.options)

    def publish(self, messages_df: DataFrame) -> DataFrame:
        """Append the messages atomically and return them as stored.

        A folder does not assign offsets, so the input must include `kafka_partition` and `kafka_offset`.
        If the `kafka_timestamp` column is missing, it defaults to the current time.
        """
        if "kafka_timestamp" not in messages_df.columns:
            messages_df = messages_df.withColumn(
                "kafka_timestamp", F.current_timestamp()
            )
        envelope_df = messages_df.select(
            *(F.col(column.name).cast(column.dataType) for column in schemas.MESSAGES)
        )
        spark = messages_df.sparkSession
        staging_path = folders.make_staging_path(self.path)
        target_path = f"{self.path}/{uuid.uuid4().hex}"
        envelope_df.write.parquet(staging_path)
        folders.publish(spark, staging_path, target_path)
        return spark.read.schema(schemas.MESSAGES).parquet(target_path)


Topic = KafkaTopic | FolderTopic


def topic_from_settings(
    spark: SparkSession, role: str, default_folder: str | None = None
) -> Topic:
    """Build the topic configured in the session for a `role` such as `source` or `destination`.

    Under `spark.stockflow.<role>.`, set either `folder` for a folder topic, or `servers` and `topic`
    for Kafka, plus `username`, `password` and `loginModule` if the broker requires authentication.
    Each `option.<name>` is passed through to Spark's reader.
    """
    prefix = f"spark.stockflow.{role}"

    def get_setting(name: str, default: str | None = None) -> str | None:
        return spark.conf.get(f"{prefix}.{name}", default)

    option_prefix = f"{prefix}.option."
    conf_items = spark.conf.getAll.items()
    options = {
        key.removeprefix(option_prefix): value
        for key, value in conf_items
        if key.startswith(option_prefix)
    }
    servers = get_setting("servers")
    topic_name = get_setting("topic")
    if servers and topic_name:
        auth_args = (
            get_setting("username"),
            get_setting("password"),
            get_setting("loginModule", PLAIN_LOGIN_MODULE),
        )
        return KafkaTopic(servers, topic_name, *auth_args, options)
    folder = get_setting("folder", default_folder)
    if servers or topic_name or not folder:
        raise ValueError(
            f"set either {prefix}.folder, or both {prefix}.servers and {prefix}.topic"
        )
    return FolderTopic(folder, options)


def _quote_jaas_value(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'
