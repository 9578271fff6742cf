"""Tests for reading and writing topics. The broker address and credentials are dummy values."""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from stockflow.operators.messages import to_messages
from stockflow.session import session_settings
from stockflow.sources import topics
from stockflow.sources.topics import (
    PLAIN_LOGIN_MODULE,
    FolderTopic,
    KafkaTopic,
    topic_from_settings,
)
from stockflow.streaming.bronze import start_ingest
from stockflow.streaming.runner import await_all
from tests.support import MONDAY, bronze, messages, make_stock_movement, values


def make_source_topic(spark, **settings):
    with session_settings(
        spark,
        {f"spark.stockflow.source.{name}": value for name, value in settings.items()},
    ):
        return topic_from_settings(spark, "source", "/fallback")


def test_settings_select_kafka_or_folder_topic(spark):
    assert make_source_topic(spark) == FolderTopic("/fallback")
    assert make_source_topic(spark, folder="/landing") == FolderTopic("/landing")
    assert make_source_topic(
        spark,
        servers="broker.invalid:9092",
        topic="stock",
        username="user",
        password="word",
    ) == (KafkaTopic("broker.invalid:9092", "stock", "user", "word"))


def test_incomplete_kafka_settings_do_not_fall_back_to_folder(spark):
    with pytest.raises(ValueError, match="spark.stockflow.source.topic"):
        make_source_topic(spark, servers="broker.invalid:9092")
    with pytest.raises(ValueError):
        topic_from_settings(spark, "destination")


def test_password_is_escaped_and_omitted_from_repr():
    topic = KafkaTopic("broker.invalid:9092", "stock", "user", 'made"up\\')
    options = topic.connection_options()
    assert (options["kafka.security.protocol"], options["kafka.sasl.mechanism"]) == (
        "SASL_SSL",
        "PLAIN",
    )
    assert (
        options["kafka.sasl.jaas.config"]
        == f'{PLAIN_LOGIN_MODULE} required username="user" password="made\\"up\\\\";'
    )
    assert "made" not in repr(topic)


def test_sasl_options_are_omitted_without_username():
    assert KafkaTopic("broker.invalid:9092", "stock").connection_options().keys() == {
        "kafka.bootstrap.servers"
    }


def test_max_files_per_trigger_splits_backlog_into_batches(spark, layers, tmp_path):
    topic = make_source_topic(
        spark, **{"folder": str(tmp_path / "topic"), "option.maxFilesPerTrigger": "1"}
    )
    for quantity in (1, 2, 3):
        topic.publish(messages(spark, make_stock_movement(quantity)).repartition(1))
    await_all(query := start_ingest(topic, layers.bronze, layers.options("bronze")))
    assert (layers.bronze.read().count(), len(query.recentProgress)) == (3, 3)


@pytest.fixture
def connector(spark, tmp_path, monkeypatch):
    """Register a fake connector with Kafka's schema that captures its options and written records as JSON files."""
    folder, arrival_ts = str(tmp_path), MONDAY

    class FakeKafkaReader(DataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def latestOffset(self):
            return {"offset": 1}

        def partitions(self, start, end):
            return [InputPartition(0)]

        def read(self, partition):
            yield b"10001", b'{"event_id": "first", "quantity_change": 3}', "stock", 2, 41, arrival_ts, 0

    class FakeKafkaWriter(DataSourceWriter):
        def write(self, records):
            for record in records:
                Path(folder, f"{record.key}.json").write_text(record.value)
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                "timestampType int"
            )

        def streamReader(self, schema):
            Path(folder, "reader.json").write_text(json.dumps(dict(self.options)))
            return FakeKafkaReader()

        def writer(self, schema, overwrite):
            Path(folder, "writer.json").write_text(json.dumps(dict(self.options)))
            return FakeKafkaWriter()

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(topics, "KAFKA_FORMAT", FakeKafkaDataSource.name())
    return lambda name: json.loads(Path(folder, f"{name}.json").read_text())


def test_kafka_topic_reads_from_earliest_offset_and_publishes_keyed_messages(
    spark, layers, connector
):
    topic = make_source_topic(
        spark,
        servers="broker.invalid:9092",
        topic="stock",
        **{"option.minPartitions": "99"},
    )
    await_all(start_ingest(topic, layers.bronze, layers.options("bronze")))
    stored_rows = values(
        layers.bronze.read(),
        "event_id",
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
    )
    assert stored_rows == [("first", 2, 41, MONDAY)]
    expected_options = {
        "subscribe": "stock",
        "startingoffsets": "earliest",
        "minpartitions": "99",
    }
    assert expected_options.items() <= connector("reader").items()

    topic.publish(to_messages(bronze(spark, make_stock_movement(7))))
    assert connector("10001")["quantity_change"] == 7
    assert {
        "topic": "stock",
        "kafka.bootstrap.servers": "broker.invalid:9092",
    }.items() <= connector("writer").items()
