"""Streaming ingestion from the event topic into the bronze table."""

from pyspark.sql.streaming import StreamingQuery

from stockflow.operators.messages import parse_messages
from stockflow.sources.tables import Table
from stockflow.sources.topics import Topic
from stockflow.streaming.runner import StreamOptions, start_appending


def start_ingest(topic: Topic, bronze: Table, options: StreamOptions) -> StreamingQuery:
    """Append one bronze row per message, without a shuffle. Malformed messages never fail the stream."""
    return start_appending(parse_messages(topic.stream(bronze.spark)), bronze, options)
