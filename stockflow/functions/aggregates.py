"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum `value` over rows matching `condition`, returning 0 if there are no non-null values."""
    return total(F.when(condition, value))


def first_and_last_seen() -> list[Column]:
    """Return the earliest and latest arrival timestamps as `first_seen` and `last_seen`."""
    return [
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    ]
