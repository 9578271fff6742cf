"""Exact medians that, unlike Spark's `median`, do not need to hold all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.ordered import OrderedGroups, group_sum, running_sum

FREQUENCY_COLUMN = "frequency"


def value_counts(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Count the occurrences of each non-null value per key, in the `frequency` column."""
    return (
        df.where(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias(FREQUENCY_COLUMN))
    )


def compute_exact_medians(
    counts: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute the median of `value_column` per key, weighted by `frequency`, as `output_column`.

    For an even number of values, the median is the mean of the two middle values.
    """
    frequency = F.col(FREQUENCY_COLUMN)
    cumulative_counts = OrderedGroups.of(counts, keys, [value_column]).scan(
        _through=running_sum(frequency), _size=group_sum(frequency)
    )
    ends_at_or_after_midpoint = 2 * F.col("_through") >= F.col("_size")
    starts_at_or_before_midpoint = 2 * (F.col("_through") - frequency) <= F.col("_size")
    middle_value = F.col(value_column).cast("double")
    return (
        cumulative_counts.rows.where(
            ends_at_or_after_midpoint & starts_at_or_before_midpoint
        )
        .groupBy(*keys)
        .agg((F.min(middle_value) / 2 + F.max(middle_value) / 2).alias(output_column))
    )
