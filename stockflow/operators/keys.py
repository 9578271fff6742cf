"""Skew-tolerant helpers for ranking, deduplicating and joining by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow.scratch import materialize_if_large


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows per key, ranked by `order_by` and numbered from 1 in `rank_column`.

    Spark also applies the limit before the shuffle, so a hot key sends at most `limit` rows
    from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(F.col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a derived lookup table that has one row per key and grows with the data.

    A potentially large lookup is materialized first, so Spark plans from its actual size and broadcasts
    it only under `spark.sql.autoBroadcastJoinThreshold`. Above that, both sides are plain shuffles, which
    AQE skew join handling requires; it cannot split a hot key when either side ends in an aggregate.
    """
    return facts.join(materialize_if_large(lookup), list(keys), how)


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    if extra_condition is not None:
        conditions.append(extra_condition)
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_with_grand_total(
    df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by `key` and add a grand total row with a null key.

    Unlike a rollup, this returns the total even for empty input. Pass a pre-aggregated DataFrame so
    that both aggregations reuse its shuffle.
    """
    return union_by_name([df.groupBy(key).agg(*aggregates), df.agg(*aggregates)])
