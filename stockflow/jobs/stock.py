"""Jobs that maintain the stock levels table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.domain import STOCK_KEY
from stockflow.operators.stock import merge_stock_batch, stock_levels
from stockflow.scratch import materialize, scratch_scope
from stockflow.sources.tables import KeyedTable


def get_stock_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the stock table maintained by the streaming job at `path`. The table may not exist yet."""
    return KeyedTable(spark, path, STOCK_KEY, schemas.STOCK_LEVELS)


def get_or_create_stock_table(
    spark: SparkSession, path: str, opening_balances: DataFrame
) -> KeyedTable:
    """Return a stock table for `merge_movements`, seeding it with `opening_balances` as batch 0 if it is missing."""
    seed_df = opening_balances.withColumn("last_batch", F.lit(0).cast("bigint"))
    stock = KeyedTable(spark, path, STOCK_KEY, seed_df.schema)
    if not stock.exists():
        stock.append(seed_df)
    return stock


@scratch_scope()
def merge_movements(stock: KeyedTable, events: DataFrame, batch: int) -> None:
    """Merge a batch of clean movements into the stored totals, rewriting only the affected buckets.

    Increments are not inherently idempotent, so batch IDs increase from 1 and each row stores the last
    ID applied to it. Batches with the same or a lower ID are then skipped for that row.
    """
    deltas = materialize(stock_levels(events))
    stock.rewrite(
        merge_stock_batch(stock.read(stock.partitions_of(deltas)), deltas, batch)
    )
