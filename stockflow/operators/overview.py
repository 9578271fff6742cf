"""Cross-layer summaries for inspecting the results of a pipeline run."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.aggregates import total
from stockflow.operators.keys import join_lookup, union_by_name

_QUANTITY_COLUMNS = ("quantity_change", "quantity_on_hand")


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, distinct product count and total quantity; null where the column is missing."""
    null_bigint = F.lit(None).cast("bigint")

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        product_count = (
            F.count_distinct("product_id")
            if "product_id" in df.columns
            else null_bigint
        )
        quantity_total = next(
            (F.sum(column) for column in _QUANTITY_COLUMNS if column in df.columns),
            null_bigint,
        )
        return df.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            product_count.alias("product_count"),
            quantity_total.alias("quantity_total"),
        )

    return union_by_name(summarize_table(name, df) for name, df in tables.items())


def compute_control_totals(
    spark: SparkSession, table_names: Iterable[str]
) -> DataFrame:
    """Return the row count of each catalog table or view, and the sum of its quantities, event counts or current flags."""

    def compute_table_totals(name: str) -> DataFrame:
        df = spark.table(name)
        control_column = next(
            column
            for column in (*_QUANTITY_COLUMNS, "event_count", "is_current")
            if column in df.columns
        )
        return df.select(
            F.lit(name.rpartition(".")[2]).alias("table_name"),
            F.count("*").alias("row_count"),
            total(F.col(control_column).cast("bigint")).alias("control_total"),
        )

    return union_by_name(map(compute_table_totals, table_names))


def with_current_price(stock_levels: DataFrame, versions: DataFrame) -> DataFrame:
    """Add `current_price` to stock levels, using the highest price if a product has multiple current rows."""
    prices = (
        versions.where("is_current")
        .groupBy("product_id")
        .agg(F.max("unit_price").alias("current_price"))
    )
    return join_lookup(stock_levels, prices, ["product_id"]).select(
        *stock_levels.columns, "current_price"
    )
