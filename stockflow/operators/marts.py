"""Data marts used by dashboards."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stockflow.domain import LOW_STOCK_UNITS


@dataclass(frozen=True)
class Mart:
    """A query over one source table, written in SQL so that it can be registered as a catalog view."""

    source: str
    query: str

    def over(self, df: DataFrame) -> DataFrame:
        """Run the mart query with `df` as its source."""
        return df.sparkSession.sql(self.query, source=df)


MARTS = {
    # Negative stock triggers an alert; a null quantity does not.
    "low_stock_alerts": Mart(
        "stock_levels",
        f"""
        SELECT product_id, product_description, warehouse_id, quantity_on_hand, last_movement_ts
        FROM {{source}} WHERE quantity_on_hand < {LOW_STOCK_UNITS}
        """,
    ),
    "quarantine_summary": Mart(
        "quarantine",
        """
        SELECT quarantine_reason, count(*) AS event_count,
            min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
        FROM {source} GROUP BY quarantine_reason
        """,
    ),
}


def with_marts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the input tables and the marts derived from them, keyed by logical name."""
    return tables | {
        name: mart.over(tables[mart.source]) for name, mart in MARTS.items()
    }
