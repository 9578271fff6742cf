"""Read input tables from a folder in which each is a Parquet file or folder named `<table>.parquet`."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockflow import folders, schemas

INPUT_SCHEMAS = {
    "topic_messages": schemas.MESSAGES,
    "bronze_events": schemas.BRONZE,
    "product_csv_lines": schemas.FILE_LINES,
    "product_versions": schemas.PRODUCT_VERSIONS,
    "opening_stock": schemas.STOCK_LEVELS,
    "retail_transactions": schemas.INVOICE_LINES,
    "warehouse_sites": schemas.WAREHOUSES,
    "supply_terms": schemas.SUPPLY_TERMS,
    "transfer_notes": schemas.TRANSFER_NOTES,
}


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files under a folder."""
    if not folders.exists(spark, path):
        raise FileNotFoundError(path)
    parent, name = posixpath.split(path.rstrip("/"))
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = posixpath.join(parent, f"{{{name}}}")
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(pattern, recursiveFileLookup=True)
    )


@dataclass(frozen=True)
class Dataset:
    """Resolves input tables by name and reads them with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self.spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def stream(self, table_name: str) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        return stream_parquet(
            self.spark, self.path(table_name), INPUT_SCHEMAS[table_name]
        )
