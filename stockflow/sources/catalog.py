"""Register tables and marts in the Spark catalog so that any session can query them with SQL."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockflow import folders
from stockflow.operators.marts import MARTS
from stockflow.session import session_settings
from stockflow.sources.tables import Table

# Maps the logical name of each table and mart to (layer, name within that layer's schema).
NAMES = {
    "bronze": ("bronze", "inventory_events_raw"),
    "quarantine": ("silver", "inventory_events_quarantine"),
    "clean": ("silver", "inventory_events"),
    "stock_levels": ("gold", "stock_levels"),
    "dim_product": ("gold", "dim_product"),
    "low_stock_alerts": ("gold", "low_stock_alerts"),
    "quarantine_summary": ("gold", "quarantine_summary"),
}
SCHEMA_SETTINGS = {
    layer: f"spark.stockflow.schema.{layer}" for layer in ("bronze", "silver", "gold")
}

# Tables created with this setting discover partitions from the file system, so new ones need no registration.
_PARTITIONS_FROM_FOLDERS = {"spark.sql.hive.manageFilesourcePartitions": "false"}


@dataclass(frozen=True)
class Catalog:
    """The catalog schemas of one deployment, keyed by layer."""

    spark: SparkSession
    schemas: Mapping[str, str]
    location: str | None = None
    """Location for newly created schemas. Defaults to the Spark warehouse directory."""

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Catalog":
        """Create a catalog from `SCHEMA_SETTINGS`. Each schema name defaults to its layer name."""
        return cls(
            spark,
            {
                layer: spark.conf.get(setting, layer)
                for layer, setting in SCHEMA_SETTINGS.items()
            },
        )

    @classmethod
    def for_scratch(cls, spark: SparkSession, folder: str) -> "Catalog":
        """Create a catalog with a unique schema, so a trial run never replaces a deployment's catalog entries."""
        return cls(
            spark,
            dict.fromkeys(SCHEMA_SETTINGS, f"stockflow_scratch_{uuid.uuid4().hex}"),
            f"{folder}/schema",
        )

    def name(self, logical_name: str) -> str:
        """Return the schema-qualified name of a table or mart."""
        layer, name = NAMES[logical_name]
        return f"{self.schemas[layer]}.{name}"

    def read(self, logical_name: str) -> DataFrame:
        """Read the current contents of a table or mart."""
        return self.spark.table(self.name(logical_name))

    def describe(self, logical_name: str) -> dict:
        """Return the metadata of a table or mart, such as its `location`, or an empty dict if it does not exist."""
        if not self.spark.catalog.tableExists(self.name(logical_name)):
            return {}
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.name(logical_name)} AS JSON"
            ).collect()[0][0]
        )

    def publish(self, tables: Mapping[str, Table]) -> None:
        """Register the tables and create the marts as views over them. Up-to-date entries are not recreated."""
        for schema in set(self.schemas.values()):
            location_clause = (
                f"LOCATION {_to_sql_literal(self.location)}" if self.location else ""
            )
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} {location_clause}")
        for logical_name, table in tables.items():
            self._register(logical_name, table)
        for logical_name, mart in MARTS.items():
            if mart.source in tables and not self.spark.catalog.tableExists(
                self.name(logical_name)
            ):
                query = mart.query.format(source=self.name(mart.source))
                self.spark.sql(f"CREATE VIEW {self.name(logical_name)} AS {query}")

    def _register(self, logical_name: str, table: Table) -> None:
        name = self.name(logical_name)
        metadata = self.describe(logical_name)
        location = folders.qualify_path(self.spark, table.path)
        if metadata and metadata["type"] != "EXTERNAL":
            raise ValueError(f"{name} is taken by something else; choose other schemas")
        if (
            metadata
            and folders.qualify_path(self.spark, metadata["location"]) == location
        ):
            self.spark.catalog.refreshTable(name)
            return
        # Dropping an external table removes only its catalog entry, not its data files.
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        columns_ddl = f"{table.schema.toNullable().toDDL()}, {table.partition} {table.partition_type}"
        storage_ddl = f"USING {table.format} PARTITIONED BY ({table.partition}) LOCATION {_to_sql_literal(location)}"
        with session_settings(self.spark, _PARTITIONS_FROM_FOLDERS):
            self.spark.sql(f"CREATE TABLE {name} ({columns_ddl}) {storage_ddl}")


def _to_sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
