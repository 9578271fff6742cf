"""Query inputs, read from either a folder of input tables or the root of persisted layers."""

from functools import cached_property

from pyspark.sql import DataFrame

from stockflow import folders, schemas
from stockflow.functions.events import is_price_update
from stockflow.layers import Layers
from stockflow.operators.cleaning import (
    clean_events,
    clean_price_updates,
    get_quarantine_rows,
)
from stockflow.operators.keys import create_empty_df
from stockflow.operators.marts import MARTS
from stockflow.operators.stock import stock_levels
from stockflow.scratch import materialize, create_scratch_folder
from stockflow.sources.catalog import Catalog
from stockflow.sources.csv_files import (
    parse_product_lines,
    read_product_file,
    read_sheets,
    read_warehouse_file,
)
from stockflow.sources.dataset import Dataset, stream_parquet
from stockflow.sources.topics import Topic, topic_from_settings

# Spark config keys for CSV paths that override the tables in the input folder.
PRODUCT_FILE_SETTING = "spark.stockflow.productFile"
WAREHOUSE_FILE_SETTING = "spark.stockflow.warehouseFile"
WORKBOOK_SETTING = "spark.stockflow.workbook"


class Inputs(Dataset):
    """Read-only access to the input folder, using the same dataset names as the operators."""

    @cached_property
    def stored(self) -> Layers | None:
        """The persisted layers rooted at this folder, if any. Queries read them instead of recomputing them."""
        layers = Layers(self.spark, self.folder)
        return layers if layers.bronze.exists() else None

    def topic(self) -> Topic:
        """Return the configured source topic, falling back to the messages in the input folder."""
        return topic_from_settings(self.spark, "source", self.path("topic_messages"))

    def messages(self) -> DataFrame:
        """Read the pending topic messages."""
        return self.read("topic_messages")

    def bronze(self) -> DataFrame:
        """Read the bronze events."""
        return self.stored.bronze.read() if self.stored else self.read("bronze_events")

    def bronze_stream(self) -> DataFrame:
        """Read the bronze events as a stream."""
        return (
            self.stored.bronze.stream() if self.stored else self.stream("bronze_events")
        )

    def events(self) -> DataFrame:
        """Return the clean events: the valid, deduplicated bronze rows."""
        return self.stored.clean.read() if self.stored else clean_events(self.bronze())

    def price_updates(self) -> DataFrame:
        """Return the clean price update events."""
        return (
            self.events().where(is_price_update())
            if self.stored
            else clean_price_updates(self.bronze())
        )

    def stored_events(self, *columns: str) -> DataFrame:
        """Select columns from the clean events, materializing them if needed to avoid recomputation on reuse."""
        events_df = self.events().select(*columns)
        return events_df if self.stored else materialize(events_df)

    def quarantine(self) -> DataFrame:
        """Return the bronze rows that failed validation."""
        return (
            self.stored.quarantine.read()
            if self.stored
            else get_quarantine_rows(self.bronze())
        )

    def stock(self) -> DataFrame:
        """Return the stock levels aggregated from the clean events."""
        return (
            self.stored.stock_levels.read()
            if self.stored
            else stock_levels(self.events())
        )

    def mart(self, name: str) -> DataFrame:
        """Read a mart through its catalog view, writing its source table first if it is not persisted."""
        layers = self.stored or self.empty_layers()
        source_name = MARTS[name].source
        table = layers.tables()[source_name]
        if not self.stored:
            table.append(
                self.quarantine() if table is layers.quarantine else self.stock()
            )
        layers.catalog.publish({source_name: table})
        return layers.catalog.read(name)

    def event_stream(self, *columns: str) -> DataFrame:
        """Stream the given columns of the clean table. If it is not persisted, stage only those columns first."""
        if self.stored:
            return self.stored.clean.stream().select(*columns)
        clean_df = self.events().select(*columns)
        staging_path = create_scratch_folder(self.spark, "clean")
        clean_df.write.parquet(staging_path, mode="append")
        return stream_parquet(self.spark, staging_path, clean_df.schema)

    def versions(self) -> DataFrame:
        """Read the product dimension."""
        return (
            self.stored.dim_product.read()
            if self.stored
            else self.read("product_versions")
        )

    def products(self) -> DataFrame:
        """Read the records of the product CSV file."""
        if path := self.spark.conf.get(PRODUCT_FILE_SETTING, None):
            return read_product_file(self.spark, path)
        return parse_product_lines(self.read("product_csv_lines"))

    def warehouses(self) -> DataFrame:
        """Read the active warehouses."""
        if path := self.spark.conf.get(WAREHOUSE_FILE_SETTING, None):
            return read_warehouse_file(self.spark, path)
        return self.read("warehouse_sites")

    def supply_terms(self) -> DataFrame:
        """Return the supply terms per warehouse and product, or an empty DataFrame if the table is missing."""
        table_exists = folders.exists(self.spark, self.path("supply_terms"))
        return (
            self.read("supply_terms")
            if table_exists
            else create_empty_df(self.spark, schemas.SUPPLY_TERMS)
        )

    def invoice_lines(self) -> DataFrame:
        """Read the invoice lines from all workbook sheets."""
        if path := self.spark.conf.get(WORKBOOK_SETTING, None):
            return read_sheets(self.spark, path)
        return self.read("retail_transactions")

    def empty_layers(self) -> Layers:
        """Create empty layers in a new scratch folder, with an isolated catalog schema."""
        root = create_scratch_folder(self.spark, "layers")
        return Layers(self.spark, root, catalog=Catalog.for_scratch(self.spark, root))
