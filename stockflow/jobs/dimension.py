"""Jobs that maintain the SCD Type 2 product dimension."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stockflow import schemas
from stockflow.operators.dimension import (
    get_latest_prices,
    repair_versions,
    merge_scd2_versions,
    drop_stale_updates,
)
from stockflow.operators.pricing import build_price_history
from stockflow.scratch import materialize, scratch_scope
from stockflow.sources.tables import KeyedTable

logger = logging.getLogger(__name__)


def get_dimension_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the dimension table at `path`. All versions of a product are stored in the same bucket."""
    return KeyedTable(spark, path, ["product_id"], schemas.PRODUCT_VERSIONS)


def seed_if_missing(dimension: KeyedTable, versions: DataFrame) -> None:
    """Seed the dimension only if it does not exist, so that reruns preserve its history."""
    if dimension.exists():
        logger.info("the dimension exists already, so the starting rows are not loaded")
    else:
        dimension.append(versions)


@scratch_scope()
def merge_prices(
    dimension: KeyedTable, events: DataFrame, skip_stale: bool = False
) -> None:
    """Merge a batch of clean price updates into the SCD Type 2 history, using the latest update per product.

    A product's expired and new versions are committed in a single write, and the merge is idempotent.
    An update older than the current version still supersedes it unless `skip_stale` is set.
    """
    latest_prices = materialize(get_latest_prices(events))
    if buckets := dimension.partitions_of(latest_prices):
        versions = dimension.read(buckets)
        if skip_stale:
            latest_prices = materialize(drop_stale_updates(latest_prices, versions))
        dimension.rewrite(merge_scd2_versions(versions, latest_prices))


@scratch_scope()
def rebuild_history(
    dimension: KeyedTable, events: DataFrame, products: DataFrame
) -> None:
    """Overwrite the dimension with an event-time history built from the product file and all clean updates."""
    dimension.replace(build_price_history(events, products))


@scratch_scope()
def mend_history(dimension: KeyedTable, set_aside: KeyedTable) -> None:
    """Repair an inconsistent dimension when the events needed to rebuild it are no longer available.

    Rows excluded from the repaired history are first appended to `set_aside` with a rejection reason.
    """
    repair_result = repair_versions(dimension.read())
    set_aside.append(repair_result.set_aside)
    dimension.replace(repair_result.versions)
