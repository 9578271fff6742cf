"""Product dimension with SCD Type 2 price history.

A version is effective from `effective_start_ts` (inclusive) to `effective_end_ts` (exclusive). Stored
dimensions can be corrupted, so nothing here assumes that a product has exactly one current row.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.domain import HISTORY_START, OPEN_END_TS
from stockflow.functions.aggregates import total
from stockflow.functions.events import is_price_update, has_event_time
from stockflow.operators.keys import first_per_key, join_lookup, union_by_name
from stockflow.operators.ordered import OrderedGroups, lead
from stockflow.scratch import materialize


def open_versions(prices: DataFrame, start_ts: Column) -> DataFrame:
    """Each (product_id, product_description, unit_price) as a current version that begins at `start`."""
    scd_columns = {
        "effective_start_ts": start_ts,
        "effective_end_ts": F.lit(OPEN_END_TS),
        "is_current": F.lit(True),
    }
    return prices.withColumns(scd_columns).select(*schemas.PRODUCT_VERSIONS.names)


def seed_versions(products: DataFrame) -> DataFrame:
    """Build the initial dimension, with every product record effective from `HISTORY_START`."""
    return open_versions(products, F.lit(HISTORY_START))


def get_latest_prices(events: DataFrame) -> DataFrame:
    """Return each product's latest price update by event time. Nulls sort last; ties go to the highest event ID."""
    newest_first = [F.desc_nulls_last("event_ts"), F.desc("event_id")]
    return first_per_key(
        events.where(is_price_update()), ["product_id"], newest_first
    ).select(
        "product_id",
        "event_id",
        "product_description",
        F.col("new_price").alias("unit_price"),
        "event_ts",
    )


def drop_stale_updates(updates: DataFrame, versions: DataFrame) -> DataFrame:
    """Keep updates from `get_latest_prices` with an event time after the start of all their product's current rows.

    Any other update would restore an outdated price or close a version before its start.
    """
    current_starts = (
        versions.where("is_current")
        .groupBy("product_id")
        .agg(F.max("effective_start_ts").alias("began"))
    )
    joined = updates.where(has_event_time()).join(current_starts, "product_id", "left")
    return joined.where("began IS NULL OR began < event_ts").drop("began")


def merge_scd2_versions(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the updates from `get_latest_prices` to the dimension as an SCD Type 2 merge.

    A current row with a different price is closed at the update's event time; one with the same price
    or a null price is unchanged. An updated product left without a current row (because it changed, is
    new, or was already missing one) gets a new version.
    """
    new_prices = updates.select(
        "product_id", F.col("unit_price").alias("new_price"), "event_ts"
    )
    should_close = F.col("is_current") & (F.col("unit_price") != F.col("new_price"))
    closed_values = {"is_current": F.lit(False), "effective_end_ts": F.col("event_ts")}
    updated_versions = versions.join(new_prices, "product_id", "left").withColumns(
        {
            name: F.when(should_close, value).otherwise(F.col(name))
            for name, value in closed_values.items()
        }
    )

    # Use two aggregations to determine whether a row remains current, avoiding a second join.
    current = versions.where("is_current").select(
        "product_id", "unit_price", F.lit(True).alias("held")
    )
    candidates = open_versions(updates, F.col("event_ts")).select(
        "product_id", "unit_price", F.struct("*").alias("offer")
    )
    candidate_agg = F.max("offer").alias("offer")
    prices = (
        union_by_name([current, candidates])
        .groupBy("product_id", "unit_price")
        .agg(candidate_agg, F.max("held").alias("held"))
    )
    remains_current = F.col("held") & (F.isnull("unit_price") | F.isnotnull("offer"))
    products = prices.groupBy("product_id").agg(
        candidate_agg, F.count_if(remains_current).alias("staying")
    )
    new_versions = products.where("offer IS NOT NULL AND staying = 0").select("offer.*")
    return updated_versions.select(*versions.columns).unionByName(new_versions)


def build_version_history(ordered_prices: OrderedGroups) -> DataFrame:
    """Convert each product's prices, ordered by start time, into versions that end when the next one starts."""
    scd_columns = {
        "effective_end_ts": F.coalesce("next_start", F.lit(OPEN_END_TS)),
        "is_current": F.isnull("next_start"),
    }
    with_next_start = ordered_prices.scan(next_start=lead(F.col("effective_start_ts")))
    return with_next_start.rows.withColumns(scd_columns).select(
        *schemas.PRODUCT_VERSIONS.names
    )


class RepairResult(NamedTuple):
    """The repaired version history and the rejected rows, each with a `reason`."""

    versions: DataFrame
    set_aside: DataFrame


def repair_versions(versions: DataFrame) -> RepairResult:
    """Repair a corrupt dimension from each row's start time and price, recomputing end times and current flags.

    Every product is kept, with exactly one current row. A current row with a null start is ordered last.
    Rows with a null price, and closed rows with a null start, are used only if the product has no better
    rows. Rows with the same start are deduplicated by preferring the current row, then the latest end,
    then the highest price. Rejection reasons are `no_product`, `no_price`, `no_start` and `same_start`.
    """
    start = F.col("effective_start_ts")
    end = F.col("effective_end_ts")
    is_closed_without_start = start.isNull() & ~F.col("is_current").eqNullSafe(True)
    defect_score = 2 * F.isnull("unit_price").cast(
        "int"
    ) + is_closed_without_start.cast("int")
    scored = materialize(
        versions.withColumns(
            {"flaws": defect_score, "row_no": F.monotonically_increasing_id()}
        )
    )

    min_next_start = F.greatest(
        F.timestamp_micros(F.unix_micros(start) + 1),
        F.when(end < F.lit(OPEN_END_TS), end),
    )
    fallback_start = F.coalesce(
        F.max(F.when(start.isNotNull(), min_next_start)), F.lit(HISTORY_START)
    )
    product_stats = scored.groupBy("product_id").agg(
        F.min("flaws").alias("fewest"), fallback_start.alias("last_place")
    )
    joined = join_lookup(scored, product_stats, ["product_id"])
    candidates = joined.where("flaws = fewest").withColumn(
        "effective_start_ts", F.coalesce(start, "last_place")
    )
    tie_breakers = map(
        F.desc_nulls_last,
        ("is_current", "effective_end_ts", "unit_price", "product_description"),
    )
    deduped = materialize(
        first_per_key(
            candidates, ["product_id", "effective_start_ts"], list(tie_breakers)
        )
    )

    reason = (
        F.when(F.isnull("product_id"), "no_product")
        .when(F.col("flaws") == F.col("fewest"), "same_start")
        .when(F.isnull("unit_price"), "no_price")
        .otherwise("no_start")
    )
    return RepairResult(
        build_version_history(
            OrderedGroups.of(
                deduped.select(*versions.columns),
                ["product_id"],
                ["effective_start_ts"],
            )
        ),
        joined.join(deduped.select("row_no"), "row_no", "left_anti").select(
            *versions.columns, reason.alias("reason")
        ),
    )


def get_current_products(versions: DataFrame) -> DataFrame:
    """Return one current row per product, preferring the latest start time, then the highest price."""
    order = [
        F.desc_nulls_last(name)
        for name in ("effective_start_ts", "unit_price", "product_description")
    ]
    return first_per_key(
        versions.where("is_current").dropna(subset=["product_id"]),
        ["product_id"],
        order,
    )


def get_prices_as_of(versions: DataFrame, as_of_ts: Column) -> DataFrame:
    """Return each product's price at `as_of_ts`. Overlaps resolve to the latest start, then the highest price."""
    is_effective = (F.col("effective_start_ts") <= as_of_ts) & (
        as_of_ts < F.col("effective_end_ts")
    )
    products = (
        versions.where(is_effective & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.max(F.struct("effective_start_ts", "unit_price")).alias("best"),
            F.count("*").alias("versions_in_force"),
        )
    )
    return products.select(
        "product_id", "best.unit_price", "best.effective_start_ts", "versions_in_force"
    )


def count_versions(versions: DataFrame) -> DataFrame:
    """Count all versions (`stored_versions`) and current versions (`current_count`) per product ID, including null."""
    return versions.groupBy("product_id").agg(
        F.count("*").alias("stored_versions"),
        F.count_if("is_current").alias("current_count"),
    )


def compute_version_stats(versions: DataFrame) -> DataFrame:
    """Return one row with counts of total rows, products, current rows and products with multiple versions."""
    return count_versions(versions).agg(
        total("stored_versions").alias("total_rows"),
        F.count("product_id").alias("products"),
        total("current_count").alias("current_rows"),
        F.count_if(_has_history()).alias("products_with_history"),
    )


def list_version_history(versions: DataFrame, limit: int = 30) -> DataFrame:
    """Return the first `limit` rows for products with multiple versions, ordered by product and time."""
    # Each product contributes at least one row, so at most `limit` IDs need to be broadcast.
    product_ids = (
        count_versions(versions)
        .where(_has_history())
        .select("product_id")
        .orderBy("product_id")
        .limit(limit)
    )
    order = [
        "product_id",
        "effective_start_ts",
        "effective_end_ts",
        "unit_price",
        "product_description",
        "is_current",
    ]
    return (
        versions.join(F.broadcast(product_ids), "product_id", "left_semi")
        .orderBy(*order)
        .limit(limit)
    )


def find_missing_current_versions(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Return products with price updates but no current row, labelled `orphaned` if they have history, else `new`."""
    update_counts = (
        events.where(is_price_update())
        .groupBy("product_id")
        .agg(F.count("*").alias("update_count"))
    )
    joined = update_counts.join(count_versions(versions), "product_id", "left").fillna(
        0
    )
    status = F.when(F.col("stored_versions") == 0, "new").otherwise("orphaned")
    return (
        joined.where(F.col("current_count") == 0)
        .drop("current_count")
        .withColumn("status", status)
    )


def _has_history() -> Column:
    return F.col("product_id").isNotNull() & (F.col("stored_versions") > 1)
