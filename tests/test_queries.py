"""Compare every deterministic query with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stockflow.plans import (
    bronze,
    bronze_sql,
    dimension,
    dimension_sql,
    drills,
    drills_sql,
    end_to_end,
    end_to_end_sql,
    feed,
    feed_sql,
    monitors,
    monitors_sql,
    quality,
    quality_sql,
    retail,
    retail_sql,
    silver,
    silver_sql,
    stock,
    stock_sql,
    trade,
    trade_sql,
)
from stockflow.session import session_settings
from stockflow.sources.catalog import SCHEMA_SETTINGS
from tests.support import DISTRIBUTED_SETTINGS, assert_dataframes_equal

SQL_BY_QUERY = {
    bronze.bronze_reparse: bronze_sql.REPARSED_ROWS,
    bronze.bronze_archive_by_day: bronze_sql.ARCHIVED_DAYS,
    silver.silver_quarantine_stream: silver_sql.QUARANTINED_ROWS,
    silver.silver_clean_rebuild: silver_sql.CLEAN_EVENTS,
    silver.silver_validate: silver_sql.VALIDATION_RESULTS,
    silver.silver_layer_counts: silver_sql.LAYER_COUNTS,
    silver.quarantine_summary: silver_sql.REJECTIONS_BY_REASON,
    silver.quarantine_breakdown: silver_sql.ROWS_PER_REASON,
    silver.validation_rule_outcomes: silver_sql.RULE_OUTCOMES,
    silver.quarantine_repair: silver_sql.REPAIR_OUTCOMES,
    stock.stock_levels_stream: stock_sql.STOCK_LEVELS,
    stock.stock_levels_merge: stock_sql.STOCK_WITH_OPENING,
    stock.low_stock_alerts: stock_sql.LOW_STOCK,
    stock.stock_by_product_warehouse: stock_sql.STOCK_BY_POSITION,
    stock.stock_ledger: stock_sql.LEDGER_ENTRIES,
    stock.daily_stock_snapshot: stock_sql.DAILY_BALANCES,
    stock.low_stock_episodes: stock_sql.LOW_STOCK_EPISODES,
    stock.stock_shortfall: stock_sql.SHORTFALLS,
    stock.stock_aging_fifo: stock_sql.REMAINING_RECEIPTS,
    stock.days_of_cover: stock_sql.DAYS_OF_COVER,
    stock.stock_turnover: stock_sql.TURNOVER,
    stock.movement_rollup: stock_sql.FLOW_ROLLUP,
    stock.late_arrival_restatement: stock_sql.RESTATED_DAYS,
    stock.movement_outliers: stock_sql.OUTLIER_MOVEMENTS,
    stock.transfer_reconciliation: stock_sql.RECONCILED_TRANSFERS,
    dimension.dim_product_seed: dimension_sql.SEED_VERSIONS,
    dimension.dim_product_seed_from_invoices: dimension_sql.SEED_VERSIONS_FROM_INVOICES,
    dimension.dim_product_upsert: dimension_sql.VERSIONS_AFTER_ONE_BATCH,
    dimension.dim_product_upsert_skip_stale: dimension_sql.VERSIONS_AFTER_FRESH_UPDATES,
    dimension.dim_product_stream: dimension_sql.VERSIONS_AFTER_WEEKLY_BATCHES,
    dimension.price_history_rebuild: dimension_sql.COMPLETE_HISTORY,
    dimension.dim_product_repair: dimension_sql.REPAIRED_VERSIONS,
    dimension.latest_price_per_product: dimension_sql.LATEST_PRICES,
    dimension.products_without_current_version: dimension_sql.MISSING_CURRENT_VERSION,
    dimension.dim_product_history_listing: dimension_sql.HISTORY_LISTING,
    dimension.dim_product_version_stats: dimension_sql.VERSION_STATS,
    dimension.dim_product_as_of: dimension_sql.PRICE_LIST_AS_OF,
    trade.movements_priced_as_of: trade_sql.PRICED_MOVEMENTS,
    trade.stock_valuation: trade_sql.WAREHOUSE_VALUES,
    trade.price_chain_audit: trade_sql.PRICE_DISCONTINUITIES,
    trade.price_elasticity: trade_sql.ELASTICITIES,
    trade.top_sellers_per_warehouse: trade_sql.TOP_SELLERS,
    trade.abc_classes: trade_sql.ABC_RANKING,
    quality.quality_suite_report: quality_sql.SUITE_REPORT,
    quality.check_column_rules: quality_sql.RULE_VIOLATIONS,
    quality.check_movement_types_known: quality_sql.UNKNOWN_MOVEMENT_TYPES,
    quality.check_restock_never_negative: quality_sql.NEGATIVE_RESTOCKS,
    quality.check_layer_reconciliation: quality_sql.DAILY_RECONCILIATION,
    quality.check_versions_no_overlap: quality_sql.OVERLAPPING_VERSIONS,
    quality.check_one_current_version: quality_sql.WRONG_CURRENT_COUNTS,
    quality.check_version_continuity: quality_sql.CONTINUITY_PROBLEMS,
    quality.check_unknown_references: quality_sql.UNKNOWN_IDS,
    quality.check_movement_signs: quality_sql.SIGN_PROBLEMS,
    feed.event_type_counts: feed_sql.ROWS_PER_EVENT_TYPE,
    feed.bronze_duplicate_check: feed_sql.DUPLICATE_TOTALS,
    feed.redelivery_report: feed_sql.REDELIVERIES,
    feed.offset_gap_audit: feed_sql.OFFSET_GAPS,
    feed.bronze_freshness: feed_sql.FRESHNESS,
    feed.partition_skew_report: feed_sql.PARTITION_SKEW,
    feed.payload_schema_drift: feed_sql.FIELD_TYPES,
    feed.watermark_delay_sizing: feed_sql.WATERMARK_DROPS,
    feed.bronze_column_profile: feed_sql.COLUMN_PROFILE,
    monitors.event_enrichment_stream: monitors_sql.ENRICHED_EVENTS,
    monitors.hourly_movements_stream: monitors_sql.HOURLY_FLOWS,
    monitors.low_stock_crossings_stream: monitors_sql.THRESHOLD_CROSSINGS,
    monitors.sales_after_price_change_stream: monitors_sql.SALES_AFTER_CHANGES,
    monitors.quarantine_rate_stream: monitors_sql.REJECTION_RATES,
    monitors.warehouse_feed_sessions_stream: monitors_sql.SENDING_SESSIONS,
    retail.reference_products: retail_sql.PRODUCT_LIST,
    retail.reference_warehouses: retail_sql.WAREHOUSE_LIST,
    retail.retail_clean_rows: retail_sql.CLEAN_LINES,
    retail.retail_cleaning_funnel: retail_sql.CLEANING_FUNNEL,
    retail.reference_catalog_diff: retail_sql.CATALOG_CHANGES,
    retail.product_alias_groups: retail_sql.ALIAS_GROUPS,
    end_to_end.all_layers_first_run: end_to_end_sql.FIRST_RUN_SUMMARY,
    end_to_end.all_layers_catch_up: end_to_end_sql.PRICED_STOCK_AFTER_CATCH_UP,
    end_to_end.all_layers_catalog: end_to_end_sql.CONTROL_TOTALS_AFTER_EACH_RUN,
    end_to_end.all_layers_gated_build: end_to_end_sql.FIRST_RUN_REPORT,
    end_to_end.all_layers_continuous: end_to_end_sql.PRICED_STOCK_WITH_ALERTS,
    drills.bronze_ingest_restart: drills_sql.MESSAGES_PER_PARTITION,
    drills.stock_levels_refresh: drills_sql.STOCK_AFTER_EACH_RUN,
    drills.dim_product_crash_recovery: drills_sql.VERSIONS_AFTER_TWO_BATCHES,
}

# Maps each dataset fixture to the Spark settings used to query it.
DATASETS = {"sample": {}, "awkward": DISTRIBUTED_SETTINGS, "empty": {}}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently in separate sessions, since a single query leaves most cores idle."""

    def run_query(query, dataset, folder):
        session = spark.newSession()
        with session_settings(
            session,
            DATASETS[dataset] | dict.fromkeys(SCHEMA_SETTINGS.values(), dataset),
        ):
            return query(session, folder).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(case["query"], case["dataset"]) for case in selected_params]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            case: pool.submit(run_query, *case, request.getfixturevalue(case[1]).folder)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("dataset", DATASETS)
def test_query_matches_reference_sql(request, results, dataset, query):
    expected = request.getfixturevalue(dataset).sql(SQL_BY_QUERY[query])
    assert expected.num_rows > 0 or dataset == "empty"
    assert_dataframes_equal(results[query, dataset].result(), expected)
