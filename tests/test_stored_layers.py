"""Tests for reports and monitors that read the stored layers instead of a folder of input tables."""

from pathlib import Path

import pytest

from stockflow.cli import main
from stockflow.functions import rules
from stockflow.layers import Layers
from stockflow.plans import (
    dimension,
    monitors_sql,
    quality,
    quality_sql,
    retail,
    stock,
    stock_sql,
)
from stockflow.plans.inputs import (
    PRODUCT_FILE_SETTING,
    WAREHOUSE_FILE_SETTING,
    WORKBOOK_SETTING,
    Inputs,
)
from stockflow.plans.monitors import get_stored_monitor
from stockflow.session import session_settings
from stockflow.sources.csv_files import get_sheet_folder
from tests.support import (
    assert_dataframes_equal,
    at,
    bronze,
    make_stock_movement,
    values,
)


@pytest.fixture(scope="module")
def root(spark, awkward, tmp_path_factory):
    layers = Layers(spark, str(tmp_path_factory.mktemp("layers")))
    layers.bronze.append(Inputs(spark, awkward.folder).bronze())
    layers.catch_up()
    return layers.root


def test_reports_on_stored_layers_match_reference_sql(spark, root, awkward):
    assert_dataframes_equal(
        stock.stock_ledger(spark, root), awkward.sql(stock_sql.LEDGER_ENTRIES)
    )
    assert_dataframes_equal(
        quality.check_layer_reconciliation(spark, root),
        awkward.sql(quality_sql.DAILY_RECONCILIATION),
    )


def test_report_on_stored_layers_reuses_clean_table(spark, root):
    input_files = stock.movement_rollup(spark, root).inputFiles()
    assert input_files and all(
        f"{root}/build-0001/clean/" in path for path in input_files
    )


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("hourly_flows", monitors_sql.HOURLY_FLOWS),
        ("feed_sessions", monitors_sql.SENDING_SESSIONS),
    ],
    ids=["on the clean table", "on the raw table"],
)
def test_monitor_on_stored_layers_matches_reference_sql(
    spark, root, awkward, name, statement
):
    assert_dataframes_equal(
        get_stored_monitor(spark, root, name).refresh(), awkward.sql(statement)
    )


def test_monitor_resumes_between_runs_and_resets_after_rebuild(
    spark, layers, monkeypatch
):
    def refresh_alerts():
        assert main(["monitor", layers.root, "alert_log"]) == 0
        return values(
            get_stored_monitor(spark, layers.root, "alert_log").table.read(),
            "balance",
            "alert",
        )

    layers.bronze.append(bronze(spark, make_stock_movement(4)))
    layers.catch_up()
    assert refresh_alerts() == [(4, "raised")]

    layers.bronze.append(bronze(spark, make_stock_movement(9000, at(hours=1))))
    layers.catch_up()
    assert refresh_alerts() == [(4, "raised"), (9004, "cleared")]

    monkeypatch.setitem(rules.VALIDATION_RULES, "implausible", "quantity_change > 1000")
    layers.rebuild()
    assert refresh_alerts() == [(4, "raised")]


def test_reference_files_are_read_from_configured_paths(spark, root, tmp_path):
    sheet_folder = Path(get_sheet_folder(str(tmp_path), "FY 2024"))
    sheet_folder.mkdir()
    (sheet_folder / "lines.csv").write_text(
        "stock_code,description,price,country\n10001,RAKE,2.5,Ålv\n", encoding="utf-8"
    )
    (tmp_path / "products.csv").write_text(
        "StockCode,description,unit_price\n10001,RAKE,1.5\n"
    )
    (tmp_path / "warehouses.csv").write_text(
        "warehouse_id,country\nWH-01,Northland\nWH-02,Twinland\n"
    )
    path_settings = {
        PRODUCT_FILE_SETTING: str(tmp_path / "products.csv"),
        WAREHOUSE_FILE_SETTING: str(tmp_path / "warehouses.csv"),
        WORKBOOK_SETTING: str(tmp_path),
    }
    with session_settings(spark, path_settings):
        assert values(dimension.dim_product_seed(spark, root), "unit_price") == [(1.5,)]
        assert values(retail.reference_warehouses(spark, root)) == [("WH-01", "Ålv")]
        unknown_warehouses_df = quality.check_unknown_references(spark, root).where(
            "column_name = 'warehouse_id'"
        )
        assert values(unknown_warehouses_df, "unknown_value") == [("",), ("wh-01",)]
