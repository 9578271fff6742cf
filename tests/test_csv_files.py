"""Tests for reading and writing product files and workbook sheets as CSV. Malformed lines are synthetic."""

import logging
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from stockflow import schemas
from stockflow.jobs.lists import export_products, export_warehouses
from stockflow.sources.csv_files import (
    read_product_file,
    read_sheets,
    read_warehouse_file,
    get_sheet_folder,
    write_csv,
)
from tests.support import (
    assert_dataframes_equal,
    at,
    create_dataframe,
    make_invoice_line,
    values,
)

EDGE_CASE_STRINGS = [
    " padded ",
    " ",
    'HOE, 9" WIDE',
    '"',
    "ends in \\",
    '\\"',
    "#1",
    "竹",
    "null",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
]


def test_malformed_quoting_does_not_affect_other_lines(spark, tmp_path):
    path = tmp_path / "products.csv"
    lines = [
        "StockCode,description,unit_price",
        '1,"never closed,2',
        "",
        "\t",
        '2," A, ""B""\\",1.50',
        "3,C,2d",
        "",
    ]
    path.write_text("\r\n".join(lines))
    products_df = read_product_file(spark, str(path))
    assert values(products_df, "product_id", "unit_price") == [
        ("1", None),
        ("2", 1.5),
        ("3", None),
    ]
    assert (' A, "B"\\',) in values(products_df, "product_description")


def test_product_and_warehouse_exports_round_trip(spark, tmp_path, caplog):
    invoice_lines_df = create_dataframe(
        spark,
        schemas.INVOICE_LINES,
        [
            make_invoice_line("100000", 1.0, ' HOE, 9" A\\B '),
            make_invoice_line("100000", 2.5, "LATER"),
            make_invoice_line("99999", 1e8, country="Ålv, North"),
            make_invoice_line("10000A"),
            make_invoice_line("FREIGHT"),
        ],
    )
    with caplog.at_level(logging.INFO, "stockflow"):
        products_df = export_products(
            invoice_lines_df, str(tmp_path / "products"), size=2
        )
    warehouses_df = export_warehouses(invoice_lines_df, str(tmp_path / "warehouses"))

    assert "5 invoice lines read, 4 left" in caplog.text
    assert values(products_df) == [
        ("100000", ' HOE, 9" A\\B ', 1.75),
        ("99999", "RAKE", 1e8),
    ]
    assert values(
        read_product_file(spark, str(tmp_path / "products")).drop("line_no")
    ) == values(products_df)
    assert values(warehouses_df) == [("WH-01", "Northland"), ("WH-02", "Ålv, North")]
    assert_dataframes_equal(
        read_warehouse_file(spark, str(tmp_path / "warehouses")), warehouses_df
    )
    headers = {path.read_text().splitlines()[0] for path in tmp_path.rglob("*.csv")}
    assert headers == {"StockCode,description,unit_price", "warehouse_id,country"}


def test_write_csv_raises_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException):
        write_csv(spark.range(1), str(tmp_path))


def test_sheet_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [
        make_invoice_line("10001", 0.1 + 0.2, text, invoice_date=at(microseconds=1))
        for text in EDGE_CASE_STRINGS
    ]
    invoice_lines_df = create_dataframe(spark, schemas.INVOICE_LINES, rows)
    reordered_df = invoice_lines_df.select(
        "description", *invoice_lines_df.drop("description", "sheet_name").columns
    )
    write_csv(reordered_df.repartition(2), get_sheet_folder(str(tmp_path), "FY 2024"))
    assert_dataframes_equal(read_sheets(spark, str(tmp_path)), invoice_lines_df)


def test_sheet_columns_are_resolved_by_trimmed_name(spark, tmp_path):
    for sheet, text in {
        "one": " row_id , price \n1,2.5\n",
        "two/2": "remark,country ,row_id\r\nx,Ålv,2\r\n",
    }.items():
        folder = Path(get_sheet_folder(str(tmp_path), sheet))
        folder.mkdir()
        (folder / "part.csv").write_text(text, encoding="utf-8")
    actual = values(
        read_sheets(spark, str(tmp_path)), "row_id", "sheet_name", "price", "country"
    )
    assert actual == [(1, "one", 2.5, None), (2, "two/2", None, "Ålv")]


def test_missing_workbook_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_sheets(spark, str(tmp_path / "mistyped"))
