"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stockflow import schemas
from stockflow.cli import main
from stockflow.layers import Layers
from stockflow.session import session_settings
from stockflow.sources.csv_files import get_sheet_folder, write_csv
from stockflow.sources.topics import FolderTopic
from tests.support import (
    at,
    bronze,
    create_dataframe,
    make_invoice_line,
    messages,
    make_stock_movement,
    make_price_update,
    values,
    make_product_version,
    versions,
)


@pytest.fixture
def folder(spark, tmp_path):
    """Yield a temporary directory configured to hold the source and destination topics."""
    topic_settings = {
        f"spark.stockflow.{role}.folder": str(tmp_path / role)
        for role in ("source", "destination")
    }
    with session_settings(spark, topic_settings):
        yield str(tmp_path)


def test_pipeline_runs_from_ingestion_through_archive_and_replay(spark, folder):
    root = f"{folder}/layers"
    invoice_lines_df = create_dataframe(
        spark, schemas.INVOICE_LINES, [make_invoice_line("10001")]
    )
    write_csv(
        invoice_lines_df.drop("sheet_name"),
        get_sheet_folder(f"{folder}/workbook", "FY 2024"),
    )
    source_events = (
        make_stock_movement(20),
        make_stock_movement(5, at(days=1), warehouse_id=None),
        make_price_update(2.0),
    )
    FolderTopic(f"{folder}/source").publish(messages(spark, *source_events))

    assert main(["lists", f"{folder}/workbook", f"{folder}/lists"]) == 0
    assert main(["run", root, "--products", f"{folder}/lists/products"]) == 0
    assert main(["repair", root, f"{folder}/lists/warehouses"]) == 0
    assert values(Layers(spark, root).stock_levels.read(), "quantity_on_hand") == [
        (25,)
    ]
    assert values(Layers(spark, root).dim_product.read(), "unit_price") == [
        (1.0,),
        (2.0,),
    ]

    assert main(["archive", root, f"{folder}/archive"]) == 0
    assert main(["replay", f"{folder}/archive", "--day", "2026-02-03"]) == 0
    replayed_df = spark.read.parquet(f"{folder}/destination", recursiveFileLookup=True)
    assert values(replayed_df, "kafka_offset") == [(source_events[1]["kafka_offset"],)]
    assert main(["check", root]) == 0


def test_failed_check_sets_exit_status(spark, layers, folder, capsys):
    topic = FolderTopic(f"{folder}/source")
    topic.publish(messages(spark, make_stock_movement(1, movement_type="WRITE_OFF")))
    for command, status in [("run", 1), ("load", 0), ("check", 1)]:
        assert main([command, layers.root]) == status
        assert capsys.readouterr().out.count("FAIL") == status
    assert values(layers.stock_levels.read(), "quantity_on_hand") == [(1,)]


@pytest.mark.parametrize(
    ("command", "more"), [("check", []), ("monitor", ["alert_log"]), ("replay", [])]
)
def test_missing_root_raises(folder, command, more):
    with pytest.raises(FileNotFoundError):
        main([command, f"{folder}/mistyped", *more])


def test_missing_source_raises(layers, folder):
    with pytest.raises(FileNotFoundError, match=f"{folder}/source"):
        main(["run", layers.root])


def test_follow_propagates_streaming_query_failure(spark, layers, folder):
    Path(folder, "source").mkdir()
    # Simulate a corrupt source file that is not valid Parquet.
    Path(folder, "source", "broken.parquet").write_text("cut off")
    with pytest.raises(StreamingQueryException, match="broken.parquet"):
        main(["follow", layers.root, "--every", "0.1"])
    assert not spark.streams.active


def test_sql_resolves_tables_and_marts_by_name(spark, layers, folder):
    layers.bronze.append(bronze(spark, make_stock_movement(4), make_price_update(2.5)))
    layers.catch_up()
    statement = "SELECT quantity_on_hand, unit_price FROM gold.low_stock_alerts NATURAL JOIN gold.dim_product"
    assert main(["sql", layers.root, statement, "--output", f"{folder}/result"]) == 0
    assert values(spark.read.parquet(f"{folder}/result")) == [(4, 2.5)]


def test_corrupt_product_history_is_repaired_and_rebuilt(
    spark, layers, tmp_path, capsys
):
    layers.bronze.append(
        bronze(spark, make_price_update(2.0), make_price_update(3.0, at(hours=1)))
    )
    layers.catch_up(
        starting_versions=versions(spark, make_product_version(1.0, end=at(days=5)))
    )
    assert main(["check", layers.root]) == 1
    assert main(["mend", layers.root]) == 0
    assert main(["check", layers.root]) == 0
    assert values(layers.dim_product.read(), "unit_price") == [(1.0,), (3.0,)]

    products_path = tmp_path / "products.csv"
    products_path.write_text("StockCode,description,unit_price\n10001,RAKE,1.5\n")
    assert main(["reprice", layers.root, str(products_path)]) == 0
    assert values(layers.dim_product.read(), "unit_price") == [(1.5,), (2.0,), (3.0,)]

    assert main(["rebuild", layers.root]) == main(["status", layers.root]) == 0
    assert capsys.readouterr().out.count(f"superseded: {layers.root}/build-0001") == 1
    assert values(spark.table("gold.dim_product"), "unit_price") == [
        (1.5,),
        (2.0,),
        (3.0,),
    ]


def test_named_query_writes_output(spark, sample, folder):
    assert (
        main(
            [
                "query",
                "reference_warehouses",
                sample.folder,
                "--output",
                f"{folder}/result",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{folder}/result").count() == 8


def test_query_accepts_as_of_timestamp_where_supported(spark, layers, folder):
    layers.bronze.append(bronze(spark, make_price_update(2.0, at(hours=12))))
    layers.catch_up(starting_versions=versions(spark, make_product_version(1.0)))
    for price, as_of in {
        1.0: "2026-02-02T12:30+01:00",
        2.0: "2026-02-02T12:30",
    }.items():
        assert (
            main(
                [
                    "query",
                    "dim_product_as_of",
                    layers.root,
                    "--at",
                    as_of,
                    "--output",
                    f"{folder}/{price}",
                ]
            )
            == 0
        )
        assert values(spark.read.parquet(f"{folder}/{price}"), "unit_price") == [
            (price,)
        ]
    with pytest.raises(ValueError, match="stock_ledger"):
        main(["query", "stock_ledger", layers.root, "--at", "2026-02-02"])


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "stock_ledger: The stock card" in capsys.readouterr().out
