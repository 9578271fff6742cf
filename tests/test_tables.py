"""Tests for stored tables, the daily archive and scratch folders."""

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stockflow import folders, schemas
from stockflow.jobs.stock import merge_movements, get_or_create_stock_table
from stockflow.scratch import (
    is_broadcastable,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_root,
    materialize_if_large,
)
from stockflow.session import session_settings
from stockflow.sources.archive import DailyArchive
from stockflow.sources.tables import (
    BUCKETS_SETTING,
    KeyedTable,
    SchemaMismatchError,
    Table,
)
from tests.support import (
    at,
    bronze,
    events,
    create_dataframe,
    make_stock_movement,
    values,
)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), ["id"])


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_append_writes_int64_timestamps_and_no_event_id_dictionary_in_any_session(
    spark, tmp_path
):
    session = spark.newSession()
    original_conf = session.conf.getAll
    df = bronze(
        session, *(make_stock_movement(1, event_id="again") for _ in range(50))
    ).coalesce(1)
    Table(session, str(tmp_path), schemas.BRONZE).append(df)
    (path,) = get_parquet_mtimes(tmp_path)
    column_metadata = {
        chunk["path_in_schema"]: chunk
        for chunk in pq.read_metadata(path).row_group(0).to_dict()["columns"]
    }
    assert column_metadata["kafka_timestamp"]["physical_type"] == "INT64"
    assert (
        column_metadata["event_type"]["has_dictionary_page"]
        and not column_metadata["event_id"]["has_dictionary_page"]
    )
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("weeks", [3, 20])
def test_task_with_unsorted_rows_writes_one_file_per_weekly_partition(
    spark, tmp_path, weeks
):
    df = bronze(
        spark, *(make_stock_movement(i, at(weeks=i % weeks)) for i in range(60))
    ).coalesce(1)
    table = Table(spark, str(tmp_path), schemas.BRONZE)
    table.append(df)
    assert len(get_parquet_mtimes(tmp_path)) == len(table.partitions()) == weeks
    assert sorted(values(table.read(), "quantity_change")) == [(i,) for i in range(60)]


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, table):
    df = Table(spark, table.path, schemas.CLEAN).read()
    assert (df.schema, df.count()) == (schemas.CLEAN, 0)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_appends_are_partitioned_by_arrival_week(spark, layers):
    for day in (0, 6, 7):
        layers.bronze.append(bronze(spark, make_stock_movement(day, at(days=day))))
    partitions = sorted(
        folder.name for folder in Path(layers.bronze.path).rglob("*") if folder.is_dir()
    )
    assert partitions == ["arrival_week=2026-02-02", "arrival_week=2026-02-09"]
    assert values(layers.bronze.read(["2026-02-02"]), "quantity_change") == [(0,), (6,)]


def test_append_missing_completes_partial_append_idempotently(spark, layers):
    batch = [make_stock_movement(day, at(days=day)) for day in (0, 1, 7)]
    layers.bronze.append(bronze(spark, batch[1]))
    for _ in range(2):
        layers.bronze.append_missing(bronze(spark, *batch))
    assert values(layers.bronze.read(), "quantity_change") == [(0,), (1,), (7,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(1))
    failing_df = spark.range(0, 100, numPartitions=4).where(
        F.assert_true(F.col("id") < 99).isNull()
    )
    for write in (table.append, table.replace, table.upsert, table.rewrite):
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(failing_df)
    assert values(table.read()) == [(0,)]


def test_replace_overwrites_all_rows_when_reading_from_same_table(spark, table):
    table.replace(spark.range(100))
    table.replace(table.read().where("id = 7"))
    assert values(spark.read.parquet(table.path), "id") == [(7,)]


def test_append_enforces_stored_schema(spark, table):
    table.append(spark.sql("SELECT 1 AS id, 'a' AS nmae"))
    for columns in ("'b' AS name, 2 AS id", "2 AS id", "'2' AS id, 'b' AS nmae"):
        with pytest.raises(SchemaMismatchError):
            KeyedTable(spark, table.path, ["id"]).append(spark.sql(f"SELECT {columns}"))
    with pytest.raises(SchemaMismatchError):
        table.rename_column("nmae", "id")

    table.rename_column("nmae", "name")
    reopened = KeyedTable(spark, table.path, ["id"])
    reopened.append(spark.sql("SELECT 'b' AS name, 2 AS id"))
    assert (reopened.read().columns, values(reopened.read())) == (
        ["id", "name"],
        [(1, "a"), (2, "b")],
    )


def test_parquet_read_returns_latest_row_per_key_after_bucket_setting_changes(
    spark, table
):
    expected = {}
    for step, keys in enumerate(
        [["a", "b", None], ["a"], [None, ""], [], ["c", "a"], ["c"]]
    ):
        with session_settings(spark, {BUCKETS_SETTING: str(2 + step)}):
            table.upsert(
                spark.createDataFrame(
                    [(key, step) for key in keys], "id string, step int"
                )
            )
        expected.update(dict.fromkeys(keys, step))
        stored_rows = values(spark.read.parquet(table.path), "id", "step")
        assert sorted(stored_rows, key=str) == sorted(expected.items(), key=str)
    assert len(get_parquet_mtimes(table.path)) <= 2


def test_upsert_rewrites_only_affected_buckets(spark, table):
    with session_settings(spark, {BUCKETS_SETTING: "5"}):
        table.upsert(spark.range(100))
    original_mtimes = get_parquet_mtimes(table.path)
    table.upsert(spark.range(1))
    assert (
        len(get_parquet_mtimes(table.path)),
        len(original_mtimes.items() & get_parquet_mtimes(table.path).items()),
    ) == (5, 4)


def test_merge_is_idempotent_after_later_batches_or_partial_commit(spark, tmp_path):
    first_batch = [
        make_stock_movement(5, warehouse_country=None),
        make_stock_movement(7, product_id="other"),
    ]
    second_batch = [make_stock_movement(-2, warehouse_country=None)]
    for batch_id, batch in [
        (1, first_batch[:1]),
        (1, first_batch),
        (2, second_batch),
        (2, second_batch),
        (1, first_batch),
    ]:
        stock_table = get_or_create_stock_table(
            spark, str(tmp_path), create_dataframe(spark, schemas.STOCK_LEVELS, [])
        )
        merge_movements(stock_table, events(spark, *batch), batch_id)
    assert values(
        spark.read.parquet(str(tmp_path)), "quantity_on_hand", "movement_count"
    ) == [(3, 2), (7, 1)]


def test_archive_overwrites_only_reloaded_date_partition(spark, tmp_path):
    archive = DailyArchive(spark, str(tmp_path))
    monday = at(days=0).date()
    tuesday = at(days=1).date()
    archive.store(
        bronze(
            spark,
            make_stock_movement(1, at(hours=23.99)),
            make_stock_movement(2, at(days=1)),
            make_stock_movement(3, at(days=1)),
        )
    )
    monday_mtimes = get_parquet_mtimes(tmp_path / f"arrival_date={monday}")

    archive.store(bronze(spark, make_stock_movement(4, at(days=1))))
    assert (
        monday_mtimes
        and get_parquet_mtimes(tmp_path / f"arrival_date={monday}") == monday_mtimes
    )
    assert values(archive.read(), "arrival_date", "quantity_change") == [
        (monday, 1),
        (tuesday, 4),
    ]
    assert values(archive.read([tuesday, at(days=5).date()]), "quantity_change") == [
        (4,)
    ]


def test_materialize_writes_under_shared_root(spark):
    (file_path,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert get_shared_root(spark).removeprefix("file:") in file_path


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_root(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_root_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert get_shared_root(session) == get_shared_root(session)
    assert list(tmp_path.iterdir()) == [Path(get_shared_root(session))]


def test_only_dataframes_with_large_size_estimates_are_materialized(spark):
    small_df = spark.range(10)
    large_df = spark.range(5_000_000)
    assert materialize_if_large(small_df) is small_df
    assert not is_broadcastable(large_df.where("id < 10"))
    assert is_broadcastable(materialize_if_large(large_df.where("id < 10")))
    assert not is_broadcastable(
        large_df.join(large_df, "id").join(large_df, "id").join(large_df, "id")
    )


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    path_before = create_scratch_folder(spark, "test")
    with scratch_scope():
        path_inside = create_scratch_folder(spark, "test")
    path_after = create_scratch_folder(spark, "test")
    assert [
        folders.exists(spark, path) for path in (path_before, path_inside, path_after)
    ] == [True, False, True]
