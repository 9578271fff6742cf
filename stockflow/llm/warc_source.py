"""Spark data source `warc` for reading and writing WARC files on any file system supported by pyarrow.

The reader parses each record's headers first and evaluates the pushed-down predicates against them. The
content block is decompressed and parsed only if the record matches and payloads are requested.
"""

import io
import operator
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockflow.llm.shipping import prepare_workers
from stockflow.llm.warc_format import (
    WarcRecord,
    encode_record,
    encode_gzip_member,
    read_records,
    parse_http_message,
)

# Columns read directly from the record headers. Predicates on these are pushed down.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_OTHER_HEADER_FIELDS = "content_length long, headers map<string, string>, file string"
_BLOCK_FIELDS = "http_status int, http_headers map<string, string>, payload binary"

_COMPARISON_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed: value in allowed
    or (None if None in allowed else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    partition_bytes: int = 32 << 20,
) -> DataFrame:
    """Read records matching `where` from one archive, or from all `.warc` and `.warc.gz` files under a folder.

    Returns the `HEADER_COLUMNS` plus `content_length`, `headers` (all headers, keyed by lowercase
    name) and `file`. Setting `payloads` adds `http_status`, `http_headers` and `payload` (the HTTP
    body, or the whole block for non-HTTP records). Small files are packed into partitions of up to
    `partition_bytes`. A corrupt archive fails the read. Header predicates in `where` are pushed down.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    _register(spark)
    records = spark.read.load(
        path, WarcDataSource.name(), payloads=payloads, partitionBytes=partition_bytes
    )
    # Spark caches pushed-down filters on the loaded source, so they would leak into other queries on this
    # DataFrame. A filter that Spark treats as nondeterministic blocks pushdown of any later filters.
    return records.where(where).where(F.spark_partition_id() >= 0)


def write_warc(
    records: DataFrame,
    folder: str,
    gzip_level: int | None = 1,
    file_bytes: int = 1 << 30,
) -> None:
    """Append rows with a `headers` map and a binary `block` to a folder, as archives of about `file_bytes` each.

    Nulls in either column are treated as empty, and `gzip_level=None` disables compression. Files stay hidden
    until the job commits, so lost executors and repeated task attempts do not produce duplicate records.
    """
    _register(records.sparkSession)
    options = (
        {"fileBytes": file_bytes}
        if gzip_level is None
        else {"fileBytes": file_bytes, "gzipLevel": gzip_level}
    )
    records.select("headers", "block").write.save(
        folder, WarcDataSource.name(), "append", **options
    )


class WarcDataSource(datasource.DataSource):
    """Data source used by `read_warc` and `write_warc`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        fields = [*(f"{name} string" for name in HEADER_COLUMNS), _OTHER_HEADER_FIELDS]
        return ", ".join(
            [*fields, _BLOCK_FIELDS]
            if self.options.get("payloads", "true") == "true"
            else fields
        )

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            schema,
            int(self.options.get("partitionBytes", 32 << 20)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to a folder")
        level = self.options.get("gzipLevel")
        return WarcWriter(
            self.options["path"],
            level and int(level),
            int(self.options.get("fileBytes", 1 << 30)),
        )


class WarcReader(datasource.DataSourceReader):
    """Packs whole files into input partitions and reads the records that match the pushed-down filters."""

    def __init__(self, path: str, schema: StructType, partition_bytes: int):
        self.path = path
        self.partition_bytes = partition_bytes
        self.schema = to_arrow_schema(schema)
        self.filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self.filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[datasource.InputPartition]:
        file_groups, group_bytes = [[]], 0
        for file in _list_archives(self.path):
            if file_groups[-1] and group_bytes + file.size > self.partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [datasource.InputPartition(files) for files in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, file_path: str) -> Iterator[dict]:
        needs_block = not {"http_status", "http_headers", "payload"}.isdisjoint(
            self.schema.names
        )
        with io.BufferedReader(
            _resolve_filesystem(self.path)[0].open_input_file(file_path), 1 << 16
        ) as stream:
            for record in read_records(stream):
                row = {
                    column: record.headers.get(header)
                    for column, header in HEADER_COLUMNS.items()
                }
                row.update(
                    content_length=int(record.headers["content-length"]),
                    headers=record.headers,
                    file=file_path,
                )
                if all(_evaluate_filter(predicate, row) for predicate in self.filters):
                    yield row | _parse_block_columns(record) if needs_block else row


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Stages each task attempt's output in hidden files and publishes those of successful attempts on commit."""

    def __init__(self, folder: str, gzip_level: int | None, file_bytes: int):
        self.folder = folder
        self.gzip_level = gzip_level
        self.file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, folder = _resolve_filesystem(self.folder)
        filesystem.create_dir(folder)
        records, names = self._encoded(iterator), []
        for first_record in records:
            names.append(
                uuid.uuid4().hex + (".warc" if self.gzip_level is None else ".warc.gz")
            )
            with filesystem.open_output_stream(
                f"{folder}/_{names[-1]}", compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, folder = _resolve_filesystem(self.folder)
        filesystem.create_dir(folder)
        for name in _get_written_file_names(messages):
            filesystem.move(f"{folder}/_{name}", f"{folder}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, folder = _resolve_filesystem(self.folder)
        for name in _get_written_file_names(messages):
            filesystem.delete_file(f"{folder}/_{name}")

    def _encoded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for headers, block in zip(batch["headers"].to_pandas(), batch["block"]):
                record = encode_record(dict(headers or ()), block.as_py() or b"")
                yield (
                    record
                    if self.gzip_level is None
                    else encode_gzip_member(record, self.gzip_level)
                )


def _register(spark: SparkSession) -> None:
    prepare_workers(spark)
    spark.dataSource.register(WarcDataSource)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        path.rstrip("/") if ":/" in path else posixpath.abspath(path)
    )


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = _resolve_filesystem(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]

    def is_archive(file: fs.FileInfo) -> bool:
        is_hidden = any(
            name.startswith(("_", "."))
            for name in posixpath.relpath(file.path, root).split("/")
        )
        return (
            file.is_file and file.path.endswith((".warc", ".warc.gz")) and not is_hidden
        )

    files = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    return sorted(filter(is_archive, files), key=operator.attrgetter("path"))


def _get_written_file_names(messages: list[_WarcCommitMessage | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _parse_block_columns(record: WarcRecord) -> dict:
    block = record.read_block()
    is_http = (
        record.headers.get("content-type", "").lower().startswith("application/http")
    )
    return dict(
        zip(
            ("http_status", "http_headers", "payload"),
            parse_http_message(block) if is_http else (None, None, block),
        )
    )


def _is_header_filter(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_filter(predicate.child)
    is_supported = type(predicate) in (
        *_COMPARISON_OPERATORS,
        datasource.IsNull,
        datasource.IsNotNull,
    )
    return is_supported and ".".join(predicate.attribute) in (
        *HEADER_COLUMNS,
        "content_length",
    )


def _evaluate_filter(predicate: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter against a row using SQL three-valued logic."""
    if isinstance(predicate, datasource.Not):
        result = _evaluate_filter(predicate.child, row)
        return None if result is None else not result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    return (
        None
        if value is None
        else _COMPARISON_OPERATORS[type(predicate)](value, predicate.value)
    )
