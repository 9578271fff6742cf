import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import StructType

from stockflow.llm import queries
from stockflow.llm.page_archive import archive_pages, read_archived_pages
from stockflow.llm.warc_format import (
    WarcError,
    encode_record,
    encode_gzip_member,
    read_records,
)
from stockflow.llm.warc_source import WarcReader, read_warc, write_warc
from tests.llm.support import index_by_id, read_table_rows

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic crawl records that mimic the output of a third-party WARC writer.
WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\nX-Note: one\r\n two\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\nContent-Type: application/http\r\n"
    b"Content-Length: 40\r\n\r\nHTTP/1.1 404 Gone\r\nA: b\r\n\r\n\r\n\r\nWARC/1.0\r\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: https://b.example/\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("name", ["crawl.warc", "crawl.warc.gz"])
def test_reads_third_party_archives(spark, tmp_path, name):
    (tmp_path / name).write_bytes(
        b"".join(
            map(gzip.compress, WARC_RECORDS) if name.endswith("gz") else WARC_RECORDS
        )
    )
    rows = read_warc(spark, str(tmp_path / name)).collect()
    assert [
        (row.record_type, row.http_status, row.http_headers, row.payload)
        for row in rows
    ] == [
        ("warcinfo", None, None, b"info"),
        ("response", 404, {"a": "b"}, b"\r\n\r\nWARC/1.0\r"),
        ("resource", None, None, b""),
    ]
    assert rows[0].headers["x-note"] == "one two"


@pytest.mark.parametrize(
    ("condition", "types"),
    [
        (
            "record_type IN ('resource', 'warcinfo') AND content_length > 0",
            ["warcinfo"],
        ),
        ("NOT startswith(target_uri, 'https')", ["response"]),
        ("target_uri IS NULL", ["warcinfo"]),
        ("record_type NOT IN ('resource', NULL)", []),
        ("record_type != 'warcinfo' AND length(payload) = 0", ["resource"]),
    ],
)
def test_filter_pushdown_follows_sql_semantics(spark, tmp_path, condition, types):
    (tmp_path / "crawl.warc").write_bytes(b"".join(WARC_RECORDS))
    assert [
        row.record_type for row in read_warc(spark, str(tmp_path), condition).collect()
    ] == types


def test_dataframe_is_reusable_with_different_filters(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"".join(WARC_RECORDS))
    records_df = read_warc(spark, str(tmp_path))
    assert records_df.where("record_type = 'response'").count() == 1
    assert records_df.count() == 3
    union_df = records_df.where("record_type = 'response'").union(
        records_df.where("record_type = 'resource'")
    )
    assert [row.record_type for row in union_df.collect()] == ["response", "resource"]


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    # This synthetic record has a deliberately corrupt checksum, which only full decompression detects.
    corrupt_member = encode_gzip_member(
        encode_record({"WARC-Type": "resource"}, random.randbytes(9000)), 1
    )[:-8] + bytes(8)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member
        + encode_gzip_member(encode_record({"WARC-Type": "metadata"}, b"x"), 1)
    )
    assert read_warc(spark, str(tmp_path), payloads=False).count() == 2
    assert (
        read_warc(spark, str(tmp_path), "record_type = 'metadata'").first().payload
        == b"x"
    )
    with pytest.raises(PythonException, match="incorrect data check"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "content",
    [
        WARC_RECORDS[1][:-10],
        encode_gzip_member(WARC_RECORDS[1], 1)[:-10],
        b"not an archive",
    ],
)
def test_truncated_or_invalid_archive_raises(content):
    with pytest.raises(WarcError):
        list(read_records(io.BytesIO(content)))


@pytest.mark.parametrize("level", [None, 0, 6])
def test_writer_rolls_files_and_reader_coalesces_them_ignoring_failed_attempts(
    spark, tmp_path, level
):
    input_rows = [({"WARC-Type": "resource"}, bytes([i]) * 50) for i in range(6)] + [
        (None, None)
    ]
    records_df = spark.createDataFrame(
        input_rows, "headers map<string, string>, block binary"
    ).coalesce(1)
    write_warc(records_df, str(tmp_path), gzip_level=level, file_bytes=1)
    contents = [file.read_bytes() for file in tmp_path.iterdir()]
    assert [
        (content if level is None else gzip.decompress(content))[:8]
        for content in contents
    ] == [b"WARC/1.1"] * 7
    (tmp_path / "_lost.warc").write_bytes(WARC_RECORDS[0])
    payloads = [row.payload for row in read_warc(spark, str(tmp_path)).collect()]
    assert sorted(payloads) == sorted(block or b"" for _, block in input_rows)
    assert [
        len(WarcReader(str(tmp_path), StructType(), size).partitions())
        for size in (1, 1 << 20)
    ] == [7, 1]


@pytest.mark.parametrize(
    ("smallest", "revisits"), [(0, {3: 2, 9: 4, 7: 4, 6: 5}), (2, {9: 4, 7: 4})]
)
def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, distributed, tmp_path, smallest, revisits
):
    edge_case_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    html_by_id = {
        2: None,
        3: "",
        9: edge_case_html,
        4: edge_case_html,
        7: edge_case_html,
        5: "x",
        6: "x",
        8: "<p>" * 2_000_000,
    }
    pages_df = spark.createDataFrame(
        [
            (page_id, "http://x.example/\r\nA: b", html)
            for page_id, html in html_by_id.items()
        ],
        PAGES_SCHEMA,
    )
    archive_pages(
        pages_df.selectExpr("*", "1 payload", "2 first"), str(tmp_path), smallest
    )
    record_metadata = {
        page_id: (
            "revisit" if page_id in revisits else "response",
            revisits.get(page_id),
        )
        for page_id in html_by_id
    }
    expected = {
        page_id: (
            page_id,
            *payload_length_and_digest(html),
            *record_metadata[page_id],
            "http://x.example/%0D%0AA: b",
        )
        for page_id, html in html_by_id.items()
    }
    assert index_by_id(read_archived_pages(spark, str(tmp_path)), "page_id") == expected


def test_handles_null_and_duplicate_ids(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(page_id, None, "same") for page_id in (None, 1, 1, 2, 2)], PAGES_SCHEMA
    )
    archive_pages(pages_df, str(tmp_path))
    rows = (
        read_archived_pages(spark, str(tmp_path))
        .orderBy("page_id")
        .select("page_id", "refers_to", "url")
        .collect()
    )
    assert rows == [
        (*ids, "about:blank")
        for ids in [(None, None), (1, None), (1, None), (2, 1), (2, 1)]
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "new"))
    assert read_archived_pages(spark, str(tmp_path / "new")).collect() == []


def test_archive_round_trip_query_preserves_sample_pages(spark, sample):
    rows_by_id = index_by_id(
        queries.archive_round_trip(spark, sample.folder), "page_id"
    )
    expected = {
        page["page_id"]: (*payload_length_and_digest(page["html"]), page["url"])
        for page in read_table_rows(sample, "pages")
    }
    assert {
        page_id: (row.payload_bytes, row.payload_digest, row.url)
        for page_id, row in rows_by_id.items()
    } == expected
