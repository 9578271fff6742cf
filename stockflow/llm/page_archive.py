"""Write web pages to WARC archives with payload deduplication, and list the archived records."""

from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.frames import settle
from stockflow.llm.warc_source import read_warc, write_warc

PAGE_ID_HEADER = "Stockflow-Page-ID"

# Profile URI defined by the WARC standard for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Append one WARC record per (page_id, url, html) row to the archives in `folder`. Other columns are ignored.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the smallest id is written as a
    response and the rest as revisits of it. All records are dated `captured_at`, which defaults to now.
    A null html is treated as empty, a null url becomes about:blank, and a page with a null id is always
    a response. Duplicate rows each get a record with the same record id, and rows tied for the smallest
    id are all responses. Pages are never split across records. Empty input produces an empty folder.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.coalesce("url", F.lit("about:blank"))
    rows = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    rows = rows.withColumn(
        "record_id", _uuid_urn(F.concat_ws(" ", "page_id", "sha1", "url"))
    )

    eligible = rows.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    # Deduplicate on SHA-256, because SHA-1 is vulnerable to collision attacks.
    content_hash = F.unhex(F.sha2("payload", 256)).alias("content")
    groups = eligible.groupBy(content_hash).agg(
        F.min(F.struct("page_id", "record_id", "url")).alias("first"), F.count("*")
    )
    duplicate_groups = settle(
        groups.toDF("content", "first", "pages").where(F.col("pages") > 1)
    )
    rows = rows.select("*", content_hash).join(duplicate_groups, "content", "left")

    is_revisit = F.coalesce(F.col("page_id") > F.col("first.page_id"), F.lit(False))
    warc_date = F.lit(
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("first.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    records = rows.select(
        F.create_map(
            *chain.from_iterable(
                (F.lit(name), value) for name, value in headers.items()
            )
        ).alias("headers"),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )
    write_warc(records, folder)


def read_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to, url) for each response and revisit.

    The size and digest (base32 SHA-1) are recomputed from the stored payload. A revisit takes them from
    the response it references, whose page id is `refers_to`, or has nulls if that response is missing.
    """
    page_id = F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long")
    page_columns = [page_id.alias("page_id"), F.col("target_uri").alias("url")]
    responses = read_warc(spark, folder, F.col("record_type") == "response")
    payload_columns = [
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
    ]
    responses = settle(
        responses.select(*page_columns, "record_type", "record_id", *payload_columns)
    )
    revisits = read_warc(
        spark, folder, F.col("record_type") == "revisit", payloads=False
    )
    revisits = settle(
        revisits.select(
            *page_columns, "record_type", F.col("refers_to").alias("record_id")
        )
    )

    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), "payload_bytes", "sha1"
    )
    originals = originals.join(revisits.select("record_id").distinct(), "record_id")
    originals = settle(originals.dropDuplicates(["record_id"]))
    records = responses.unionByName(
        revisits.join(originals, "record_id", "left"), allowMissingColumns=True
    )
    digest = _hex_to_base32(F.col("sha1")).alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to", "url"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-character hex digest to RFC 4648 base32."""
    digits = F.concat(
        *(
            F.lpad(F.conv(sha1.substr(start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        )
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _uuid_urn(name: Column) -> Column:
    """Build a deterministic, name-based UUID URN so that task retries produce the same record id."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
