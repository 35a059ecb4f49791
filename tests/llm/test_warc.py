import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException

from millgauge.llm import queries
from millgauge.llm.statements import REVISITS_SQL
from millgauge.llm.warc import (
    build_warc_records,
    read_archives,
    resolve_revisits,
    write_archives,
)
from millgauge.llm.warc_records import format_record, parse_records
from tests.helpers import assert_same_rows, connect_duckdb, rows, write_tables
from tests.llm.samples import documents, sort_records, prose, collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 4


def test_query_matches_reference_sql(spark, data_dir, sql, tmp_path):
    assert_same_rows(rows(queries.warc_round_trip(spark, data_dir)), sql(REVISITS_SQL))
    payloads = [
        "x" * 99,
        "é" * 50,
        None,
        "",
        WARC_LIKE_PAYLOAD,
        prose(1, 50),
        WARC_LIKE_PAYLOAD,
        WARC_LIKE_PAYLOAD,
    ] * 40
    pages = [
        {"page_id": 500 - i, "url": f"http://a/{i}", "html": html}
        for i, html in enumerate(payloads)
    ]
    input_dir = write_tables(tmp_path, data_dir, pages=pages)
    expected = connect_duckdb(input_dir)(REVISITS_SQL)
    assert sum(row["record_type"] == "revisit" for row in expected) == 197
    assert_same_rows(rows(queries.warc_round_trip(spark, input_dir)), expected)


def test_edge_case_pages_round_trip_byte_for_byte(spark, tmp_path):
    pages = [
        (None, "http://a/no-id", WARC_LIKE_PAYLOAD),
        (2, "http://a/é b\r\nWARC-Type: forged", WARC_LIKE_PAYLOAD),
        *[(1, None, WARC_LIKE_PAYLOAD)] * 2,
        (3, "", None),
        (4, "http://a/large", "0123456789" * 2_000_000),
    ]
    write_archives(
        build_warc_records(documents(spark, pages, PAGE_SCHEMA)),
        f"{tmp_path}/crawl",
        records_per_file=1,
    )
    actual = resolve_revisits(read_archives(spark, f"{tmp_path}/crawl")).collect()
    assert sort_records(
        (row.page_id, row.record_type, bytes(row.original.payload)) for row in actual
    ) == sort_records(
        (
            page_id and str(page_id),
            "revisit" if page_id in (None, 2) else "response",
            (html or "").encode(),
        )
        for page_id, _, html in pages
    )
    assert "http://a/%C3%A9%20b%0D%0AWARC-Type:%20forged" in {row.url for row in actual}


def test_writes_one_standard_record_per_gzip_member(spark, tmp_path):
    pages_df = documents(
        spark,
        [(1, "http://a/1", WARC_LIKE_PAYLOAD), (2, "http://a/2", WARC_LIKE_PAYLOAD)],
        PAGE_SCHEMA,
    )
    records_df = (
        build_warc_records(pages_df, date=datetime(2025, 1, 2, tzinfo=UTC))
        .repartition(1)
        .sortWithinPartitions("url")
    )
    write_archives(records_df, f"{tmp_path}/crawl")
    (file,) = tmp_path.glob("crawl/*.warc.gz")
    decompressor = zlib.decompressobj(31)
    response = decompressor.decompress(file.read_bytes()).decode()
    revisit = gzip.decompress(decompressor.unused_data).decode()
    assert response.startswith(
        "WARC/1.1\r\nWARC-Type: response\r\n"
    ) and response.endswith(WARC_LIKE_PAYLOAD + "\r\n\r\n")
    assert WARC_LIKE_PAYLOAD not in revisit and {
        "WARC-Type: revisit",
        "WARC-Date: 2025-01-02T00:00:00Z",
        "WARC-Refers-To-Target-URI: http://a/1",
        response.split("\r\n")[2].replace("Record-ID", "Refers-To"),
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(WARC_LIKE_PAYLOAD.encode()).hexdigest()}",
    } <= set(revisit.split("\r\n"))
    with pytest.raises(AnalysisException):
        write_archives(records_df, f"{tmp_path}/crawl")


def test_third_party_revisits_are_resolved_by_digest(spark, tmp_path):
    records = [("response", "sha1:A"), ("revisit", "sha1:A"), ("revisit", "sha1:LOST")]
    headers = [
        {"warc-type": record_type, "WARC-Payload-Digest": digest}
        for record_type, digest in records
    ]
    serialized = [
        format_record(header, b"body", header["warc-type"] == "response")
        for header in headers
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(serialized))
    actual = collect_sorted_tuples(
        resolve_revisits(read_archives(spark, str(tmp_path))),
        "payload_digest",
        "original.payload",
    )
    assert actual == [("sha1:A", b"body"), ("sha1:A", b"body"), ("sha1:LOST", None)]


def test_truncated_archive_raises():
    # The record is deliberately truncated.
    with pytest.raises(ValueError):
        list(
            parse_records(
                format_record({"WARC-Type": "response"}, b"payload", True)[:-6]
            )
        )


def test_empty_input_returns_no_records(spark, data_dir, tmp_path):
    assert queries.warc_round_trip(
        spark, write_tables(tmp_path, data_dir, pages=[])
    ).isEmpty()
