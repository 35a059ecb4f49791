"""Deduplicated WARC archives: each payload is stored once, and later captures become revisit records.

The original capture is chosen from headers alone, grouped by payload digest. Archives are read and written through
Spark's built-in file sources, so any storage backend works and retried tasks leave no orphaned files.
"""

import gzip
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.llm.frames import column, text_or_empty
from millgauge.llm.warc_records import (
    PAGE_ID_FIELD,
    REVISIT_PROFILE,
    format_record,
    parse_records,
)
from millgauge.operators.groups import join_lookup, measured
from millgauge.session import run_concurrently
from millgauge.sources.filesystem import glob_paths, rename

# Maps each column of a records DataFrame to its WARC header field.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": PAGE_ID_FIELD,
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to_record": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_RECORDS_PER_BATCH = 256


def build_warc_records(
    pages: DataFrame,
    min_bytes: int = 100,
    date: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Build one WARC record per row of ``pages`` for ``write_archives``, with new headers dated ``date`` (default: now).

    Among pages sharing a payload of at least ``min_bytes``, the one with the smallest id becomes the ``response`` and
    the rest become ``revisit`` records; shorter payloads are cheaper to duplicate. The payload is the full page, text
    or binary, and null is treated as empty. Null ids sort last, and ties are broken by URL. A null id or URL is omitted
    from the header. Duplicate rows produce identical records. Other columns are ignored, and empty input gives empty
    output.
    """
    captures = pages.select(
        column(pages, id_column).alias("page_id"),
        column(pages, url_column).cast("string").alias("url"),
        text_or_empty(pages, html_column).cast("binary").alias("payload"),
    ).withColumn("payload_digest", F.concat(F.lit("sha256:"), F.sha2("payload", 256)))
    capture_key = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url")
    originals = captures.filter(F.length("payload") >= min_bytes).groupBy(
        "payload_digest"
    )
    originals = originals.agg(
        F.min(capture_key).alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")

    is_revisit = F.col("original").isNotNull() & ~capture_key.eqNullSafe(
        F.col("original")
    )
    timestamp = F.lit(
        f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    headers = {
        "record_type": F.when(is_revisit, "revisit").otherwise("response"),
        "record_id": _make_record_id(capture_key),
        "date": timestamp,
        "page_id": F.col("page_id").cast("string"),
        "profile": F.when(is_revisit, REVISIT_PROFILE),
        "refers_to_record": F.when(is_revisit, _make_record_id(F.col("original"))),
        "refers_to_url": F.when(is_revisit, F.col("original.url")),
        "refers_to_date": F.when(is_revisit, timestamp),
    }
    return (
        join_lookup(captures, measured(originals), ["payload_digest"])
        .withColumns(headers)
        .select(*_HEADER_FIELDS, "payload")
    )


def write_archives(
    records: DataFrame, output_dir: str, records_per_file: int = 10_000
) -> None:
    """Write ``build_warc_records`` output as ``*.warc.gz`` files, one gzip member per record. ``output_dir`` must not exist."""

    @F.arrow_udf("binary")
    def to_gzip_member(headers: pa.Array, payloads: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _compress_record,
                headers.to_pylist(),
                (payload.as_py() for payload in payloads),
            ),
            pa.binary(),
        )

    # The text sink writes bytes unchanged but appends a separator to each row, which supplies the member's last byte.
    members = records.select(
        to_gzip_member(F.struct(*_HEADER_FIELDS), "payload").cast("string")
    )
    members.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    spark = records.sparkSession
    stems = (
        path.removesuffix(".txt")
        for path in glob_paths(spark, f"{output_dir}/part-*.txt")
    )
    run_concurrently(
        spark,
        (partial(rename, spark, f"{stem}.txt", f"{stem}.warc.gz") for stem in stems),
        threads=32,
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files in ``input_dir`` into the schema of ``build_warc_records``.

    Each task holds one file in memory at a time. Missing fields are null, and a revisit's ``payload`` is empty.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    schema = ", ".join(
        [*(f"{name} string" for name in _HEADER_FIELDS), "payload binary"]
    )
    return files.select("content").mapInArrow(_parse, schema)


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Return responses and revisits with an ``original`` struct: ``columns`` of the response that stores the payload.

    A response resolves to itself. A revisit resolves to the response it references or, if it references none, to the
    response with the same digest and the smallest record id. If nothing matches, ``original`` is null.
    """
    responses = records.filter("record_type = 'response'").withColumn(
        "original", F.struct(*columns)
    )
    revisits = records.filter("record_type = 'revisit'").withColumn(
        "_wanted", F.coalesce("refers_to_record", "payload_digest")
    )
    join_key = F.explode(F.array_compact(F.array("record_id", "payload_digest"))).alias(
        "_wanted"
    )
    referenced_keys = measured(revisits.select("_wanted").distinct())
    candidates = join_lookup(
        responses.select(join_key, "record_id", "original"),
        referenced_keys,
        ["_wanted"],
        "left_semi",
    )
    originals = candidates.groupBy("_wanted").agg(
        F.min(F.struct("record_id", "original"))["original"].alias("original")
    )
    return responses.unionByName(
        join_lookup(revisits, originals, ["_wanted"]).drop("_wanted")
    )


def _make_record_id(capture_key: Column) -> Column:
    """Build a deterministic, name-based UUID, so that task retries and revisit records derive the same id."""
    hex_digest = F.md5(F.concat(F.to_json(capture_key), "payload_digest"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _compress_record(header: dict, payload: bytes) -> bytes:
    """Gzip the record and strip the last byte, which is always zero."""
    fields = {field: header[name] for name, field in _HEADER_FIELDS.items()}
    member = gzip.compress(
        format_record(fields, payload, header["record_type"] != "revisit"), 3, mtime=0
    )
    # The last byte is the uncompressed size in units of 16 MB. For records that large, append an empty member so
    # that the output still ends in zero.
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for batch in batches
        for file in batch["content"]
        for record in parse_records(file.as_py())
    )
    while chunk := list(islice(records, _RECORDS_PER_BATCH)):
        headers, payloads = zip(*chunk)
        fields = {
            name: pa.array([header.get(field.lower()) for header in headers], "str")
            for name, field in _HEADER_FIELDS.items()
        }
        yield pa.record_batch(fields | {"payload": pa.array(payloads, pa.binary())})
