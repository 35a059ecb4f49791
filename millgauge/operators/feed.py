"""Transformations for live sensor messages with a JSON payload. All support both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.functions.bags import (
    variant_to_double,
    get_numeric_field,
    parse_json_map,
)
from millgauge.java import call_java
from millgauge.vocabulary import MEASURE_HEADERS


def deduplicate_messages(
    feed: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Deduplicate redelivered messages by ``message_id`` and parse the JSON payload into ``bag``.

    With a ``watermark_delay``, a stream evicts an id from its state that long after seeing it. The watermark is based
    on processing time, so late messages are never dropped.
    """
    if feed.isStreaming:
        # Spark partially deduplicates a batch before the shuffle, but in a stream it sends every duplicate to one task.
        feed = feed.filter(
            ~call_java(feed.sparkSession, "SeenLately", "boolean", "message_id")
        )
    if watermark_delay is None:
        deduplicated_df = feed.dropDuplicates(["message_id"])
    else:
        watermarked_df = feed.withColumn(
            "_seen_at", F.current_timestamp()
        ).withWatermark("_seen_at", watermark_delay)
        deduplicated_df = watermarked_df.dropDuplicatesWithinWatermark(
            ["message_id"]
        ).drop("_seen_at")
    return deduplicated_df.withColumn("bag", parse_json_map(F.col("features")))


def extract_measure_columns(measures: Sequence[str]) -> list[Column]:
    """Extract each measure's numeric value from ``bag`` by its header, as a column named after the measure."""
    return [
        get_numeric_field(F.col("bag"), MEASURE_HEADERS[name]).alias(name)
        for name in measures
    ]


def explode_payload_fields(messages: DataFrame, *keep: Column | str) -> DataFrame:
    """Explode the payload into one row per message and ``feature_key``, with its numeric value, if any, in ``number``."""
    fields_df = messages.select(
        *keep, F.explode_outer("bag").alias("feature_key", "value")
    )
    return (
        fields_df.filter("feature_key IS NOT NULL")
        .withColumn("number", variant_to_double(F.col("value")))
        .drop("value")
    )
