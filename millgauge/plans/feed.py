"""Jobs that parse the JSON payloads of live sensor messages. Redelivered messages are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.bags import text_at
from millgauge.operators.feed import (
    explode_payload_fields,
    deduplicate_messages,
    extract_measure_columns,
)
from millgauge.operators.kpis import compute_field_average
from millgauge.sources.tables import read_table
from millgauge.vocabulary import MEASURE_HEADERS, MEASURES

FIRMWARE_KEY = "fw.version"


def unpack_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's measures and firmware into typed columns. An invalid value nulls only its own field."""
    messages = deduplicate_messages(read_table(spark, data_dir, "sensor_feed"))
    firmware = text_at(F.col("bag"), FIRMWARE_KEY).alias("firmware")
    return messages.select(
        "message_id", "sensor_id", "ts", *extract_measure_columns(MEASURES), firmware
    )


def feature_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each machine's payload fields: message count, numeric value count, and first and last seen times."""
    fields = explode_payload_fields(
        deduplicate_messages(read_table(spark, data_dir, "sensor_feed")),
        "sensor_id",
        "ts",
    )
    return fields.groupBy("sensor_id", "feature_key").agg(
        F.count("*").alias("messages"),
        F.count("number").alias("numeric_messages"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def sensor_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean torque per live session."""
    averages = compute_field_average(
        read_table(spark, data_dir, "sensor_feed"),
        ["upload_id"],
        MEASURE_HEADERS["torque_nm"],
    )
    return averages.withColumnRenamed("value_count", "torque_values")
