"""Streaming ingestion of the sensor CSV files that machines upload to storage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millgauge.functions.bags import get_numeric_field, parse_json_map
from millgauge.functions.numeric import finite
from millgauge.functions.times import parse_time
from millgauge.operators import csv_files
from millgauge.plans import csv_ingest
from millgauge.plans.stored_tables import (
    READINGS_TABLE,
    REJECTED_FILES_TABLE,
    SCHEMAS,
    TARGETS_TABLE,
    UPLOADS_TABLE,
    conform_to_schema,
)
from millgauge.session import run_concurrently, materialize
from millgauge.sources.tables import stream_table
from millgauge.sources.warehouse import Warehouse
from millgauge.streaming.polling import FILE_POLL_INTERVAL, Poll, start_polling
from millgauge.vocabulary import FAILURE_LABEL, MEASURE_HEADERS, TIME_HEADER

_UPLOAD_PREFIX = "dropped:"


def start_csv_ingest(
    files_df: DataFrame, warehouse: Warehouse, every: str | None = FILE_POLL_INTERVAL
) -> StreamingQuery:
    """Ingest each new CSV file as a separate upload, regardless of its schema. Malformed files are rejected."""

    def ingest_batch(batch_df: DataFrame, poll: Poll) -> None:
        parsed_df = csv_ingest.parse_csv_files(batch_df).withColumn(
            "upload_id", F.concat(F.lit(_UPLOAD_PREFIX), "path")
        )
        records_df = csv_files.records(
            parsed_df, ["upload_id", "modified_at", "ingested_at"]
        )
        timestamped_df = records_df.withColumn(
            "ts", F.coalesce(parse_time(csv_files.cell(TIME_HEADER)), "modified_at")
        )
        readings_df = csv_ingest.to_storage_rows(
            materialize(csv_ingest.with_default_targets(timestamped_df, [TIME_HEADER]))
        )
        rejected_df = parsed_df.filter("problem IS NOT NULL")
        tables = {
            READINGS_TABLE: readings_df,
            TARGETS_TABLE: readings_df.filter("has_targets"),
            REJECTED_FILES_TABLE: rejected_df,
        }
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(poll.append, name, conform_to_schema(name, tables[name]))
                for name in tables
            ],
        )
        poll.append(
            UPLOADS_TABLE,
            conform_to_schema(
                UPLOADS_TABLE, csv_ingest.build_uploads_from_files(parsed_df)
            ),
        )

    return start_polling(
        files_df.withColumn("ingested_at", F.localtimestamp()),
        warehouse,
        "csv_ingest",
        ingest_batch,
        every,
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the available sensor files and return all records this stream has ingested so far."""
    warehouse = warehouse or Warehouse.scratch(spark)
    start_csv_ingest(
        stream_table(spark, data_dir, "csv_files"), warehouse, every=None
    ).awaitTermination()
    readings_df, targets_df = (
        warehouse.read(table, SCHEMAS[table]).filter(
            F.col("upload_id").startswith(_UPLOAD_PREFIX)
        )
        for table in (READINGS_TABLE, TARGETS_TABLE)
    )
    summary_df = readings_df.withColumn(
        "bag", parse_json_map(F.col("features"))
    ).select(
        "upload_id",
        "row_id",
        "ts",
        F.size("bag").alias("feature_count"),
        get_numeric_field(F.col("bag"), MEASURE_HEADERS["torque_nm"]).alias(
            "torque_nm"
        ),
    )
    return summary_df.join(targets_df, ["upload_id", "row_id"], "left").select(
        F.substr("upload_id", F.lit(len(_UPLOAD_PREFIX) + 1)).alias("path"),
        F.col("row_id").alias("row_no"),
        "ts",
        "feature_count",
        finite("torque_nm").alias("torque_nm"),
        FAILURE_LABEL,
    )
