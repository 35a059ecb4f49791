"""Schemas and read/write helpers for the warehouse tables shared by several jobs.

An upload is identified by its request ID or by the job that discovered it, so ``upload_id`` is a string here.
Jobs write the ``uploads`` row last, as a commit marker; ``read_committed_rows`` skips uploads that lack one.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.functions.times import time_literal
from millgauge.operators.groups import join_lookup
from millgauge.operators.settings import get_latest_settings
from millgauge.sources.warehouse import Warehouse

UPLOADS_TABLE = "uploads"
READINGS_TABLE = "stored_readings"
TARGETS_TABLE = "stored_targets"
RAW_RECORDS_TABLE = "raw_records"
IMAGES_TABLE = "images"
REJECTED_FILES_TABLE = "rejected_files"
SETTINGS_TABLE = "dataset_settings"

SCHEMAS = {
    UPLOADS_TABLE: "upload_id string, company_id string, uploader_id string, file_key string, file_type string, "
    "has_target boolean, label_type string, task_type string, created_at timestamp_ntz",
    READINGS_TABLE: "upload_id string, row_id long, ts timestamp_ntz, features string, ingested_at timestamp_ntz",
    TARGETS_TABLE: "upload_id string, row_id long, machine_failure boolean, failure_modes string",
    RAW_RECORDS_TABLE: "upload_id string, row_id long, headings array<string>, cells array<string>",
    IMAGES_TABLE: "image_id long, upload_id string, path string, width int, height int, format string, is_defect boolean",
    REJECTED_FILES_TABLE: "path string, upload_id string, image_id long, problem string",
}


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Project and cast ``df`` to the schema of ``table``, filling missing columns with nulls."""
    input_columns = set(df.columns)
    fields = map(str.split, SCHEMAS[table].split(","))
    return df.selectExpr(
        *(
            f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in fields
        )
    )


def read_committed_rows(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the rows of ``table`` that belong to fully loaded uploads."""
    committed_ids = warehouse.read(UPLOADS_TABLE, SCHEMAS[UPLOADS_TABLE]).select(
        "upload_id"
    )
    return join_lookup(
        warehouse.read(table, SCHEMAS[table]), committed_ids, ["upload_id"], "left_semi"
    )


def read_requested_rows(
    warehouse: Warehouse, table: str, requests: DataFrame
) -> DataFrame:
    """Read the committed rows of ``table`` for ``requests``, casting ``upload_id`` back to the numeric request ID."""
    requested_ids = requests.select(F.col("upload_id").cast("string"))
    rows = join_lookup(
        read_committed_rows(warehouse, table), requested_ids, ["upload_id"], "left_semi"
    )
    return rows.withColumn("upload_id", F.col("upload_id").try_cast("long"))


def task_type(has_binary_target: Column, has_mode_targets: Column) -> Column:
    """Return the ML task type for a sensor file's targets, or null if it has none."""
    return (
        F.when(has_binary_target & has_mode_targets, "binary_and_multi_label")
        .when(has_binary_target, "binary_classification")
        .when(has_mode_targets, "multi_label")
    )


def with_upload_metadata(requests: DataFrame) -> DataFrame:
    """Add ``has_target`` and ``task_type`` to upload requests."""
    has_binary = F.coalesce(F.col("binary_target_column") != "", F.lit(False))
    has_modes = F.coalesce(F.array_size("multilabel_target_columns") > 0, F.lit(False))
    is_image = F.col("file_type") == "image"
    return requests.withColumns(
        {
            "has_target": is_image | has_binary | has_modes,
            "task_type": F.when(~is_image, task_type(has_binary, has_modes)),
        }
    )


def save_uploads(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Insert the uploads that are not yet registered."""
    return warehouse.merge(
        UPLOADS_TABLE, conform_to_schema(UPLOADS_TABLE, uploads), ["upload_id"]
    )


def save_readings(
    warehouse: Warehouse, readings: DataFrame, run_time: datetime
) -> DataFrame:
    """Insert new readings, including rows appended to an existing upload."""
    timestamped = readings.withColumn("ingested_at", time_literal(run_time))
    return warehouse.merge(
        READINGS_TABLE,
        conform_to_schema(READINGS_TABLE, timestamped),
        ["upload_id", "row_id"],
    )


def save_targets(warehouse: Warehouse, targets: DataFrame) -> DataFrame:
    """Insert labels for the readings that have none stored yet."""
    return warehouse.merge(
        TARGETS_TABLE,
        conform_to_schema(TARGETS_TABLE, targets),
        ["upload_id", "row_id"],
    )


def save_raw_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Insert the headers and raw cell values of the records that are not yet stored."""
    return warehouse.merge(
        RAW_RECORDS_TABLE,
        conform_to_schema(RAW_RECORDS_TABLE, records),
        ["upload_id", "row_id"],
    )


def save_rejects(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Record the files that failed to load, with the rejection reason in ``problem``."""
    return warehouse.merge(
        REJECTED_FILES_TABLE,
        conform_to_schema(REJECTED_FILES_TABLE, files),
        ["path", "upload_id"],
    )


def upsert_settings(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the settings table. An update overwrites only older records."""
    return warehouse.replace(
        SETTINGS_TABLE,
        get_latest_settings(
            warehouse.read(SETTINGS_TABLE, updates.schema).unionByName(updates)
        ),
    )
