"""Ingest sensor CSV files whose schemas vary from file to file."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions import csv_text, paths
from millgauge.functions.times import time_literal
from millgauge.operators import csv_files
from millgauge.operators.blocks import salted_join_lookup
from millgauge.operators.cleaning import with_synthetic_timestamps
from millgauge.plans import stored_tables
from millgauge.session import run_concurrently, materialize
from millgauge.sources.tables import read_table, spread
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import (
    DEFAULT_RUN_TIME,
    FAILURE_LABEL,
    FAILURE_HEADER,
    IDENTIFIER_HEADERS,
    FAILURE_MODE_HEADERS,
    TIME_HEADER,
)

_REQUESTS_PER_COPY = 64


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse the files whose path has a CSV extension."""
    return csv_files.parse_files(spread(files.filter(paths.is_csv(F.col("path")))))


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    path: str | None = None,
) -> DataFrame:
    """Return the shape, column names and inferred types of every CSV file, or only of ``path``, which must exist.

    Malformed files are written to ``rejected_files``.
    """
    files = read_table(spark, data_dir, "csv_files")
    if path is not None:
        files = files.filter(F.col("path") == path)
        if files.isEmpty():
            raise FileNotFoundError(path)
    parsed_files = parse_csv_files(files)
    stored_tables.save_rejects(
        warehouse or Warehouse.scratch(spark),
        parsed_files.filter("problem IS NOT NULL"),
    )
    return csv_files.profile_columns(parsed_files)


def with_features_and_targets(
    records: DataFrame,
    failure_header: Column,
    mode_headers: Column,
    excluded_headers: list[str],
) -> DataFrame:
    """Split each record's cells into ``feature_cells``, the failure flag and a JSON object of failure modes.

    ``failure_header`` and ``mode_headers`` name the target columns. ``excluded_headers`` lists any other columns to
    exclude from the features.
    """
    target_headers = F.array_append(F.coalesce(mode_headers, F.array()), failure_header)
    with_exclusions = records.withColumn(
        "no_features",
        F.concat(target_headers, F.lit(excluded_headers).cast("array<string>")),
    )
    mode_values = F.transform_values(
        csv_files.select_cells(mode_headers),
        lambda _, cell: csv_text.parse_integer(cell),
    )
    output_columns = {
        "feature_cells": csv_files.exclude_cells(F.col("no_features")),
        "has_targets": csv_files.has_any_column(target_headers),
        FAILURE_LABEL: csv_text.parse_flag(csv_files.cell(failure_header)),
        "failure_modes": F.when(
            csv_files.has_any_column(mode_headers), F.to_json(mode_values)
        ),
    }
    return with_exclusions.withColumns(output_columns).drop("cells", "no_features")


def with_default_targets(records: DataFrame, excluded_headers: list[str]) -> DataFrame:
    """Apply ``with_features_and_targets`` with the default target headers, for files without an upload request."""
    return with_features_and_targets(
        records, F.lit(FAILURE_HEADER), F.lit(FAILURE_MODE_HEADERS), excluded_headers
    )


def to_storage_rows(records: DataFrame) -> DataFrame:
    """Add the ``row_id`` and JSON ``features`` storage columns to records already split into features and targets."""
    return records.withColumns(
        {
            "row_id": F.col("row_no"),
            "features": csv_text.cells_to_json(F.col("feature_cells")),
        }
    )


def build_uploads_from_files(parsed_files: DataFrame) -> DataFrame:
    """Build an upload row for each well-formed file, for files ingested without an upload request."""
    has_failure = F.array_contains("header", FAILURE_HEADER)
    has_modes = F.arrays_overlap("header", F.lit(FAILURE_MODE_HEADERS))
    return parsed_files.filter("problem IS NULL").select(
        "upload_id",
        F.col("path").alias("file_key"),
        F.lit("sensor_csv").alias("file_type"),
        (has_failure | has_modes).alias("has_target"),
        stored_tables.task_type(has_failure, has_modes).alias("task_type"),
        F.col("modified_at").alias("created_at"),
    )


def _save_ingested_records(
    warehouse: Warehouse,
    uploads: DataFrame,
    records: DataFrame,
    rejects: DataFrame,
    run_time: datetime,
) -> None:
    rows = to_storage_rows(records)
    run_concurrently(
        warehouse.spark,
        [
            partial(stored_tables.save_readings, warehouse, rows, run_time),
            partial(stored_tables.save_targets, warehouse, rows.filter("has_targets")),
            partial(stored_tables.save_rejects, warehouse, rejects),
        ],
    )
    stored_tables.save_uploads(warehouse, uploads)


def _feature_array_columns() -> list[Column]:
    return [
        F.map_keys("feature_cells").alias("feature_names"),
        F.map_values("feature_cells").alias("feature_values"),
    ]


def ingest_csv_uploads(
    requests: DataFrame,
    files: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    keep_raw: bool = False,
) -> DataFrame:
    """Ingest the file of each sensor upload request and return its records. A shared file is parsed only once.

    If ``keep_raw`` is set, the raw cell text is also stored, so that any column can later be chosen as the target.
    """
    sensor_requests = requests.filter("file_type = 'sensor_csv'").withColumn(
        "path", F.col("file_key")
    )
    parsed_files = csv_files.parse_files(
        spread(files).join(
            sensor_requests.select("path").distinct(), "path", "left_semi"
        )
    )
    reject_reason = F.when(F.col("modified_at").isNull(), "file not found").otherwise(
        F.col("problem")
    )
    joined = salted_join_lookup(
        sensor_requests, parsed_files, ["path"], "upload_id", _REQUESTS_PER_COPY
    ).withColumn("problem", reject_reason)
    records = csv_files.records(
        joined, ["upload_id", "binary_target_column", "multilabel_target_columns"]
    )
    if keep_raw:
        records = materialize(records)
        raw_records = records.selectExpr(
            "upload_id",
            "row_no AS row_id",
            "map_keys(cells) headings",
            "map_values(cells) cells",
        )
        stored_tables.save_raw_records(warehouse, raw_records)
    records = with_features_and_targets(
        records, F.col("binary_target_column"), F.col("multilabel_target_columns"), []
    )
    records = materialize(records.withColumn("ts", time_literal(run_time)))
    uploads = stored_tables.with_upload_metadata(joined.filter("problem IS NULL"))
    _save_ingested_records(
        warehouse, uploads, records, joined.filter("problem IS NOT NULL"), run_time
    )
    return records


def csv_upload_ingest_job(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the requested sensor files into the uploads, readings and targets tables, all-or-nothing per file.

    Requests whose file is missing or malformed are written to ``rejected_files``.
    """
    requests = read_table(spark, data_dir, "upload_requests")
    files = read_table(spark, data_dir, "csv_files")
    records = ingest_csv_uploads(
        requests, files, warehouse or Warehouse.scratch(spark), run_time
    )
    return records.select(
        "upload_id", "row_no", *_feature_array_columns(), FAILURE_LABEL, "failure_modes"
    )


def load_files_without_timestamps(
    files: DataFrame, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Clean, timestamp and store the CSV files that have no time column, and return the cleaned records."""
    parsed_files = parse_csv_files(files).withColumn(
        "upload_id", F.concat(F.lit("untimed:"), "path")
    )
    untimed_files = parsed_files.filter(~F.array_contains("header", TIME_HEADER))
    complete_records = materialize(
        csv_files.filter_complete_records(
            csv_files.records(untimed_files, ["upload_id", "path"])
        )
    )
    records = materialize(
        with_default_targets(
            with_synthetic_timestamps(complete_records, ["path"], ["row_no"]),
            IDENTIFIER_HEADERS,
        )
    )
    _save_ingested_records(
        warehouse,
        build_uploads_from_files(untimed_files),
        records,
        parsed_files.filter("problem IS NOT NULL"),
        run_time,
    )
    return records


def untimed_sensor_load_job(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the sensor files that have no time column, creating one upload per file.

    Sparse columns and incomplete records are dropped. The remaining records get evenly spaced synthetic timestamps.
    """
    files = read_table(spark, data_dir, "csv_files")
    records = load_files_without_timestamps(
        files, warehouse or Warehouse.scratch(spark), run_time
    )
    return records.select(
        "path", "row_no", "ts", *_feature_array_columns(), FAILURE_LABEL
    )
