"""Build verdicts, logs and reports from photo scoring attempts. An attempt without scores counts as failed."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions import paths, verdicts
from millgauge.functions.times import (
    format_file_timestamp,
    format_log_timestamp,
    seconds_between,
)
from millgauge.operators.ordering import first_per_group, top_n_per_group, top_n_rows
from millgauge.operators.photos import image_files
from millgauge.sources.tables import read_table
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import CAMERA_FOLDER

RESULT_LOG_TABLE = "result_log"
IMAGE_PREDICTIONS_TABLE = "image_predictions"
SORTED_PHOTOS_TABLE = "sorted_photos"
SORTED_PHOTOS_PARTITION_COLUMNS = ["verdict", "kind"]

# Service level objectives: maximum latency from photo arrival to verdict, and maximum fraction of failed attempts.
MAX_DELAY_SECONDS = 5
MAX_ERROR_RATE = 0.01


def with_verdicts(attempts: DataFrame) -> DataFrame:
    """Add ``p_ok``, ``is_defect`` and ``verdict``, all null for a failed attempt."""
    is_defect = verdicts.is_defect(F.col("scores"))
    return attempts.withColumns(
        {
            "p_ok": verdicts.p_ok(F.col("scores")),
            "is_defect": is_defect,
            "verdict": verdicts.verdict(is_defect),
        }
    )


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_verdicts(
        read_table(spark, data_dir, "image_scores").filter(
            verdicts.has_scores(F.col("scores"))
        )
    )


def _latest_first_order() -> list[Column]:
    return [F.desc("tested_at"), F.desc("result_id")]


def _get_latest_per_path(results: DataFrame) -> DataFrame:
    return first_per_group(
        results, ["image_path"], _latest_first_order()
    ).withColumnRenamed("image_path", "path")


def saved_filename(moment: Column, digits: Column, path: Column) -> Column:
    """Build a photo's output filename from a timestamp, a hex suffix and its original extension."""
    return F.concat(
        format_file_timestamp(moment), F.lit("_"), digits, paths.get_extension(path)
    )


def image_hex_id() -> Column:
    """Format ``image_id`` as a zero-padded hex string, unique per image."""
    return F.format_string("%06x", "image_id")


def result_log_columns(path: Column) -> list[Column]:
    """Return the result log columns common to all writers."""
    return [
        format_log_timestamp(F.col("tested_at")).alias("logged_at"),
        paths.file_name(path).alias("filename"),
        verdicts.format_verdict(F.col("is_defect")).alias("prediction"),
        verdicts.round_probability(F.col("p_ok")).alias("probability"),
        F.col("writer"),
    ]


def label_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each attempt's raw scores to a verdict and a probability formatted for display."""
    p_ok = F.col("p_ok")
    return with_verdicts(read_table(spark, data_dir, "image_scores")).select(
        "result_id",
        p_ok,
        (1 - p_ok).alias("defect_probability"),
        "verdict",
        verdicts.format_verdict(F.col("is_defect")).alias("prediction"),
        verdicts.round_probability(p_ok).alias("probability"),
        verdicts.format_percent(p_ok).alias("probability_text"),
    )


def store_predictions(
    results: DataFrame, files: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Insert the earliest result for each photo in ``files`` that has no stored prediction, and return the table."""
    earliest = first_per_group(results, ["image_path"], ["tested_at", "result_id"])
    predictions = files.join(earliest, F.col("path") == F.col("image_path")).select(
        "image_id",
        "upload_id",
        "result_id",
        "model_id",
        "tested_at",
        "is_defect",
        (1 - F.col("p_ok")).alias("defect_probability"),
    )
    return warehouse.merge(IMAGE_PREDICTIONS_TABLE, predictions, ["image_id"])


def _split_into_periods(results: DataFrame, num_periods: int) -> Iterator[DataFrame]:
    """Split ``results`` into ``num_periods`` consecutive date ranges, oldest first."""
    day = F.unix_date(F.col("tested_at").cast("date"))
    first_day, last_day = (
        results.agg(F.min(day).alias("first"), F.max(day).alias("last"))
        .fillna(0)
        .first()
    )
    for period in range(num_periods):
        yield results.filter(
            F.floor((day - first_day) * num_periods / (last_day - first_day + 1))
            == period
        )


def attach_predictions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Load all results in chronological batches and return the predictions table, with at most one row per photo."""
    warehouse = warehouse or Warehouse.scratch(spark)
    files = read_table(spark, data_dir, "image_files")
    for batch in _split_into_periods(_read_results(spark, data_dir), num_batches):
        stored = store_predictions(batch, files, warehouse)
    return stored


def route_images(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Copy scored photos to ``sorted_photos``, partitioned by latest verdict; return each copy's size and checksum."""
    warehouse = warehouse or Warehouse.scratch(spark)
    files = image_files(read_table(spark, data_dir, "image_files"))
    copies = files.join(
        _get_latest_per_path(_read_results(spark, data_dir)), "path"
    ).select(
        "image_id",
        saved_filename(F.col("tested_at"), image_hex_id(), F.col("path")).alias(
            "saved_filename"
        ),
        "content",
        "verdict",
        F.lit("original").alias("kind"),
    )
    stored = warehouse.merge(
        SORTED_PHOTOS_TABLE,
        copies,
        ["image_id", "kind"],
        SORTED_PHOTOS_PARTITION_COLUMNS,
    )
    return stored.filter("kind = 'original'").select(
        "image_id",
        F.concat_ws("/", *SORTED_PHOTOS_PARTITION_COLUMNS).alias("folder"),
        "saved_filename",
        F.octet_length("content").cast("long").alias("size_bytes"),
        F.md5("content").alias("content_md5"),
    )


def append_results(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append both writers' rows to the result log and return it. Only the batch writer sets ``saved_filename``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    path = F.col("image_path")
    suffix = F.substring(F.md5(F.col("result_id").cast("string")), 1, 6)
    entries = _read_results(spark, data_dir).select(
        "result_id",
        *result_log_columns(path),
        saved_filename(F.col("tested_at"), suffix, path).alias("saved_filename")
    )
    warehouse.merge(
        RESULT_LOG_TABLE,
        entries.filter("writer != 'batch'").drop("saved_filename"),
        ["result_id"],
    )
    return warehouse.merge(
        RESULT_LOG_TABLE, entries.filter("writer = 'batch'"), ["result_id"]
    ).filter("result_id IS NOT NULL")


def latest_results(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most recent inspection results."""
    latest = top_n_rows(
        _read_results(spark, data_dir), _latest_first_order(), limit, "recency"
    )
    return latest.select(
        "recency", "result_id", "image_path", "tested_at", "verdict", "p_ok"
    )


def latest_per_label(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the ``limit`` most recently inspected photos per verdict, using each photo's latest result."""
    photos = read_table(spark, data_dir, "image_files").join(
        _get_latest_per_path(_read_results(spark, data_dir)), "path"
    )
    latest = top_n_per_group(
        photos, ["verdict"], _latest_first_order(), limit, "recency"
    )
    return latest.select("verdict", "recency", "image_id", "path", "tested_at")


def image_defect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily defect rate, deduplicating to the latest result for each photo."""
    latest = _get_latest_per_path(_read_results(spark, data_dir))
    defect_count = F.count_if("is_defect")
    return latest.groupBy(F.col("tested_at").cast("date").alias("trend_date")).agg(
        F.count("*").alias("inspected"),
        defect_count.alias("defects"),
        (defect_count / F.count("*")).alias("defect_rate"),
    )


def _read_camera_photos_with_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    succeeded = verdicts.has_scores(F.col("scores"))
    scores_by_path = read_table(spark, data_dir, "image_scores").groupBy(
        F.col("image_path").alias("path")
    )
    attempt_stats = scores_by_path.agg(
        F.count("*").alias("attempts"),
        F.count_if(~succeeded).alias("failed_attempts"),
        F.min(F.when(succeeded, F.col("tested_at"))).alias("scored_at"),
    )
    photos = image_files(read_table(spark, data_dir, "image_files"), CAMERA_FOLDER)
    return photos.join(attempt_stats, "path", "left").fillna(
        {"attempts": 0, "failed_attempts": 0}
    )


def unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the camera photos that have not yet been scored successfully."""
    pending = _read_camera_photos_with_attempts(spark, data_dir).filter(
        "scored_at IS NULL"
    )
    return pending.select("image_id", "path", "modified_at", "failed_attempts")


def inspection_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency and error rate SLO metrics for camera photos, by arrival date."""
    elapsed_seconds = seconds_between(F.col("modified_at"), F.col("scored_at"))
    delay = F.when(elapsed_seconds < 0, 0.0).otherwise(elapsed_seconds)
    error_rate = F.try_divide(F.sum("failed_attempts"), F.sum("attempts"))
    photos = _read_camera_photos_with_attempts(spark, data_dir)
    return photos.groupBy(F.col("modified_at").cast("date").alias("arrival_date")).agg(
        F.count("*").alias("images"),
        F.sum("attempts").alias("attempts"),
        F.sum("failed_attempts").alias("failed_attempts"),
        error_rate.alias("error_rate"),
        (error_rate <= MAX_ERROR_RATE).alias("error_target_met"),
        F.count(delay).alias("scored_images"),
        F.count_if(delay <= MAX_DELAY_SECONDS).alias("on_time_images"),
        F.avg(delay).alias("mean_delay_seconds"),
    )
