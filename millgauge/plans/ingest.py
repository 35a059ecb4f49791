"""Jobs that register uploads and ingest readings, labels, products, repairs and settings."""

import math
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions import paths
from millgauge.functions.bags import to_json_object
from millgauge.functions.draws import random_index
from millgauge.functions.numeric import all_finite
from millgauge.functions.times import parse_time, time_literal
from millgauge.functions.verdicts import verdict
from millgauge.operators.groups import join_lookup, measured
from millgauge.operators.kpis import repair_minutes
from millgauge.operators.ordering import first_per_group, top_n_per_group, with_position
from millgauge.operators.photos import requested_photos
from millgauge.plans import stored_tables
from millgauge.session import get_compute_partition_count
from millgauge.sources.folders import read_repair_files
from millgauge.sources.tables import read_table, spread
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import (
    DEFAULT_RUN_TIME,
    FAILURE_LABEL,
    LABELS,
    MEASURES,
    FAILURE_MODES,
)

# Allowed file types and label types in an upload request.
FILE_TYPES = ("sensor_csv", "image")
LABEL_TYPES = ("binary", "bbox", "mask")

# Defaults for a reading's missing sensor id and for the source of loaded repairs.
DEFAULT_SENSOR = "S1"
DEFAULT_REPAIR_SOURCE = "S3"

PREVIEW_ROWS = 5

MAX_UPLOAD_BUCKETS = 65536

_READING_KEYS = ["upload_id", "reading_id"]


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored file with its top-level folder, type and size, for choosing what to load."""
    path = F.col("path")

    def list_files(table_name: str) -> DataFrame:
        files = read_table(spark, data_dir, table_name).filter(~path.endswith("/"))
        return files.select(
            F.lit(table_name).alias("source_table"),
            path,
            paths.get_top_folder(path).alias("folder"),
            paths.file_name(path).alias("file_name"),
            F.when(paths.is_csv(path), "csv")
            .when(paths.is_image(path), "image")
            .otherwise("other")
            .alias("kind"),
            F.octet_length("content").cast("long").alias("size_bytes"),
            "modified_at",
        )

    return list_files("csv_files").unionByName(list_files("image_files"))


def register_uploads(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate upload requests, writing valid ones to ``uploads`` and invalid ones to ``rejected_requests``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    status = (
        F.when(~F.col("file_type").isin(*FILE_TYPES), "bad_file_type")
        .when(~F.col("label_type").isin(*LABEL_TYPES), "bad_label_type")
        .otherwise("registered")
    )
    requests = read_table(spark, data_dir, "upload_requests").withColumn(
        "status", status
    )
    enriched = stored_tables.with_upload_metadata(requests)
    is_registered = F.col("status") == "registered"
    warehouse.merge("rejected_requests", requests.filter(~is_registered), ["upload_id"])
    stored_tables.save_uploads(warehouse, enriched.filter(is_registered))
    metadata_cols = (
        F.when(is_registered, F.col(name)).alias(name)
        for name in ("has_target", "task_type")
    )
    return enriched.select(
        "upload_id", "company_id", "file_key", "status", *metadata_cols
    )


def preview_upload(
    spark: SparkSession, data_dir: str, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``num_rows`` readings or photos of each upload, joined to its request."""
    requests = read_table(spark, data_dir, "upload_requests")
    readings = read_table(spark, data_dir, "sensor_readings").select(
        "upload_id",
        F.lit("sensor_csv").alias("file_type"),
        F.col("reading_id").alias("item_id"),
        F.col("product_id").alias("item_name"),
        "torque_nm",
        F.when(F.col(FAILURE_LABEL) == 1, "failure")
        .when(F.col(FAILURE_LABEL) == 0, "ok")
        .alias("label"),
    )
    photos = requested_photos(
        read_table(spark, data_dir, "image_files"), requests
    ).select(
        "upload_id",
        F.lit("image").alias("file_type"),
        F.col("image_id").alias("item_id"),
        F.col("path").alias("item_name"),
        verdict(F.col("is_defect")).alias("label"),
    )
    items = readings.unionByName(photos, allowMissingColumns=True)
    keys = ["upload_id", "file_type"]
    preview = top_n_per_group(items, keys, ["item_id"], num_rows, "preview_no").join(
        requests, keys
    )
    return preview.select(
        "upload_id",
        "preview_no",
        "file_type",
        "file_key",
        "item_id",
        "item_name",
        "torque_nm",
        "label",
    )


def write_bucketed_readings(
    readings: DataFrame, warehouse: Warehouse, buckets: int | None = None
) -> DataFrame:
    """Write readings to ``readings_by_upload``, partitioned for efficient lookups by upload.

    Each upload maps to one of ``buckets`` partitions; the default count scales with the square root of the row count.
    Rows are sorted by upload within a partition, so Parquet statistics allow row group skipping, and a very large
    upload is still split across many files. The bucket count is stored in the ``buckets`` column.
    """
    buckets = min(buckets or math.isqrt(readings.count()) // 2 + 1, MAX_UPLOAD_BUCKETS)
    sort_cols = ["buckets", "bucket", "upload_id", "reading_id"]
    bucketed = readings.withColumns(
        {"buckets": F.lit(buckets), "bucket": _upload_bucket(buckets)}
    )
    clustered = bucketed.repartitionByRange(
        get_compute_partition_count(warehouse.spark), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return warehouse.replace(
        "readings_by_upload", clustered, partition_by=["buckets", "bucket"]
    )


def fetch_uploads(bucketed_readings: DataFrame, uploads: DataFrame) -> DataFrame:
    """Look up ``uploads`` in the output of ``write_bucketed_readings``, scanning only their partitions and id range."""
    (buckets,) = bucketed_readings.select("buckets").first() or (1,)
    lookup = measured(uploads.withColumn("bucket", _upload_bucket(buckets)))
    bucket_ids, min_id, max_id = lookup.agg(
        F.collect_set("bucket"), F.min("upload_id"), F.max("upload_id")
    ).first()
    in_range = (
        F.col("upload_id") == min_id
        if min_id == max_id
        else F.col("upload_id").between(min_id, max_id)
    )
    pruned = bucketed_readings.filter(F.col("bucket").isin(bucket_ids) & in_range)
    return join_lookup(pruned, lookup, ["bucket", "upload_id"], "inner").drop(
        "buckets", "bucket"
    )


def _upload_bucket(buckets: int) -> Column:
    return F.pmod("upload_id", F.lit(buckets)).cast("int")


def upload_scan(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write all readings bucketed by upload, then read selected columns of each company's latest upload."""
    readings = read_table(spark, data_dir, "sensor_readings")
    bucketed_readings = write_bucketed_readings(
        readings, warehouse or Warehouse.scratch(spark), buckets
    )
    requests = read_table(spark, data_dir, "upload_requests").filter(
        "company_id IS NOT NULL"
    )
    loaded_uploads = requests.join(readings.select("upload_id").distinct(), "upload_id")
    latest_uploads = first_per_group(
        loaded_uploads, ["company_id"], [F.desc("created_at"), F.desc("upload_id")]
    )
    latest_readings = fetch_uploads(
        bucketed_readings, latest_uploads.select("upload_id", "company_id")
    )
    return latest_readings.select(
        "reading_id", "company_id", "upload_id", "sensor_id", "torque_nm", FAILURE_LABEL
    )


def pack_readings(readings: DataFrame) -> DataFrame:
    """Convert each reading to a timestamp and a JSON object of its raw values, excluding labels."""
    fields = {
        name: F.col(name) for name in ("sensor_id", "udi", "product_id", "product_type")
    }
    fields |= {name: F.when(all_finite([name]), F.col(name)) for name in MEASURES}
    return readings.select(
        "upload_id",
        F.col("reading_id").alias("row_id"),
        parse_time(F.col("time_text")).alias("ts"),
        to_json_object(fields).alias("features"),
    )


def pack_sensor_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Store readings as JSON, so that new sensors need no schema change, and read the measures back."""
    warehouse = warehouse or Warehouse.scratch(spark)
    readings = read_table(spark, data_dir, "sensor_readings")
    saved_readings = stored_tables.save_readings(
        warehouse, pack_readings(spread(readings)), run_time
    )
    parsed = _restore_reading_ids(saved_readings, readings).withColumn(
        "bag", F.from_json("features", ", ".join(f"{name} double" for name in MEASURES))
    )
    measures = F.array(*(f"bag.{name}" for name in MEASURES)).alias("stored_measures")
    return parsed.select("reading_id", "upload_id", "ts", "features", measures)


def packed_targets(readings: DataFrame) -> DataFrame:
    """Return each reading's failure flag and a JSON object of its upload's failure modes, for labelled uploads only."""
    label_presence = readings.groupBy("upload_id").agg(
        *((F.count(name) > 0).alias(f"has_{name}") for name in LABELS)
    )
    has_modes = F.greatest(*(f"has_{mode}" for mode in FAILURE_MODES))
    fields = (
        F.when(
            F.col(f"has_{mode}"),
            F.concat(
                F.lit(f'"{mode.upper()}":'), F.expr(f"coalesce(string({mode}), 'null')")
            ),
        )
        for mode in FAILURE_MODES
    )
    return join_lookup(
        readings,
        measured(label_presence.filter(has_modes | F.col(f"has_{FAILURE_LABEL}"))),
        ["upload_id"],
        "inner",
    ).select(
        "upload_id",
        F.col("reading_id").alias("row_id"),
        (F.col(FAILURE_LABEL) != 0).alias(FAILURE_LABEL),
        F.when(
            has_modes, F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}"))
        ).alias("failure_modes"),
    )


def pack_targets(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store each labelled reading's failure flag and modes. Both are stored as is, even if they are inconsistent."""
    readings = read_table(spark, data_dir, "sensor_readings")
    saved_targets = stored_tables.save_targets(
        warehouse or Warehouse.scratch(spark), packed_targets(readings)
    )
    return _restore_reading_ids(saved_targets, readings).select(
        "reading_id", "upload_id", FAILURE_LABEL, "failure_modes"
    )


def _restore_reading_ids(saved_rows: DataFrame, readings: DataFrame) -> DataFrame:
    """Restore the original id columns of ``saved_rows`` and keep only the rows that match ``readings``."""
    restored = saved_rows.withColumns(
        {
            "reading_id": F.col("row_id"),
            "upload_id": F.col("upload_id").try_cast("long"),
        }
    )
    return restored.join(readings, _READING_KEYS, "left_semi")


def append_production_log(
    readings: DataFrame, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Add a product to ``production_log`` for each reading not yet logged, and return the products of ``readings``.

    Each upload's sequence numbers continue from its logged row count, so product ids stay unique.
    """
    new_readings = readings.select(
        *_READING_KEYS,
        "time_text",
        "sensor_id",
        FAILURE_LABEL,
        F.lit(0).alias("logged"),
    )
    if warehouse.exists("production_log"):
        logged_keys = warehouse.read(
            "production_log", "upload_id long, reading_id long"
        ).dropna()
        counts = measured(
            logged_keys.groupBy("upload_id").agg(F.count("*").alias("logged"))
        )
        new_readings = join_lookup(
            new_readings.drop("logged").join(logged_keys, _READING_KEYS, "left_anti"),
            counts,
            ["upload_id"],
        ).fillna({"logged": 0})
    products = with_position(new_readings, ["upload_id"], ["reading_id"]).select(
        F.concat_ws("_P", "upload_id", F.col("logged") + F.col("position")).alias(
            "product_id"
        ),
        F.coalesce(parse_time(F.col("time_text")), time_literal(run_time)).alias("ts"),
        F.coalesce("sensor_id", F.lit(DEFAULT_SENSOR)).alias("sensor_id"),
        F.coalesce(F.col(FAILURE_LABEL) != 0, F.lit(False)).alias("anomaly_detected"),
        F.lit(True).alias("is_automated"),
        *_READING_KEYS,
    )
    return warehouse.merge("production_log", products, _READING_KEYS).join(
        readings, _READING_KEYS, "left_semi"
    )


def production_log_append(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Copy the production log to the warehouse, then append and return the products derived from the readings."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.append(
        "production_log", read_table(spark, data_dir, "production_log"), load="live"
    )
    return append_production_log(
        read_table(spark, data_dir, "sensor_readings"), warehouse, run_time
    ).drop(*_READING_KEYS)


def with_repair_duration_and_source(
    repairs: DataFrame, source: str = DEFAULT_REPAIR_SOURCE
) -> DataFrame:
    """Add the repair duration and replace the source given in the file with ``source``."""
    return repairs.drop("origin").withColumns(
        {"source": F.lit(source), "repair_duration_minutes": repair_minutes()}
    )


def load_repair_files(
    files: Iterable[str], warehouse: Warehouse, source: str = DEFAULT_REPAIR_SOURCE
) -> DataFrame:
    """Load repair files into ``repairs``, skipping files that were already loaded, and return the table."""
    repairs = read_repair_files(warehouse.spark, files)
    return warehouse.merge(
        "repairs", with_repair_duration_and_source(repairs, source), ["file"]
    ).drop("file")


def dataset_settings_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Upsert all updates into the settings table and return each file's target, features, formulas and limits.

    Updates are applied in ``num_batches`` batches, in any order. Completed batches persist if a later one is aborted.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    updates = read_table(spark, data_dir, "dataset_settings")
    for batch_index in range(num_batches):
        settings = stored_tables.upsert_settings(
            warehouse,
            updates.filter(
                random_index("load", num_batches, "setting_id") == batch_index
            ),
        )
    return settings.select(
        "file_key",
        "kind",
        "setting_id",
        "saved_at",
        "entries",
        F.col("bounds.measure").alias("bound_measures"),
        F.col("bounds.min_value").alias("bound_mins"),
        F.col("bounds.max_value").alias("bound_maxs"),
    )
