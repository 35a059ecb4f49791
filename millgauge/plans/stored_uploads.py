"""Preview and train models on uploads stored in the warehouse, regardless of each upload's schema."""

from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgauge.functions.bags import parse_json_map
from millgauge.functions.csv_text import as_finite_number
from millgauge.functions.numeric import finite
from millgauge.functions.verdicts import verdict
from millgauge.models.registry import register_models
from millgauge.operators.cleaning import MAX_MISSING_RATIO
from millgauge.operators.feed import explode_payload_fields
from millgauge.operators.groups import (
    GLOBAL_GROUP_KEY,
    with_global_group_key,
    join_lookup,
    measured,
    collect_ordered_list,
)
from millgauge.operators.ordering import top_n_per_group, with_position
from millgauge.operators.settings import get_latest_settings
from millgauge.plans.csv_ingest import ingest_csv_uploads
from millgauge.plans.ingest import PREVIEW_ROWS
from millgauge.plans.photos import ingest_image_uploads
from millgauge.plans.sensor_batch import train_upload_models
from millgauge.plans.sensor_training import MIN_CLASS_ROWS
from millgauge.plans.stored_tables import (
    IMAGES_TABLE,
    READINGS_TABLE,
    SCHEMAS,
    TARGETS_TABLE,
    UPLOADS_TABLE,
    read_requested_rows,
    read_committed_rows,
)
from millgauge.session import stored
from millgauge.sources.tables import read_table
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import (
    DEFAULT_RUN_TIME,
    FAILURE_LABEL,
    FAILURE_HEADER,
    MEASURE_HEADERS,
    IDENTIFIER_HEADERS,
    LABELS,
    MEASURES,
    FAILURE_MODE_HEADERS,
    TIME_HEADER,
)

CSV_MODELS_TABLE = "csv_upload_models"

_ROW_KEYS = ["upload_id", "row_id"]
_CANONICAL_COLUMN_NAMES = dict(
    zip(
        [*MEASURE_HEADERS.values(), FAILURE_HEADER, *FAILURE_MODE_HEADERS],
        [*MEASURES, *LABELS],
    )
)
_EXCLUDED_INPUTS = [
    *LABELS,
    *IDENTIFIER_HEADERS,
    TIME_HEADER,
    "udi",
    "sensor_id",
    "product_id",
]


def read_stored_records(warehouse: Warehouse) -> DataFrame:
    """Return the readings of fully ingested uploads, joined with their labels."""
    return read_committed_rows(warehouse, READINGS_TABLE).join(
        read_committed_rows(warehouse, TARGETS_TABLE), _ROW_KEYS, "left"
    )


def preview_stored_uploads(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    num_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Ingest the requested sensor files and return the first ``num_rows`` stored records of every upload."""
    warehouse = warehouse or Warehouse.scratch(spark)
    requests = read_table(spark, data_dir, "upload_requests")
    csv_files = read_table(spark, data_dir, "csv_files")
    ingest_csv_uploads(requests, csv_files, warehouse, run_time)
    preview_df = top_n_per_group(
        read_stored_records(warehouse),
        ["upload_id"],
        ["row_id"],
        num_rows,
        "preview_no",
    )
    return preview_df.join(
        warehouse.read(UPLOADS_TABLE, SCHEMAS[UPLOADS_TABLE]), "upload_id"
    ).select(
        "upload_id",
        "preview_no",
        "file_key",
        "task_type",
        "row_id",
        "features",
        FAILURE_LABEL,
        "failure_modes",
    )


def stored_upload_preview(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    num_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Ingest the requested sensor files and images and return the first ``num_rows`` stored items of each upload."""
    warehouse = warehouse or Warehouse.scratch(spark)
    requests = read_table(spark, data_dir, "upload_requests")
    ingest_csv_uploads(
        requests, read_table(spark, data_dir, "csv_files"), warehouse, run_time
    )
    ingest_image_uploads(
        requests, read_table(spark, data_dir, "image_files"), warehouse
    )
    return get_first_stored_items(requests, warehouse, num_rows)


def get_first_stored_items(
    requests: DataFrame, warehouse: Warehouse, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first records (in file order) or images (by ID) of each fully ingested upload in ``requests``.

    ``stored_items`` is the upload's total item count. Record rows contain feature names and their values, where
    those are finite numbers; image rows contain the path, dimensions and format. ``label`` is ``ok``, ``failure``,
    ``defect`` or null.
    """

    def read_preview_rows(table: str, order_by: str, file_type: str) -> DataFrame:
        items = read_requested_rows(
            warehouse, table, requests.filter(F.col("file_type") == file_type)
        )
        counts = items.groupBy("upload_id").agg(F.count("*").alias("stored_items"))
        return top_n_per_group(
            items, ["upload_id"], [order_by], num_rows, "preview_no"
        ).join(counts, "upload_id")

    records = read_preview_rows(READINGS_TABLE, "row_id", "sensor_csv").join(
        read_requested_rows(warehouse, TARGETS_TABLE, requests), _ROW_KEYS, "left"
    )
    records = records.withColumn(
        "cells",
        F.sort_array(F.map_entries(F.from_json("features", "map<string,string>"))),
    )
    preview_exprs = {
        "feature_names": F.col("cells.key"),
        "feature_numbers": F.transform("cells.value", as_finite_number),
        "label": F.when(F.col(FAILURE_LABEL), "failure").when(
            ~F.col(FAILURE_LABEL), "ok"
        ),
    }
    images = read_preview_rows(IMAGES_TABLE, "image_id", "image")
    images = images.withColumns(
        {"image_path": F.col("path"), "label": verdict(F.col("is_defect"))}
    )
    items = records.withColumns(preview_exprs).unionByName(
        images, allowMissingColumns=True
    )
    upload_cols = ["upload_id", "preview_no", "company_id", "file_type", "stored_items"]
    item_cols = [
        "feature_names",
        "feature_numbers",
        "image_path",
        "width",
        "height",
        "format",
        "label",
    ]
    return items.join(
        read_requested_rows(warehouse, UPLOADS_TABLE, requests), "upload_id"
    ).select(*upload_cols, *item_cols)


def csv_model_job(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Ingest the requested sensor files and train one model per stored upload, using its own columns and target."""
    warehouse = warehouse or Warehouse.scratch(spark)
    requests = read_table(spark, data_dir, "upload_requests")
    csv_files = read_table(spark, data_dir, "csv_files")
    ingest_csv_uploads(requests, csv_files, warehouse, run_time)
    return train_on_stored_uploads(
        read_table(spark, data_dir, "dataset_settings"), warehouse, run_time
    )


def train_on_stored_uploads(
    dataset_settings: DataFrame, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Impute missing values, derive features, and train and register one model per upload.

    Returns each upload's target, input columns and holdout metrics.

    The target is the column configured for the upload's file if the upload contains it, otherwise the failure flag.
    It must have at least ten zeros and ten ones. Inputs are the remaining mostly numeric columns, excluding labels
    and IDs. Models are written to ``csv_upload_models``. Their feature vectors hold the standard measures followed by
    the file's own sensors as ``sensor_1``, ``sensor_2`` and so on; ``csv_upload_inputs`` maps each vector index to
    its column header.
    """
    long_df = stored(_unpivot_numeric_values(read_stored_records(warehouse)))
    uploads = warehouse.read(UPLOADS_TABLE, SCHEMAS[UPLOADS_TABLE]).select(
        "upload_id", "company_id", "file_key"
    )
    profiles = stored(_assign_column_roles(long_df, uploads, dataset_settings))
    is_target = F.col("name") == F.col("target")
    summaries = profiles.groupBy("upload_id", "target", "row_count").agg(
        F.array_compact(
            collect_ordered_list(F.when(F.col("place") >= 0, F.col("name")), "place")
        ).alias("input_columns"),
        F.bool_or(is_target & F.col("has_classes")).alias("has_classes"),
    )
    summaries = summaries.withColumn(
        "trained", F.col("has_classes") & (F.size("input_columns") > 0)
    )
    summaries = stored(
        summaries.join(uploads, "upload_id").withColumn("stored_id", F.col("upload_id"))
    )
    selected_profiles = profiles.filter(is_target | (F.col("place") >= 0)).join(
        summaries.filter("trained"), "upload_id", "left_semi"
    )
    warehouse.upsert(
        "csv_upload_inputs",
        selected_profiles.select("upload_id", "place", "name").dropna(),
        selected_profiles.select("upload_id"),
    )

    readings, feature_cols = _pivot_to_readings(long_df, selected_profiles)
    keyed_summaries = summaries.withColumn("upload_id", _numeric_upload_id())
    lineage, training_results = train_upload_models(
        readings,
        feature_cols,
        keyed_summaries.filter("trained"),
        dataset_settings,
        warehouse,
        CSV_MODELS_TABLE,
        run_time,
    )
    model_metadata = training_results.join(keyed_summaries, "upload_id")
    register_models(
        warehouse,
        model_metadata,
        CSV_MODELS_TABLE,
        "sensor_csv",
        F.col("target"),
        run_time,
    )

    derived_features = lineage.groupBy("upload_id").agg(
        collect_ordered_list("feature_name", "feature_name").alias("derived_features")
    )
    report = keyed_summaries.join(training_results, "upload_id", "left").join(
        derived_features, "upload_id", "left"
    )
    report_cols = [
        "file_key",
        "target",
        "row_count",
        "input_columns",
        "trained",
        "derived_features",
        "auc_score",
    ]
    return report.select(F.col("stored_id").alias("upload_id"), *report_cols)


def _canonical_column_name(header: Column) -> Column:
    """Map a known header to its canonical column name, leaving other headers unchanged."""
    name_map = F.create_map(
        *map(F.lit, chain.from_iterable(_CANONICAL_COLUMN_NAMES.items()))
    )
    return F.coalesce(F.try_element_at(name_map, header), header)


def _unpivot_numeric_values(records: DataFrame) -> DataFrame:
    """Unpivot to one row per record and column ``name``, including labels. ``value`` is null unless finite."""
    failure_json = F.to_json(
        F.struct(F.col(FAILURE_LABEL).cast("int").alias(FAILURE_LABEL)),
        {"ignoreNullFields": "false"},
    )
    payloads = records.select(
        *_ROW_KEYS,
        F.explode(F.array("features", "failure_modes", failure_json)).alias("text"),
    )
    fields = explode_payload_fields(
        payloads.withColumn("bag", parse_json_map(F.col("text"))), *_ROW_KEYS
    )
    return fields.select(
        *_ROW_KEYS,
        _canonical_column_name(F.col("feature_key")).alias("name"),
        finite("number").alias("value"),
    )


def _assign_column_roles(
    long_df: DataFrame, uploads: DataFrame, dataset_settings: DataFrame
) -> DataFrame:
    """Return one row per upload and column, with the ``target`` and, for inputs, the vector index ``place``."""
    value = F.col("value")
    name = F.col("name")
    upload_window = Window.partitionBy("upload_id")
    profiles = long_df.groupBy("upload_id", "name").agg(
        F.count("*").alias("cells"),
        F.count(value).alias("numbers"),
        (
            F.least(F.count_if(value == 0), F.count_if(value == 1)) >= MIN_CLASS_ROWS
        ).alias("has_classes"),
    )
    saved_targets = get_latest_settings(
        dataset_settings.filter("kind = 'target'")
    ).withColumn("saved", _canonical_column_name(F.get("entries", 0)))
    saved_targets = join_lookup(
        uploads, saved_targets.select("file_key", "saved"), ["file_key"]
    ).select("upload_id", "saved")
    target = F.coalesce(
        F.max(F.when(name == F.col("saved"), name)).over(upload_window),
        F.lit(FAILURE_LABEL),
    )
    profiles = profiles.join(saved_targets, "upload_id").withColumns(
        {"target": target, "row_count": F.min("cells").over(upload_window)}
    )
    is_dense = F.col("numbers") >= (1 - MAX_MISSING_RATIO) * F.col("row_count")
    is_input = is_dense & ~name.isin(_EXCLUDED_INPUTS) & (name != F.col("target"))
    standard_position = F.array_position(F.lit(MEASURES), name)
    custom_position = len(MEASURES) + F.count_if(
        is_input & (standard_position == 0)
    ).over(upload_window.orderBy("name"))
    return profiles.withColumn(
        "place",
        F.when(
            is_input,
            F.when(standard_position > 0, standard_position).otherwise(custom_position)
            - 1,
        ),
    )


def _pivot_to_readings(
    long_df: DataFrame, selected_profiles: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Pivot to one row per record, with a ``reading_id``, a ``label`` and one column per feature index.

    Returns the pivoted DataFrame and the feature column names.
    """
    (max_index,) = selected_profiles.agg(F.max("place")).first()
    feature_cols = [
        *MEASURES,
        *(
            f"sensor_{number}"
            for number in range(1, (max_index or 0) + 2 - len(MEASURES))
        ),
    ]
    value = F.col("value")
    grouped = join_lookup(
        long_df, measured(selected_profiles), ["upload_id", "name"], "inner"
    ).groupBy(*_ROW_KEYS)
    wide_df = grouped.agg(
        F.max(F.when((F.col("name") == F.col("target")) & value.isin(0, 1), value))
        .cast("int")
        .alias("label"),
        *(
            F.max(F.when(F.col("place") == index, value)).alias(name)
            for index, name in enumerate(feature_cols)
        ),
    )
    indexed_df = with_position(
        with_global_group_key(stored(wide_df), "row_id"), [GLOBAL_GROUP_KEY], _ROW_KEYS
    )
    reading_id = F.col("position").cast("long").alias("reading_id")
    return (
        stored(
            indexed_df.select(_numeric_upload_id(), reading_id, "label", *feature_cols)
        ),
        feature_cols,
    )


def _numeric_upload_id() -> Column:
    """Cast ``upload_id`` to the long that models are keyed by. Non-numeric IDs from loaders hash to negative values."""
    hashed_id = F.xxhash64("upload_id").bitwiseOR(-(2**63))
    return F.coalesce(F.col("upload_id").try_cast("long"), hashed_id).alias("upload_id")
