"""Streaming ingestion and scoring of camera photos.

Scoring includes ingestion, so a warehouse needs only one of the streams at a time. Both skip rows that the other
stream or a batch inspection has already stored for a photo. To deduplicate, a micro-batch looks up only its own image
IDs, so its cost does not grow with the history.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millgauge.functions.verdicts import verdict
from millgauge.images.tiles import TileModel
from millgauge.models.registry import load_merged_registry, get_serving_image_model
from millgauge.operators.photos import image_files, is_readable, read_photos
from millgauge.plans import inspection, results
from millgauge.plans.photos import build_photo_rejects
from millgauge.plans.stored_tables import (
    IMAGES_TABLE,
    REJECTED_FILES_TABLE,
    SCHEMAS,
    UPLOADS_TABLE,
    conform_to_schema,
)
from millgauge.session import run_concurrently, materialize
from millgauge.sources.tables import read_table, create_small_table, stream_table
from millgauge.sources.warehouse import Warehouse
from millgauge.streaming.polling import FILE_POLL_INTERVAL, Poll, start_polling
from millgauge.vocabulary import CAMERA_FOLDER

POLL_MODELS = "poll_models"

_INGEST = "camera_ingest"
_SCORING = "camera_scoring"
_CAMERA_UPLOAD_FILTER = f"upload_id RLIKE '^({_INGEST}|{_SCORING})-'"


def _register_photos(photos: DataFrame, poll: Poll) -> None:
    """Store the micro-batch's new readable photos, unlabelled, as one upload, and record the rest as rejected."""
    upload_df = photos.withColumn("upload_id", F.lit(poll.name)).drop("is_defect")
    valid_df, rejected_df = (
        poll.unseen(
            table,
            conform_to_schema(table, df),
            ["image_id"],
            f"{_CAMERA_UPLOAD_FILTER} AND upload_id != '{poll.name}'",
        )
        for table, df in [
            (IMAGES_TABLE, upload_df.filter(is_readable())),
            (REJECTED_FILES_TABLE, build_photo_rejects(upload_df)),
        ]
    )
    upload_metadata = {
        "file_key": F.lit(CAMERA_FOLDER),
        "file_type": F.lit("image"),
        "label_type": F.lit("binary"),
        "has_target": F.lit(True),
        "created_at": F.localtimestamp(),
    }
    writes = [
        partial(poll.append, IMAGES_TABLE, valid_df),
        partial(poll.append, REJECTED_FILES_TABLE, rejected_df),
    ]
    run_concurrently(photos.sparkSession, writes)
    poll.append(
        UPLOADS_TABLE,
        conform_to_schema(
            UPLOADS_TABLE,
            valid_df.select("upload_id").distinct().withColumns(upload_metadata),
        ),
    )


def _read_camera_rows(warehouse: Warehouse, table: str) -> DataFrame:
    return warehouse.read(table, SCHEMAS[table]).filter(_CAMERA_UPLOAD_FILTER)


def start_image_ingest(
    files_df: DataFrame, warehouse: Warehouse, every: str | None = FILE_POLL_INTERVAL
) -> StreamingQuery:
    """Register each new camera photo with its size and format, creating one upload per micro-batch with new photos."""

    def ingest_batch(batch_df: DataFrame, poll: Poll) -> None:
        photos = materialize(read_photos(batch_df, ["image_id", "path"]))
        _register_photos(photos, poll.narrowed_to(photos, "image_id"))

    return start_polling(
        image_files(files_df, CAMERA_FOLDER), warehouse, _INGEST, ingest_batch, every
    )


def stream_image_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the available camera photos and return all photos stored or rejected so far."""
    warehouse = warehouse or Warehouse.scratch(spark)
    start_image_ingest(
        stream_table(spark, data_dir, "image_files"), warehouse, every=None
    ).awaitTermination()
    stored_df = _read_camera_rows(warehouse, IMAGES_TABLE).selectExpr(
        "image_id",
        "path",
        "'stored' AS status",
        "width",
        "height",
        "format",
        "upload_id AS poll_upload_id",
    )
    rejected_df = _read_camera_rows(warehouse, REJECTED_FILES_TABLE).selectExpr(
        "image_id", "path", "'rejected' AS status"
    )
    return stored_df.unionByName(rejected_df, allowMissingColumns=True)


def _get_model_for_batch(poll: Poll, base_registry_df: DataFrame) -> TileModel:
    """Return the model that was serving when the micro-batch was first attempted."""
    registry_df = load_merged_registry(base_registry_df, poll.warehouse)
    serving_model = get_serving_image_model(registry_df)
    pinned_id = poll.pinned(
        POLL_MODELS,
        create_small_table(
            base_registry_df.sparkSession, [(serving_model.model_id,)], "model_id long"
        ),
    ).model_id
    return (
        serving_model
        if pinned_id == serving_model.model_id
        else TileModel.from_row(registry_df.filter(f"model_id = {pinned_id}").first())
    )


def start_image_scoring(
    files_df: DataFrame,
    model: TileModel | DataFrame,
    warehouse: Warehouse,
    every: str | None = FILE_POLL_INTERVAL,
) -> StreamingQuery:
    """Register, score, log and store a sorted copy of each new camera photo. Predictions are written last.

    If ``model`` is a registry DataFrame, each micro-batch uses the current serving model, including one registered or
    activated in the warehouse after the stream started. ``poll_models`` records the choice so that replays reuse it.
    """

    def score_batch(batch_df: DataFrame, poll: Poll) -> None:
        serving_model = (
            model if isinstance(model, TileModel) else _get_model_for_batch(poll, model)
        )
        inspected_df = inspection.run_inspection(batch_df, serving_model)
        poll = poll.narrowed_to(inspected_df, "image_id")
        sorted_photos_df = inspection.build_sorted_photo_rows(
            inspected_df, serving_model
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(_register_photos, inspected_df, poll),
                partial(
                    poll.merge_bulky,
                    results.SORTED_PHOTOS_TABLE,
                    sorted_photos_df,
                    ["image_id", "kind"],
                    results.SORTED_PHOTOS_PARTITION_COLUMNS,
                ),
                partial(
                    poll.merge,
                    results.RESULT_LOG_TABLE,
                    inspection.build_result_log_rows(inspected_df, "stream"),
                    ["image_id"],
                ),
            ],
        )
        poll.merge(
            results.IMAGE_PREDICTIONS_TABLE,
            inspection.predictions(inspected_df),
            ["image_id"],
        )

    # In a stream, localtimestamp() is the checkpointed batch time, so a replay stores its photos under the same names.
    timestamped_df = image_files(files_df, CAMERA_FOLDER).withColumn(
        "tested_at", F.localtimestamp()
    )
    return start_polling(timestamped_df, warehouse, _SCORING, score_batch, every)


def stream_image_scoring(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score the available camera photos and return all verdicts and rejections so far."""
    warehouse = warehouse or Warehouse.scratch(spark)
    registry_df = read_table(spark, data_dir, "model_registry")
    start_image_scoring(
        stream_table(spark, data_dir, "image_files"), registry_df, warehouse, every=None
    ).awaitTermination()
    return read_camera_verdicts(warehouse)


def read_camera_verdicts(warehouse: Warehouse) -> DataFrame:
    """Return the ``verdict`` of every camera photo so far, with its model and score unless it was ``rejected``."""
    schema = "image_id long, path string, model_id long, p_ok double, defect_probability double, is_defect boolean"
    predictions_df = warehouse.read(results.IMAGE_PREDICTIONS_TABLE, schema).filter(
        F.col("path").startswith(CAMERA_FOLDER)
    )
    scored_df = predictions_df.withColumn("verdict", verdict(F.col("is_defect"))).drop(
        "is_defect"
    )
    rejected_df = _read_camera_rows(warehouse, REJECTED_FILES_TABLE).selectExpr(
        "image_id", "path", "'rejected' AS verdict"
    )
    return scored_df.unionByName(rejected_df, allowMissingColumns=True)
