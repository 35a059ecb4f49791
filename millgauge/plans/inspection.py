"""Jobs that inspect photos with the registered image model and explain its predictions.

Given a warehouse, each job also considers the models that have been trained or activated there.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions import paths, verdicts
from millgauge.functions.times import time_literal
from millgauge.images.pixels import IMAGE_SIZE, channel_means, overlays
from millgauge.images.tiles import (
    GRID_SIZE,
    TILE_SIZE,
    TileModel,
    split_into_tiles,
    compute_grad_cam,
)
from millgauge.models.registry import load_merged_registry, get_serving_image_model
from millgauge.operators import photos
from millgauge.plans import results, stored_tables
from millgauge.plans.photos import DATASET_FOLDER, build_photo_rejects
from millgauge.session import run_concurrently, stored
from millgauge.sources.tables import read_table
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import CAMERA_FOLDER, DEFAULT_RUN_TIME


def _read_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> TileModel:
    return get_serving_image_model(
        load_merged_registry(read_table(spark, data_dir, "model_registry"), warehouse)
    )


def _read_photos(spark: SparkSession, data_dir: str, *folders: str) -> DataFrame:
    return photos.image_files(read_table(spark, data_dir, "image_files"), *folders)


def run_inspection(files: DataFrame, model: TileModel) -> DataFrame:
    """Score each file once and persist the result for all output tables. ``files`` must include ``tested_at``."""
    inspected = photos.inspect_photos(
        files, model, ["image_id", "upload_id", "path", "content", "tested_at"]
    )
    build_filename = partial(
        results.saved_filename, F.col("tested_at"), results.image_hex_id()
    )
    output_cols = {
        "verdict": verdicts.verdict(F.col("is_defect")),
        "saved_filename": build_filename(F.col("path")),
        "overlay_filename": F.concat(F.lit("cam_"), build_filename(F.lit(".png"))),
    }
    return stored(inspected.withColumns(output_cols))


def build_sorted_photo_rows(
    inspected: DataFrame, model: TileModel, compression_level: int = photos.QUICK_PNG
) -> DataFrame:
    """Build ``sorted_photos`` rows: each original photo and its overlay from the ``model`` that inspected it.

    Overlays are large, so they are rendered lazily at write time, after the sort by partition columns. Rendering is
    skipped when only the key columns are read or the photo is already stored.
    """
    unpivot_expr = "stack(2, 'original', saved_filename, 'gradcam', overlay_filename) AS (kind, name)"
    unpivoted = inspected.filter(photos.is_readable()).selectExpr(
        "image_id", "verdict", "content", unpivot_expr
    )
    overlay = photos.render_overlay_png(
        inspected.sparkSession, model, compression_level
    )
    content = (
        F.when(F.col("kind") == "gradcam", overlay)
        .otherwise(F.col("content"))
        .alias("content")
    )
    sorted_rows = unpivoted.sortWithinPartitions(
        *results.SORTED_PHOTOS_PARTITION_COLUMNS
    )
    return sorted_rows.select(
        "image_id",
        F.col("name").alias("saved_filename"),
        content,
        *results.SORTED_PHOTOS_PARTITION_COLUMNS,
    )


def build_result_log_rows(inspected: DataFrame, writer: str) -> DataFrame:
    """Build ``result_log`` rows for the readable photos."""
    log_rows = inspected.filter(photos.is_readable()).withColumn(
        "writer", F.lit(writer)
    )
    return log_rows.select(
        "image_id", *results.result_log_columns(F.col("path")), "saved_filename"
    )


def predictions(inspected: DataFrame) -> DataFrame:
    """Build ``image_predictions`` rows, including the path of each overlay."""
    return inspected.filter(photos.is_readable()).select(
        "image_id",
        "upload_id",
        "path",
        "model_id",
        "tested_at",
        "p_ok",
        "is_defect",
        (1 - F.col("p_ok")).alias("defect_probability"),
        F.concat_ws("/", "verdict", F.lit("gradcam"), "overlay_filename").alias(
            "gradcam_path"
        ),
    )


def image_inspection_job(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Classify all stored photos, log the results, and write each photo and its heatmap partitioned by verdict."""
    warehouse = warehouse or Warehouse.scratch(spark)
    files = _read_photos(spark, data_dir).withColumn(
        "tested_at", time_literal(run_time)
    )
    model = _read_model(spark, data_dir, warehouse)
    inspected = run_inspection(files, model)
    photo_rows = build_sorted_photo_rows(inspected, model, photos.COMPACT_PNG)
    run_concurrently(
        spark,
        [
            partial(
                warehouse.merge,
                results.SORTED_PHOTOS_TABLE,
                photo_rows,
                ["image_id", "kind"],
                results.SORTED_PHOTOS_PARTITION_COLUMNS,
            ),
            partial(
                warehouse.merge,
                results.RESULT_LOG_TABLE,
                build_result_log_rows(inspected, "batch"),
                ["image_id"],
            ),
            partial(
                stored_tables.save_rejects, warehouse, build_photo_rejects(inspected)
            ),
        ],
    )
    warehouse.merge(
        results.IMAGE_PREDICTIONS_TABLE, predictions(inspected), ["image_id"]
    )
    return inspected.filter(photos.is_readable()).select(
        "image_id",
        "upload_id",
        "model_id",
        paths.file_name(F.col("path")).alias("filename"),
        "p_ok",
        "is_defect",
        verdicts.format_verdict(F.col("is_defect")).alias("prediction"),
        F.concat("verdict", F.lit("/original")).alias("original_folder"),
        F.concat("verdict", F.lit("/gradcam")).alias("gradcam_folder"),
        "saved_filename",
    )


def score_images(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the serving model's score and verdict for every readable photo, without writing any tables."""
    model = _read_model(spark, data_dir, warehouse)
    scored = photos.score_photos(
        _read_photos(spark, data_dir), [model], ["image_id", "path"]
    )
    return scored.withColumn(
        "verdict", verdicts.verdict(F.col("p_ok") < verdicts.OK_THRESHOLD)
    )


def gradcam_heatmaps(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute a Grad-CAM heatmap for each camera photo, highlighting the regions that indicate a good part."""
    model = _read_model(spark, data_dir, warehouse)

    def compute_heatmaps(images: np.ndarray) -> Sequence:
        heatmaps = compute_grad_cam(model.tile_values(split_into_tiles(images)))
        return [model.model_id] * len(images), heatmaps, heatmaps.mean(axis=(1, 2))

    output_schema = "model_id long, heatmap array<double>, mean_heat double"
    heatmap_rows = photos.read_photos(
        _read_photos(spark, data_dir, CAMERA_FOLDER),
        ["image_id"],
        compute_heatmaps,
        output_schema,
    )
    return heatmap_rows.filter(photos.is_readable()).select(
        "image_id", "model_id", "heatmap", "mean_heat"
    )


def overlay_heatmaps(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overlay each camera photo with its heatmap, and return the channel means and a diagonal sample of pixels.

    The full overlays are stored as PNG in ``heatmap_overlays``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    model = _read_model(spark, data_dir, warehouse)
    diagonal = np.arange(0, IMAGE_SIZE, TILE_SIZE)

    def render_overlays(images: np.ndarray) -> Sequence:
        blended = overlays(
            images, compute_grad_cam(model.tile_values(split_into_tiles(images)))
        )
        return (
            channel_means(blended),
            blended[:, diagonal, diagonal].astype(np.int64),
            blended,
        )

    output_schema = (
        "channel_means array<double>, diagonal_rgb array<long>, overlay binary"
    )
    rendered = photos.read_photos(
        _read_photos(spark, data_dir, CAMERA_FOLDER),
        ["image_id"],
        render_overlays,
        output_schema,
    )
    rendered = rendered.filter(photos.is_readable()).withColumns(
        {"width": F.lit(IMAGE_SIZE), "height": F.lit(IMAGE_SIZE)}
    )
    return warehouse.replace(
        "heatmap_overlays", photos.encode_png(rendered, "overlay").drop("format")
    ).drop("overlay")


def explain_image_predictions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute per-region score attributions for each camera photo, relative to a baseline of training photos."""
    model = _read_model(spark, data_dir, warehouse)
    files = _read_photos(spark, data_dir, CAMERA_FOLDER)
    background = photos.compute_background_tiles(
        _read_photos(spark, data_dir, f"{DATASET_FOLDER}train/"), model
    )
    if background is None:
        files = files.limit(0)
        background = np.zeros(GRID_SIZE * GRID_SIZE)
    explanations = photos.explain_photos(files, model, background, ["image_id"])
    return explanations.select("image_id", "base_value", "margin", "attributions")
