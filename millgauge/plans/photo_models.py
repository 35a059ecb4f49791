"""Retraining the photo model on the labelled folders and serving its predictions."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.numeric import sigmoid
from millgauge.functions.times import time_literal
from millgauge.functions.verdicts import OK_THRESHOLD, verdict
from millgauge.images.tiles import TileModel, split_into_tiles
from millgauge.models import registry
from millgauge.models.tile_training import fit_tile_model, with_tile_summaries
from millgauge.operators import metrics
from millgauge.operators.photos import (
    image_files,
    is_readable,
    read_photos,
    score_photos,
)
from millgauge.plans import stored_tables
from millgauge.plans.photos import (
    DATASET_FOLDER,
    select_ok_and_defect_photos,
    build_photo_rejects,
)
from millgauge.plans.serving import PHOTO_SCORES_TABLE
from millgauge.session import run_concurrently, stored
from millgauge.sources.tables import read_table
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import DEFAULT_RUN_TIME, IMAGE_TARGET

TILE_MODEL_NAME = "tile_filters"


def image_retrain_and_serve_job(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    retrain: bool = True,
) -> DataFrame:
    """Train and register a new photo model, then classify every photo outside the training folders.

    The current serving model is kept if ``retrain`` is false or the training folders lack a class. ``retrained`` is
    true if the serving model is not from the input registry. Verdicts are stored once per photo and model in
    ``photo_scores``; unreadable files are marked ``rejected``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    files = read_table(spark, data_dir, "image_files")
    input_registry = read_table(spark, data_dir, "model_registry")
    if retrain:
        retrain_photo_model(files, input_registry, warehouse, run_time)
    model = registry.get_serving_image_model(
        registry.load_merged_registry(input_registry, warehouse)
    )
    scored = serve_photos(
        image_files(files).filter(~F.col("path").startswith(f"{DATASET_FOLDER}train/")),
        model,
    )
    scored = stored(scored.withColumn("tested_at", time_literal(run_time)))
    predictions = scored.filter(is_readable()).select(
        "image_id", "path", "model_id", "p_ok", "verdict", "tested_at"
    )
    run_concurrently(
        spark,
        [
            partial(
                warehouse.merge,
                PHOTO_SCORES_TABLE,
                predictions,
                ["image_id", "model_id"],
            ),
            partial(stored_tables.save_rejects, warehouse, build_photo_rejects(scored)),
        ],
    )
    is_retrained = F.lit(
        input_registry.filter(F.col("model_id") == model.model_id).isEmpty()
    ).alias("retrained")
    return scored.select(
        "image_id", "path", is_retrained, "model_id", "p_ok", "verdict"
    )


def retrain_photo_model(
    files: DataFrame,
    input_registry: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
) -> None:
    """Fit tile filters on all training photos, unless a class is missing or the same data was already trained on.

    The model's parameters and test metrics are added as a row to the warehouse's copy of ``input_registry``.
    Subsequent inspections, heatmaps and camera streams on this warehouse use the new model.
    """
    train_set = select_ok_and_defect_photos(files, "train")
    run = train_set.agg(
        registry.run_id(
            TILE_MODEL_NAME, registry.fingerprint("image_id", "is_ok", "content")
        )
    )
    if (run := registry.filter_unregistered_runs(warehouse, run).first()) is None:
        return
    summaries = stored(
        with_tile_summaries(train_set, ["image_id", "upload_id", "path", "is_ok"])
    )
    stored_tables.save_rejects(warehouse, build_photo_rejects(summaries))
    if summaries.filter(is_readable()).select("is_ok").distinct().count() < 2:
        return
    model = fit_tile_model(summaries.filter(is_readable()))
    test_scores = stored(
        score_photos(
            select_ok_and_defect_photos(files, "test"), [model], ["split", "is_ok"]
        )
    )
    test_metrics = metrics.compute_binary_metrics(
        test_scores.selectExpr("split", "is_ok AS positive", "p_ok AS score"), ["split"]
    )
    test_metrics = test_metrics.agg(
        *(F.max(name).alias(name) for name in registry.METRIC_COLUMNS)
    )
    registry_entry = test_metrics.withColumns(
        {"run_id": F.lit(run.run_id)} | registry.build_image_parameter_columns(model)
    )
    registry.register_models(
        warehouse,
        registry_entry,
        TILE_MODEL_NAME,
        "image",
        IMAGE_TARGET,
        run_time,
        input_registry,
    )


def serve_photos(files: DataFrame, model: TileModel) -> DataFrame:
    """Classify each file as ``ok``, ``defect`` or ``rejected``. Readable files also get ``model_id`` and ``p_ok``."""

    def predict_margins(images: np.ndarray) -> Sequence:
        return [model.model_id] * len(images), model.margins(
            model.tile_values(split_into_tiles(images))
        )

    scored = read_photos(
        files,
        ["image_id", "upload_id", "path"],
        predict_margins,
        "model_id long, margin double",
    )
    scored = scored.withColumn("p_ok", sigmoid(F.col("margin"))).drop("margin")
    return scored.withColumn(
        "verdict", F.coalesce(verdict(F.col("p_ok") < OK_THRESHOLD), F.lit("rejected"))
    )
