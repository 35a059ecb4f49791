"""Score raw readings and photos with the latest models registered in the warehouse by the training jobs."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.times import time_literal
from millgauge.functions.verdicts import OK_THRESHOLD, verdict
from millgauge.models.isolation import with_isolation_scores
from millgauge.models.registry import load_latest_pipeline
from millgauge.models.search import positive_probability
from millgauge.operators.groups import GLOBAL_GROUP_KEY, with_global_group_key
from millgauge.operators.metrics import DECISION_THRESHOLD
from millgauge.operators.photos import image_files, is_readable, with_descriptors
from millgauge.plans.image_training import folder_image_training_job
from millgauge.plans.scoring import READING_PREDICTIONS_TABLE
from millgauge.plans.sensor_training import sensor_model_training_job
from millgauge.session import stored
from millgauge.sources.tables import read_table, spread
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import (
    CORE_MEASURES,
    DEFAULT_RUN_TIME,
    FAILURE_LABEL,
    IMAGE_TARGET,
)

PHOTO_SCORES_TABLE = "photo_scores"


def serve_failure_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Score each reading with the latest trained failure model, and add a fleet-wide anomaly score.

    If the warehouse has no such model, one is trained first; with too little training data, failure scores are null.
    Predictions are stored once per model in ``reading_predictions``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    readings = spread(
        read_table(spark, data_dir, "sensor_readings").select(
            "reading_id", "upload_id", *CORE_MEASURES
        )
    )
    anomaly_scored = with_isolation_scores(
        with_global_group_key(readings, "reading_id"),
        [GLOBAL_GROUP_KEY],
        "reading_id",
        CORE_MEASURES,
    )
    train_fn = partial(sensor_model_training_job, spark, data_dir, warehouse, run_time)
    predictions = _with_scores(
        anomaly_scored, warehouse, FAILURE_LABEL, train_fn
    ).select(
        "reading_id",
        "upload_id",
        "model_id",
        F.col("score").alias("failure_score"),
        (F.col("score") >= DECISION_THRESHOLD).alias("predicted_failure"),
        "anomaly_score",
    )
    return _log_predictions(
        predictions, warehouse, READING_PREDICTIONS_TABLE, "reading_id", run_time
    )


def serve_photo_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return each readable photo's score and verdict from the latest classifier trained on the labelled folders.

    If the warehouse has no such model, one is trained first; if the folders lack a class, the scores are null.
    Predictions are stored once per model in ``photo_scores``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    descriptors = with_descriptors(
        image_files(read_table(spark, data_dir, "image_files")), ["image_id", "path"]
    )
    vectors = descriptors.filter(is_readable()).withColumn(
        "features", array_to_vector(F.col("point"))
    )
    train_fn = partial(folder_image_training_job, spark, data_dir, warehouse, run_time)
    scored = _with_scores(vectors, warehouse, IMAGE_TARGET, train_fn).withColumnRenamed(
        "score", "p_ok"
    )
    classified = scored.withColumn("verdict", verdict(F.col("p_ok") < OK_THRESHOLD))
    predictions = classified.select("image_id", "path", "model_id", "p_ok", "verdict")
    return _log_predictions(
        predictions, warehouse, PHOTO_SCORES_TABLE, "image_id", run_time
    )


def _with_scores(
    df: DataFrame, warehouse: Warehouse, target: str, train_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Add the ``model_id`` of the latest model for ``target``, and its positive-class probability as ``score``."""
    if (latest := load_latest_pipeline(warehouse, target)) is None:
        train_fn()
        latest = load_latest_pipeline(warehouse, target)
    if latest is None:
        return df.withColumns(
            {"model_id": F.lit(None).cast("long"), "score": F.lit(None).cast("double")}
        )
    model_id, model = latest
    score_columns = {
        "model_id": F.lit(model_id).cast("long"),
        "score": positive_probability(),
    }
    return model.transform(df).withColumns(score_columns)


def _log_predictions(
    predictions: DataFrame,
    warehouse: Warehouse,
    table: str,
    id_column: str,
    run_time: datetime,
) -> DataFrame:
    predictions = stored(predictions)
    timestamped = predictions.filter("model_id IS NOT NULL").withColumn(
        "tested_at", time_literal(run_time)
    )
    warehouse.merge(table, timestamped, [id_column, "model_id"])
    return predictions
