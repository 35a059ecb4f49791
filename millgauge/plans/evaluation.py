"""Evaluate deployed models against ground truth."""

from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.numeric import all_finite
from millgauge.images.tiles import TileModel
from millgauge.models.registry import get_latest_active_models
from millgauge.operators import metrics
from millgauge.operators.groups import join_lookup
from millgauge.operators.photos import score_photos
from millgauge.plans.photos import select_ok_and_defect_photos
from millgauge.session import materialize
from millgauge.sources.tables import read_table
from millgauge.vocabulary import FAILURE_LABEL, IMAGE_TARGET

_MODELS_PER_PASS = 256


def _read_predictions_with_actuals(
    spark: SparkSession, data_dir: str, prediction_col: str, actual_col: str
) -> DataFrame:
    """Join predictions to the actual values of their readings, keeping only rows where both are finite."""
    predictions = read_table(spark, data_dir, "sensor_predictions").filter(
        all_finite([prediction_col])
    )
    actuals = (
        read_table(spark, data_dir, "sensor_readings")
        .filter(all_finite([actual_col]))
        .select("reading_id", actual_col)
    )
    return predictions.filter("model_id IS NOT NULL").join(actuals, "reading_id")


def _read_failure_scores_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _read_predictions_with_actuals(
        spark, data_dir, "failure_score", FAILURE_LABEL
    ).filter(F.col(FAILURE_LABEL).isin(0, 1))
    return labelled.select(
        "model_id",
        F.col("failure_score").alias("score"),
        (F.col(FAILURE_LABEL) == 1).alias("positive"),
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, F1 and log loss of each failure model."""
    return metrics.compute_confusion_metrics(
        _read_failure_scores_with_labels(spark, data_dir), ["model_id"]
    )


def best_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failure model's maximum accuracy and F1, with the decision threshold that achieves each."""
    return metrics.compute_ranking_metrics(
        _read_failure_scores_with_labels(spark, data_dir), ["model_id"]
    ).select(
        "model_id",
        (F.col("positives") + F.col("negatives")).alias("cases"),
        "best_accuracy",
        "accuracy_threshold",
        "best_f1",
        "f1_threshold",
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve of each failure model."""
    ranking_metrics = metrics.compute_ranking_metrics(
        _read_failure_scores_with_labels(spark, data_dir), ["model_id"]
    )
    return ranking_metrics.select("model_id", "positives", "negatives", "auc_score")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each torque regression model."""
    predictions = _read_predictions_with_actuals(
        spark, data_dir, "predicted_torque_nm", "torque_nm"
    )
    renamed = predictions.withColumnsRenamed(
        {"predicted_torque_nm": "predicted", "torque_nm": "measured"}
    )
    return metrics.regression_metrics(renamed, ["model_id"])


def image_model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1 and AUC of every registered image model on the test set. OK parts are the positive class.

    Each photo is decoded once per batch of models. Models without stored parameters are skipped.
    """
    image_models = read_table(spark, data_dir, "model_registry").filter(
        F.col("target") == IMAGE_TARGET
    )
    image_models = image_models.filter("intercept IS NOT NULL")
    test_photos = select_ok_and_defect_photos(
        read_table(spark, data_dir, "image_files"), "test"
    )
    models = map(TileModel.from_row, image_models.toLocalIterator())
    scored_batches = []
    while (batch := list(islice(models, _MODELS_PER_PASS))) or not scored_batches:
        scored_batches.append(materialize(score_photos(test_photos, batch, ["is_ok"])))
    predictions = reduce(DataFrame.union, scored_batches).withColumnsRenamed(
        {"p_ok": "score", "is_ok": "positive"}
    )
    model_metrics = image_models.select("model_id").join(
        metrics.compute_binary_metrics(predictions, ["model_id"]), "model_id", "left"
    )
    report = model_metrics.selectExpr(
        "model_id",
        "positives + negatives AS images",
        "accuracy",
        "f1_score",
        "auc_score",
    )
    return report.fillna({"images": 0, "f1_score": 0.0})


def current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest active model per company, process type and target, with the number of active versions."""
    registry = read_table(spark, data_dir, "model_registry")
    keys = ["company_id", "process_type", "target"]
    version_counts = (
        registry.filter("is_active")
        .groupBy(*keys)
        .agg(F.count("*").alias("active_versions"))
    )
    return join_lookup(
        get_latest_active_models(registry, keys), version_counts, keys
    ).select(
        "model_id",
        *keys,
        "version",
        "run_id",
        "created_at",
        "accuracy",
        "f1_score",
        "auc_score",
        "active_versions",
    )
