"""Jobs that train image classifiers to distinguish good parts from defective ones."""

from datetime import datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.verdicts import OK_THRESHOLD
from millgauge.models import logistic
from millgauge.models.candidates import Task
from millgauge.models.registry import (
    METRIC_COLUMNS,
    fingerprint,
    register_models,
    save_upload_models,
    timestamped_run_id,
)
from millgauge.models.search import ModelSearch, positive_probability
from millgauge.operators import metrics, sampling
from millgauge.operators.groups import join_lookup, measured
from millgauge.operators.photos import (
    image_files,
    is_readable,
    get_labelled_photos,
    with_descriptors,
)
from millgauge.plans import stored_tables
from millgauge.plans.photos import select_ok_and_defect_photos, build_photo_rejects
from millgauge.session import run_concurrently, materialize
from millgauge.sources.tables import read_table
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import DEFAULT_RUN_TIME, IMAGE_TARGET

PHOTO_MODEL_NAME = "photo_model"
UPLOAD_MODELS_TABLE = "upload_image_models"
MIN_CLASS_IMAGES = 2
NUM_PHOTO_CANDIDATES = 5

# An upload often has fewer photos than features, so its model needs strong regularization.
_UPLOAD_PENALTY = 0.05


def folder_image_training_job(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    max_models: int | None = NUM_PHOTO_CANDIDATES,
) -> DataFrame:
    """Compare up to ``max_models`` classifiers on the training folders and score the test folders with the best one.

    Class 1 is a good part. Saves the best model as ``photo_model``, along with the leaderboard and its test metrics,
    and registers it. A rerun on the same training photos reuses the saved model.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    files = select_ok_and_defect_photos(
        read_table(spark, data_dir, "image_files"), "train", "test"
    )
    featurized = materialize(
        with_descriptors(files, ["image_id", "path", "split", "is_ok"])
    )
    stored_tables.save_rejects(warehouse, build_photo_rejects(featurized))
    dataset = featurized.filter(is_readable()).withColumns(
        {
            "features": array_to_vector(F.col("point")),
            "label": F.col("is_ok").cast("int"),
        }
    )
    train_set = dataset.filter("split = 'train'")
    test_set = dataset.filter("split = 'test'")

    run_id_expr = timestamped_run_id(
        PHOTO_MODEL_NAME, run_time, fingerprint("image_id", "label", "point")
    )
    num_rows, num_classes, run_id = train_set.agg(
        F.count("*"), F.count_distinct("label"), run_id_expr
    ).first()
    scored = test_set.withColumn("score", F.lit(None).cast("double"))
    if num_classes == 2:
        if not (model_path := warehouse.saved_by(PHOTO_MODEL_NAME, run_id)):
            search = ModelSearch(train_set, "image_id", Task.BINARY, num_rows).compare(
                max_models
            )
            best_model = PipelineModel(search.refit())
            model_path = warehouse.save_model(
                PHOTO_MODEL_NAME, best_model, run_id, leaderboard=search.leaderboard()
            )
        predictions = PipelineModel.load(model_path).transform(test_set)
        scored = predictions.withColumns(
            {"score": positive_probability(), "positive": F.col("is_ok")}
        )
        test_metrics = warehouse.replace(
            f"{PHOTO_MODEL_NAME}_metrics",
            metrics.compute_binary_metrics(scored, ["split"]),
        )
        test_metrics = test_metrics.agg(
            F.lit(run_id).alias("run_id"),
            *(F.max(name).alias(name) for name in METRIC_COLUMNS),
        )
        register_models(
            warehouse,
            test_metrics,
            PHOTO_MODEL_NAME,
            "image",
            IMAGE_TARGET,
            run_time,
            model_path=model_path,
        )
    return scored.select(
        "image_id",
        "path",
        F.col("label").alias("class_index"),
        F.col("score").alias("p_ok"),
        (F.col("score") >= OK_THRESHOLD).cast("int").alias("predicted_index"),
    )


def upload_image_training_job(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Train, evaluate and register a defect classifier per image upload, sampling a missing class from other uploads.

    The models are stored in ``upload_image_models``; uploads with too few photos go to ``untrained_image_uploads``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    files = image_files(read_table(spark, data_dir, "image_files")).filter(
        "upload_id IS NOT NULL"
    )
    featurized = with_descriptors(files, ["image_id", "upload_id", "path"])
    requests = read_table(spark, data_dir, "upload_requests")
    featurized = materialize(get_labelled_photos(featurized, requests))
    originals = featurized.filter(is_readable()).select(
        "upload_id", "image_id", "is_defect", "point"
    )
    sampled_ids = sampling.sample_missing_class_rows(
        originals, "upload_id", "image_id", "is_defect"
    )
    sampled = join_lookup(
        sampled_ids, originals.select("image_id", "point"), ["image_id"]
    ).select(*originals.columns, "loan_no")
    dataset = materialize(originals.unionByName(sampled, allowMissingColumns=True))

    is_defect = F.col("is_defect")
    is_original = F.col("loan_no").isNull()
    upload_stats = dataset.groupBy("upload_id").agg(
        F.count_if(is_original & ~is_defect).alias("own_ok"),
        F.count_if(is_original & is_defect).alias("own_defect"),
        F.count("loan_no").cast("int").alias("borrowed"),
        (
            F.least(F.count_if(is_defect), F.count_if(~is_defect)) >= MIN_CLASS_IMAGES
        ).alias("trained"),
    )
    trainable = join_lookup(
        dataset, upload_stats.filter("trained"), ["upload_id"], "left_semi"
    )
    test_metrics, *_ = run_concurrently(
        spark,
        [
            partial(_train_per_upload, trainable, warehouse, run_time),
            partial(
                stored_tables.save_rejects, warehouse, build_photo_rejects(featurized)
            ),
            partial(
                warehouse.replace,
                "untrained_image_uploads",
                upload_stats.filter("NOT trained"),
            ),
        ],
    )
    input_registry = read_table(spark, data_dir, "model_registry")
    new_models = test_metrics.join(requests, "upload_id")
    register_models(
        warehouse,
        new_models,
        UPLOAD_MODELS_TABLE,
        "image",
        "image_defect",
        run_time,
        input_registry,
    )
    return upload_stats.join(test_metrics.drop("run_id"), "upload_id", "left").fillna(
        {"test_images": 0}
    )


def _train_per_upload(
    members: DataFrame, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Fit and save one model per upload, and return its metrics on a stratified 20% test split."""
    dataset = sampling.exact_split(members, ["upload_id", "is_defect"], "image_id")
    dataset = materialize(dataset.withColumn("label", F.col("is_defect").cast("int")))
    fitted = logistic.fit_logistic(
        dataset.filter("split = 'train'"), ["upload_id"], "image_id", _UPLOAD_PENALTY
    )
    run_id_expr = timestamped_run_id(
        UPLOAD_MODELS_TABLE,
        run_time,
        "upload_id",
        fingerprint("image_id", "is_defect", "point"),
    )
    runs = measured(members.groupBy("upload_id").agg(run_id_expr))
    models = save_upload_models(warehouse, UPLOAD_MODELS_TABLE, fitted, runs, run_time)
    test_set = join_lookup(dataset.filter("split = 'test'"), models, ["upload_id"])
    scored = test_set.withColumns(
        {"score": logistic.probability(), "positive": F.col("is_defect")}
    )
    test_metrics = metrics.compute_binary_metrics(scored, ["upload_id", "run_id"])
    return materialize(
        test_metrics.selectExpr(
            "upload_id",
            "run_id",
            "positives + negatives AS test_images",
            *METRIC_COLUMNS,
        )
    )
