"""Sampling, train/test splitting and class balancing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.operators import sampling
from millgauge.operators.groups import join_lookup
from millgauge.operators.ordering import with_position
from millgauge.operators.photos import image_files, get_labelled_photos
from millgauge.plans.inputs import read_trainable_readings
from millgauge.session import materialize
from millgauge.sources.tables import read_table
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import CORE_MEASURES, FAILURE_LABEL

SAMPLE_IMAGES = 15


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    photos = get_labelled_photos(
        read_table(spark, data_dir, "image_files"),
        read_table(spark, data_dir, "upload_requests"),
    )
    return materialize(photos.select("image_id", "upload_id", "is_defect"))


def bounded_sample(
    spark: SparkSession, data_dir: str, sample_size: int = SAMPLE_IMAGES
) -> DataFrame:
    """Return a reproducible random sample of up to ``sample_size`` photos per upload."""
    photos = image_files(read_table(spark, data_dir, "image_files")).filter(
        "upload_id IS NOT NULL"
    )
    sampled = sampling.bounded_sample(photos, ["upload_id"], "image_id", sample_size)
    return sampled.select("upload_id", "draw_no", "population", "image_id", "path")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each upload's readings 80/20 into training and test rows, independently of other uploads."""
    readings = read_table(spark, data_dir, "sensor_readings").select(
        "reading_id", "upload_id"
    )
    return sampling.exact_split(
        readings, ["upload_id"], "reading_id"
    ).withColumnRenamed("group_rows", "upload_rows")


def stratified_image_split(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split each image upload 80/20, stratified by class. Single-class uploads are recorded in ``unsplit_uploads``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    labels = _read_labels(spark, data_dir)
    class_checks = labels.groupBy("upload_id").agg(
        (F.min("is_defect") == F.max("is_defect")).alias("one_class")
    )
    errors = class_checks.filter("one_class").select(
        "upload_id", F.lit("only one class").alias("error")
    )
    split = sampling.exact_split(
        labels, ["upload_id", "is_defect"], "image_id", sampling.nearest_fifth
    )
    return join_lookup(
        split, warehouse.replace("unsplit_uploads", errors), ["upload_id"]
    ).select(
        *labels.columns,
        F.col("group_rows").alias("class_rows"),
        *(
            F.when(F.col("error").isNull(), F.col(name)).alias(name)
            for name in ("test_rows", "split")
        ),
    )


def backfill_missing_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's photos, backfilling single-class uploads with missing-class samples from other uploads."""
    labels = _read_labels(spark, data_dir)
    original = with_position(labels, ["upload_id"], ["image_id"]).withColumns(
        {
            "member_no": F.col("position") + 1,
            "borrowed": F.lit(False),
            "source_upload_id": F.col("upload_id"),
        }
    )
    missing_class_samples = sampling.sample_missing_class_rows(
        labels, "upload_id", "image_id", "is_defect"
    )
    backfilled = missing_class_samples.join(
        labels.groupBy("upload_id").count(), "upload_id"
    ).withColumns(
        {"member_no": F.col("count") + F.col("loan_no"), "borrowed": F.lit(True)}
    )
    columns = [
        "upload_id",
        "member_no",
        "borrowed",
        "is_defect",
        "image_id",
        "source_upload_id",
    ]
    return original.select(*columns).unionByName(backfilled.select(*columns))


def smote_balance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return SMOTE samples that bring each upload's minority class up to half the size of its majority class.

    The samples are flagged as ``synthetic`` and stored with the real readings in ``balanced_readings``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    readings = read_trainable_readings(spark, data_dir)
    synthetic = sampling.generate_smote_samples(
        readings, ["upload_id"], "reading_id", CORE_MEASURES, FAILURE_LABEL
    )
    balanced = readings.withColumn("synthetic", F.lit(False)).unionByName(
        synthetic.withColumn("synthetic", F.lit(True)), allowMissingColumns=True
    )
    return (
        warehouse.replace("balanced_readings", balanced)
        .filter("synthetic")
        .select(*synthetic.columns)
    )
