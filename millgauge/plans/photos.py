"""Load and preprocess product photos."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.operators.groups import join_lookup, measured
from millgauge.operators.ordering import with_position
from millgauge.operators.photos import (
    encode_png,
    decode_photos,
    image_files,
    is_readable,
    read_photos,
    requested_photos,
    with_channel_means,
)
from millgauge.plans import stored_tables
from millgauge.session import run_concurrently, materialize
from millgauge.sources.tables import read_table
from millgauge.sources.warehouse import Warehouse

DATASET_FOLDER = "dataset/"
CLASS_FOLDERS = ("defect/", "ok/")

_CHANNEL_MEAN_COLUMNS = ["mean_red", "mean_green", "mean_blue"]


def build_photo_rejects(photos: DataFrame) -> DataFrame:
    """Return the photos that failed to decode, as rows for the rejected files table."""
    return photos.filter(~is_readable()).withColumn(
        "problem", F.lit("not a complete PNG or JPEG image")
    )


def select_class_folder_photos(files: DataFrame) -> DataFrame:
    """Select the images under ``dataset/<split>/<class_name>/`` and add ``split`` and ``class_name`` columns."""
    path_parts = F.split("path", "/", 4)
    dataset_files = image_files(files, DATASET_FOLDER).filter(F.size(path_parts) == 4)
    return dataset_files.withColumns(
        {"split": F.get(path_parts, 1), "class_name": F.get(path_parts, 2)}
    )


def select_ok_and_defect_photos(files: DataFrame, *splits: str) -> DataFrame:
    """Select the photos in the ``ok`` and ``defect`` folders of ``splits`` and add an ``is_ok`` label."""
    folders = [
        f"{DATASET_FOLDER}{split}/{folder}"
        for split in splits
        for folder in CLASS_FOLDERS
    ]
    return select_class_folder_photos(image_files(files, *folders)).withColumn(
        "is_ok", F.col("class_name") == "ok"
    )


def image_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's dimensions and detected format, and whether its file extension matches that format."""
    photos = read_photos(
        image_files(read_table(spark, data_dir, "image_files")), ["image_id", "path"]
    )
    extension_matches = F.lower("path").endswith(".png") == (F.col("format") == "png")
    return photos.withColumns(
        {"readable": is_readable(), "ending_matches": extension_matches}
    )


def image_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder-per-class dataset as a labelled table. Classes are indexed in name order within each split."""
    photos = select_class_folder_photos(read_table(spark, data_dir, "image_files"))
    join_keys = ["split", "class_name"]
    classes = measured(
        with_position(photos.select(*join_keys).distinct(), ["split"], ["class_name"])
    )
    return join_lookup(
        read_photos(photos, ["image_id", "path", *join_keys]), classes, join_keys
    ).select(
        "image_id",
        "path",
        *join_keys,
        F.col("position").cast("int").alias("class_index"),
        "width",
        "height",
    )


def ingest_image_uploads(
    requests: DataFrame, files: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Store the dimensions, format and label of the requested photos. Return all of them, including unreadable ones.

    Photos are decoded before the join with their requests, so the join never shuffles image bytes.
    """
    upload_files = image_files(files).filter("upload_id IS NOT NULL")
    photos = materialize(
        requested_photos(
            read_photos(upload_files, ["image_id", "upload_id", "path"]), requests
        )
    )
    readable = stored_tables.conform_to_schema(
        stored_tables.IMAGES_TABLE, photos.filter(is_readable())
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.merge,
                stored_tables.IMAGES_TABLE,
                readable,
                ["upload_id", "image_id"],
            ),
            partial(stored_tables.save_rejects, warehouse, build_photo_rejects(photos)),
        ],
    )
    stored_tables.save_uploads(
        warehouse,
        stored_tables.with_upload_metadata(requests.filter("file_type = 'image'")),
    )
    return photos


def image_upload_ingest_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the requested image batches into the uploads and images tables; unreadable files are rejected."""
    requests = read_table(spark, data_dir, "upload_requests")
    files = read_table(spark, data_dir, "image_files")
    return ingest_image_uploads(
        requests, files, warehouse or Warehouse.scratch(spark)
    ).select(
        "image_id",
        "upload_id",
        "path",
        F.when(is_readable(), "stored").otherwise("rejected").alias("status"),
        "width",
        "height",
        "format",
        F.when(is_readable(), F.col("is_defect")).alias("is_defect"),
    )


def prepare_images(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Convert each readable photo to a uniform RGB model input, and return its channel means and pixel checksum.

    The inputs are stored losslessly as PNG in ``prepared_images``. The checksum is null for JPEG sources, because
    decoders may differ in the least significant bit.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    files = image_files(read_table(spark, data_dir, "image_files"))
    readable = with_channel_means(
        decode_photos(files, ["image_id"]).filter(is_readable()), "pixels"
    )
    means = [
        (F.col("channel_means")[index] / 255).alias(name)
        for index, name in enumerate(_CHANNEL_MEAN_COLUMNS)
    ]
    prepared = readable.select(
        "image_id", "width", "height", "format", *means, "pixels"
    )
    stored = warehouse.replace(
        "prepared_images",
        encode_png(prepared.withColumn("pixel_md5", F.md5("pixels")), "pixels"),
    )
    stored_tables.save_rejects(
        warehouse, build_photo_rejects(files.join(stored, "image_id", "left"))
    )
    checksum = F.when(F.col("format") == "png", F.col("pixel_md5")).alias("pixel_md5")
    return stored.select(
        "image_id", "width", "height", *_CHANNEL_MEAN_COLUMNS, checksum
    )
