"""Read raw files from a folder or object store into the input table schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.sources.filesystem import glob_paths, qualify_path
from millgauge.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS

REPAIR_FILE_SCHEMA = "sensor_id string, failure_timestamp timestamp_ntz, resolved_timestamp timestamp_ntz, origin string"

_OBJECT_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_objects(
    spark: SparkSession, root: str, streaming: bool = False, **options: str
) -> DataFrame:
    """Return the relative ``path``, ``modified_at`` and ``content`` of every file under ``root``.

    Content is read only if it is selected. ``options`` are passed to Spark's file source; a stream leaves
    source files in place unless ``cleanSource="archive"`` is set.
    """
    reader = (
        spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS)
        if streaming
        else spark.read
    )
    binary_reader = (
        reader.format("binaryFile")
        .schema(_OBJECT_SCHEMA)
        .options(recursiveFileLookup="true", **options)
    )
    prefix = qualify_path(spark, root).rstrip("/") + "/"
    return binary_reader.load(root).select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )


def as_csv_files(objects: DataFrame) -> DataFrame:
    """Convert objects to the ``csv_files`` table schema."""
    return objects.withColumn(
        "content", F.make_valid_utf8(F.col("content").cast("string"))
    )


def as_image_files(objects: DataFrame) -> DataFrame:
    """Convert objects to the ``image_files`` table schema, using a hash of the path as ``image_id``."""
    return objects.withColumns(
        {"image_id": F.xxhash64("path"), "upload_id": F.lit(None).cast("long")}
    )


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, **options: str
) -> DataFrame:
    """Read CSV files with a header row and a common schema, split across tasks. The schema is inferred if omitted.

    Raises an error if the path does not exist.
    """
    reader = spark.read.options(
        header="true", escape='"', nullValue="NA", positiveInf="inf", negativeInf="-inf"
    )
    return reader.options(**options).csv(
        path, schema=schema, inferSchema=schema is None
    )


def read_repair_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read repair CSV files with a header row, adding each row's source ``file``. Missing paths are skipped.

    Unquoted empty fields are read as null, while quoted empty strings are preserved.
    """
    existing_paths = [path for path in paths if glob_paths(spark, path)]
    reader = spark.read.options(
        header="true", escape='"', multiLine="true", nullValue="\0"
    )
    return reader.csv(existing_paths, schema=REPAIR_FILE_SCHEMA).withColumn(
        "file", F.input_file_name()
    )
