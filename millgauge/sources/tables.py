"""Helpers for input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from millgauge.sources.filesystem import get_file_size

# By default, a file stream ignores files more than a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_SPLIT_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int = 64 * 2**30,
) -> DataFrame:
    """Read a table as a stream that also picks up new Parquet files. A backlog is split across micro-batches."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # A file stream accepts a plain path only if it is a folder, whereas a glob can match a file or a folder.
    return reader.options(
        maxBytesPerTrigger=max_bytes_per_trigger, **NO_FILE_AGE_LIMIT_OPTIONS
    ).parquet(f"{data_dir}/{{{name}}}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are not shuffled."""
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    is_large = (
        len(files) >= num_cores
        or sum(get_file_size(spark, file) for file in files) > num_cores * _SPLIT_BYTES
    )
    return df if is_large else df.repartition(num_cores)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as column names or a report. Short rows are null-padded."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_numeric_columns(df: DataFrame, excluding: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    excluded_cols = set(excluding)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded_cols
    ]
