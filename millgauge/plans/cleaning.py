"""Jobs that audit and clean missing or invalid values in the sensor readings and the wide station measurements table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.numeric import finite, present
from millgauge.operators import cleaning
from millgauge.operators.groups import (
    GLOBAL_GROUP_KEY,
    with_global_group_key,
    join_lookup,
    measured,
)
from millgauge.operators.imputation import gap_fills, with_fills
from millgauge.operators.ordering import with_position
from millgauge.plans.inputs import read_stations
from millgauge.session import materialize
from millgauge.sources.tables import read_table, create_small_table
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import MEASURES


def missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values in the station measurements, per column and overall."""
    return cleaning.count_missing_values(
        read_table(spark, data_dir, "station_measurements")
    )


def infinity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count infinite values per machine, which indicate sensor overflow."""
    return cleaning.count_infinite_values(
        read_table(spark, data_dir, "sensor_readings"), ["sensor_id"], MEASURES
    )


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Drop the station columns in which more than half of the values are missing.

    Writes the resulting table to ``dense_stations`` and the dropped column names to ``sparse_columns``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    units_df, station_cols = read_stations(spark, data_dir)
    dense_cols = cleaning.find_dense_columns(units_df, station_cols)
    sparse_cols = [name for name in station_cols if name not in dense_cols]
    dense_df, _ = warehouse.replace_all(
        dense_stations=units_df.drop(*sparse_cols),
        sparse_columns=create_small_table(
            spark, zip(sparse_cols), "column_name string"
        ),
    )
    return dense_df.select(
        "unit_id",
        F.lit(dense_cols).cast("array<string>").alias("column_names"),
        F.array(*map(present, dense_cols)).cast("array<double>").alias("column_values"),
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that have no missing values after excluding their upload's sparse measures."""
    complete_df = cleaning.filter_complete_rows(
        read_table(spark, data_dir, "sensor_readings"), ["upload_id"], MEASURES
    )
    renamed_df = complete_df.withColumnsRenamed(
        {"kept_names": "measure_names", "kept_values": "measure_values"}
    )
    return renamed_df.select(
        "reading_id", "upload_id", "measure_names", "measure_values"
    )


def knn_impute(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Impute each missing value in the readings from the five nearest readings in the same upload.

    Uses exact nearest-neighbour search. Writes the imputed readings to ``filled_readings``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    readings_df = read_table(spark, data_dir, "sensor_readings")
    imputed_df = materialize(
        gap_fills(readings_df, ["upload_id"], "reading_id", MEASURES).drop("donor_ids")
    )
    warehouse.replace(
        "filled_readings", with_fills(readings_df, imputed_df, "reading_id", MEASURES)
    )
    return imputed_df.select(
        "reading_id",
        F.col("column_name").alias("measure"),
        "upload_id",
        "filled_value",
        "donor_count",
    )


def knn_impute_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing value in the dense station columns from five approximate nearest neighbours."""
    units_df, station_cols = read_stations(spark, data_dir)
    dense_cols = cleaning.find_dense_columns(units_df, station_cols, finite)
    imputed_df = gap_fills(
        with_global_group_key(units_df, "unit_id"),
        [GLOBAL_GROUP_KEY],
        "unit_id",
        dense_cols,
        exact=False,
    )
    return imputed_df.select(
        "unit_id", "column_name", "donor_count", "donor_ids", "filled_value"
    )


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with a parseable timestamp, numbered chronologically per machine."""
    parsed_df = cleaning.timed_rows(
        read_table(spark, data_dir, "sensor_readings")
    ).select("reading_id", "sensor_id", "ts")
    ordered_df = with_position(parsed_df, ["sensor_id"], ["ts", "reading_id"])
    return ordered_df.select(*parsed_df.columns, F.col("position").alias("time_order"))


def assign_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign evenly spaced timestamps to the readings of uploads that have no parseable timestamps."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    uploads_with_ts_df = measured(
        cleaning.timed_rows(readings_df).select("upload_id").distinct()
    )
    missing_ts_df = join_lookup(
        readings_df.select("reading_id", "upload_id"),
        uploads_with_ts_df,
        ["upload_id"],
        "left_anti",
    )
    return cleaning.with_synthetic_timestamps(
        missing_ts_df, ["upload_id"], ["reading_id"]
    )


def detect_task_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each station measurements column is a classification or regression target."""
    units_df = read_table(spark, data_dir, "station_measurements").drop("unit_id")
    return cleaning.infer_task_types(units_df, units_df.columns)
