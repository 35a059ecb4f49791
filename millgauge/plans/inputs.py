"""Input table readers shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.numeric import all_finite
from millgauge.sources.tables import get_numeric_columns, read_table
from millgauge.vocabulary import CORE_MEASURES, FAILURE_LABEL

OFFSET_COLUMN = "final_offset"


def read_stations(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Return the wide measurements table and its station columns: all numeric columns except the id and label."""
    measurements = read_table(spark, data_dir, "station_measurements")
    return measurements, get_numeric_columns(
        measurements, excluding=["unit_id", OFFSET_COLUMN]
    )


def read_machine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with a non-null ``sensor_id``."""
    return read_table(spark, data_dir, "sensor_readings").filter(
        "sensor_id IS NOT NULL"
    )


def read_trainable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings usable for training a failure model: labelled, with all core measures finite."""
    return read_table(spark, data_dir, "sensor_readings").filter(
        all_finite(CORE_MEASURES) & F.col(FAILURE_LABEL).isin(0, 1)
    )
