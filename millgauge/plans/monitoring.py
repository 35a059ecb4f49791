"""Jobs that compute sensor limits, flag violations and detect outliers that limits would miss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.models.isolation import with_outlier_flags
from millgauge.operators import limits
from millgauge.operators.cleaning import infinite_cells
from millgauge.operators.groups import GLOBAL_GROUP_KEY, with_global_group_key
from millgauge.operators.quantiles import approximate_percentiles
from millgauge.operators.settings import get_saved_bounds
from millgauge.plans.inputs import read_machine_history
from millgauge.session import materialize
from millgauge.sources.tables import read_table, spread
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import CORE_MEASURES, FAILURE_LABEL, MEASURES


def _read_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "upload_requests")
    settings = read_table(spark, data_dir, "dataset_settings")
    return get_saved_bounds(requests, settings, MEASURES)


def save_upload_limits(
    readings: DataFrame, requests: DataFrame, settings: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Compute each upload's limits and upsert them, with its file key, into ``upload_limits``."""
    percentile_limits = limits.compute_percentile_limits(
        readings, ["upload_id"], MEASURES
    )
    manual_limits = get_saved_bounds(requests, settings, MEASURES).filter("valid")
    effective_limits = limits.apply_manual_overrides(
        percentile_limits, manual_limits, ["upload_id"]
    )
    file_keys = requests.select("upload_id", "file_key")
    return warehouse.upsert(
        "upload_limits",
        effective_limits.join(file_keys, "upload_id", "left"),
        readings.select("upload_id"),
    )


def sensor_limits(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return limits per upload and measure: user-defined if saved, otherwise the 5th and 95th percentiles."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("sensor_readings", "upload_requests", "dataset_settings")
    ]
    return save_upload_limits(*tables, warehouse or Warehouse.scratch(spark)).drop(
        "file_key"
    )


def sensor_limits_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each machine's percentile limits over its full history in a single pass, using mergeable sketches."""
    history = read_machine_history(spark, data_dir)
    return limits.compute_percentile_limits(
        history, ["sensor_id"], MEASURES, approximate_percentiles
    ).filter("value_count > 0")


def flag_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with the list of measures that violate its user-defined limits."""
    readings = read_table(spark, data_dir, "sensor_readings")
    bounds = _read_bounds(spark, data_dir).filter("valid")
    flagged = limits.with_violations(readings, bounds, ["upload_id"], MEASURES)
    return flagged.select(
        "reading_id", "upload_id", "is_manual_outlier", "violated_measures"
    )


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count percentile limit violations per machine and measure, and how many of them coincide with a failure."""
    history = read_machine_history(spark, data_dir)
    machine_limits = limits.compute_rounded_limits(history, ["sensor_id"], MEASURES)
    checked_values = limits.check_values_against_limits(
        history, machine_limits, ["sensor_id"], MEASURES
    )
    side = F.col("side")
    return checked_values.groupBy("sensor_id", "measure", "min_value", "max_value").agg(
        F.count("*").alias("checked"),
        F.count_if(side == "low").alias("too_low"),
        F.count_if(side == "high").alias("too_high"),
        F.count_if(side.isNotNull() & (F.col(FAILURE_LABEL) == 1)).alias(
            "failed_violations"
        ),
    )


def isolation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all readings with one fleet-wide isolation forest and flag the most anomalous 1%."""
    readings = spread(
        read_table(spark, data_dir, "sensor_readings").select(
            "reading_id", *CORE_MEASURES
        )
    )
    keyed_readings = with_global_group_key(readings, "reading_id")
    flagged = with_outlier_flags(
        keyed_readings, [GLOBAL_GROUP_KEY], "reading_id", CORE_MEASURES
    )
    return flagged.select("reading_id", "screened", "anomaly_score", "is_outlier")


def quality_monitor_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check each upload for infinite values, limit violations and outliers, without modifying the readings.

    Writes the flagged readings to ``monitored_readings``, plus the reports ``upload_checks`` (infinite value counts,
    and whether the upload was too small for outlier detection), ``limit_checks`` and ``skipped_bounds``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    readings = read_table(spark, data_dir, "sensor_readings")
    bounds = materialize(_read_bounds(spark, data_dir))
    scored = with_outlier_flags(readings, ["upload_id"], "reading_id", CORE_MEASURES)
    flagged = limits.with_violations(
        scored, bounds.filter("valid"), ["upload_id"], MEASURES
    )
    monitored = warehouse.replace(
        "monitored_readings",
        flagged.withColumn("infinite_cells", infinite_cells(MEASURES)),
    )

    upload_checks = monitored.groupBy("upload_id").agg(
        F.count("*").alias("readings"),
        F.sum("infinite_cells").alias("infinite_cells"),
        F.sum("is_outlier").alias("outliers"),
        (~F.bool_or("screened")).alias("screening_skipped"),
    )
    violations = monitored.select(
        "upload_id", F.explode("violated_measures").alias("measure")
    )
    violation_totals = violations.groupBy("upload_id", "measure").agg(
        F.count("*").alias("violations")
    )
    limit_checks = (
        bounds.filter("valid")
        .join(violation_totals, ["upload_id", "measure"], "left")
        .fillna({"violations": 0})
    )
    warehouse.replace_all(
        upload_checks=upload_checks,
        limit_checks=limit_checks.drop("valid"),
        skipped_bounds=bounds.filter("NOT valid").drop("valid"),
    )
    return monitored.select(
        "reading_id",
        "upload_id",
        "infinite_cells",
        "is_manual_outlier",
        "screened",
        "is_outlier",
    )
