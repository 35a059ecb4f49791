"""KPIs and trends for the quality dashboard."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.numeric import finite
from millgauge.functions.times import (
    hour_start,
    minutes_between,
    parse_time,
    time_literal,
)
from millgauge.operators import kpis
from millgauge.operators.cleaning import timed_rows
from millgauge.sources.tables import read_table
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import (
    CORE_MEASURES,
    DEFAULT_RUN_TIME,
    FAILURE_LABEL,
    MEASURE_HEADERS,
)


def batch_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range covered by each upload."""
    readings = read_table(spark, data_dir, "sensor_readings").withColumn(
        "ts", parse_time(F.col("time_text"))
    )
    return readings.groupBy("upload_id").agg(
        F.count("ts").alias("timed_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.floor(minutes_between(F.min("ts"), F.max("ts"))).alias("span_minutes"),
    )


def alarm_cost(
    spark: SparkSession, data_dir: str, cost_per_alarm: float = kpis.COST_PER_ALARM
) -> DataFrame:
    """Return the count and cost of predicted failures per sensor upload. Uploads without predictions get zeros."""
    uploads = read_table(spark, data_dir, "upload_requests").filter(
        "file_type = 'sensor_csv'"
    )
    alarms = kpis.compute_alarm_counts(
        read_table(spark, data_dir, "sensor_predictions"), ["upload_id"], cost_per_alarm
    )
    return (
        uploads.select("upload_id", "company_id")
        .join(alarms, "upload_id", "left")
        .fillna(0)
    )


def production_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly output, first-pass rate and automation rate per machine."""
    production_log = read_table(spark, data_dir, "production_log")
    return production_log.groupBy(
        "sensor_id", hour_start(F.col("ts")).alias("hour_start")
    ).agg(*kpis.production_aggregates())


def mean_time_to_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time to repair (MTTR) per machine, with counts of records that are open or end before they start."""
    return kpis.compute_repair_stats(
        read_table(spark, data_dir, "repair_log"), ["sensor_id"]
    )


def mean_time_between_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outage count, total downtime and mean uptime between outages (MTBF) per machine."""
    return kpis.compute_outage_stats(
        read_table(spark, data_dir, "repair_log").filter("sensor_id IS NOT NULL"),
        ["sensor_id"],
    )


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily failure rate and mean core measures per machine."""
    readings = timed_rows(read_table(spark, data_dir, "sensor_readings"))
    labelled_count = F.count_if(F.col(FAILURE_LABEL).isin(0, 1))
    failure_count = F.count_if(F.col(FAILURE_LABEL) == 1)
    return readings.groupBy(
        "sensor_id", F.col("ts").cast("date").alias("trend_date")
    ).agg(
        F.count("*").alias("readings"),
        labelled_count.alias("labelled"),
        failure_count.alias("failures"),
        F.try_divide(failure_count, labelled_count).alias("failure_rate"),
        *(F.avg(finite(name)).alias(f"avg_{name}") for name in CORE_MEASURES),
    )


def dashboard_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build one KPI snapshot per machine from the sensor feed, predictions, production log and repair log.

    Each table is aggregated to one row per machine before the results are combined. The snapshot is merged into
    ``dashboard``, preserving earlier snapshots.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    feed, predictions, production, repairs = (
        read_table(spark, data_dir, name).filter("sensor_id IS NOT NULL")
        for name in (
            "sensor_feed",
            "sensor_predictions",
            "production_log",
            "repair_log",
        )
    )
    kpi_dfs = [
        kpis.compute_field_average(
            feed, ["sensor_id"], MEASURE_HEADERS["torque_nm"]
        ).select("sensor_id", "avg_value"),
        kpis.compute_alarm_counts(predictions, ["sensor_id"]).drop("predictions"),
        production.groupBy("sensor_id").agg(*kpis.production_aggregates()),
        kpis.compute_repair_stats(repairs, ["sensor_id"]).select(
            "sensor_id", "mttr_minutes"
        ),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), kpi_dfs
    )
    snapshot = unioned.groupBy("sensor_id").agg(
        time_literal(run_time).alias("metric_time"),
        *(
            F.coalesce(F.max(name), F.lit(0)).alias(name)
            for name in unioned.columns[1:]
        ),
        F.lit(kpis.NOMINAL_MTBF_MINUTES).alias("mtbf_minutes"),
    )
    history = warehouse.merge("dashboard", snapshot, ["metric_time", "sensor_id"])
    return history.filter(F.col("metric_time") == time_literal(run_time))
