"""Jobs that forecast the next machine failure and the model retraining interval."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.numeric import all_finite
from millgauge.functions.times import add_minutes, format_compact_date
from millgauge.models.arima import ARIMA_111, ARIMA_212, forecast_series
from millgauge.operators.cleaning import timed_rows
from millgauge.operators.quantiles import exact_percentiles
from millgauge.session import materialize, stored
from millgauge.sources.tables import read_table
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import FAILURE_LABEL

# Forecast horizon in steps, failure threshold, and minimum series length.
FAILURE_FORECAST_HORIZON = 100
FAILURE_THRESHOLD = 0.5
MIN_FAILURE_POINTS = 3

# Forecast horizon in steps, quantile above which a value is unusually high, and minimum series length.
RETRAIN_HORIZON = 10
RETRAIN_QUANTILE = 0.9
MIN_RETRAIN_POINTS = 20

_TIME_ORDER = ["ts", "reading_id"]


def _build_time_series(readings: DataFrame, key_col: str, value_col: str) -> DataFrame:
    return stored(
        timed_rows(readings.filter(all_finite([value_col]))).select(
            key_col, *_TIME_ORDER, value_col
        )
    )


def _first_true_step(flags: Column) -> Column:
    """Return the 1-based index of the first true element in the ``flags`` array, or null if there is none."""
    step = F.array_position(flags, True).cast("int")
    return F.when(step > 0, step)


def forecast_failures(
    readings: DataFrame, key_col: str, step_minutes: int = 1
) -> DataFrame:
    """Forecast when the failure flag series of each ``key_col`` group will reach ``FAILURE_THRESHOLD``.

    The actual interval between readings is ignored; each step counts as ``step_minutes``. If the forecast never
    reaches the threshold, ``crossed`` is false and the predicted time is the end of the horizon.
    """
    series = _build_time_series(
        readings.filter(F.col(key_col).isNotNull()), key_col, FAILURE_LABEL
    )
    series_stats = series.groupBy(key_col).agg(
        F.count("*").alias("points"), F.max("ts").alias("last_ts")
    )
    forecasts = forecast_series(
        series,
        [key_col],
        _TIME_ORDER,
        FAILURE_LABEL,
        ARIMA_111,
        FAILURE_FORECAST_HORIZON,
    )
    forecasts = forecasts.withColumn(
        "step",
        _first_true_step(F.transform("forecast", lambda x: x >= FAILURE_THRESHOLD)),
    )
    interval_minutes = (
        F.coalesce(F.col("step") - 1, F.lit(FAILURE_FORECAST_HORIZON)) * step_minutes
    )
    predicted_ts = add_minutes(F.col("last_ts"), interval_minutes)
    return forecasts.join(
        series_stats.filter(F.col("points") >= MIN_FAILURE_POINTS), key_col
    ).select(
        key_col,
        "points",
        "last_ts",
        F.col("ar")[0].alias("ar"),
        F.col("ma")[0].alias("ma"),
        interval_minutes.alias("interval_minutes"),
        F.col("step").isNotNull().alias("crossed"),
        predicted_ts.alias("predicted_ts"),
        format_compact_date(predicted_ts).alias("detected_from"),
    )


def next_failure_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    step_minutes: int = 1,
) -> DataFrame:
    """Forecast the minutes until each machine's next failure.

    Adds a row to ``forecast_log`` for each machine whose history has grown.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    readings = read_table(spark, data_dir, "sensor_readings")
    forecasts = materialize(forecast_failures(readings, "sensor_id", step_minutes))
    log_rows = forecasts.select(
        "sensor_id", "points", "interval_minutes", "detected_from"
    )
    warehouse.merge("forecast_log", log_rows, ["sensor_id", "points"])
    return forecasts


def retrain_interval(
    spark: SparkSession, data_dir: str, measure: str = "process_temp_k"
) -> DataFrame:
    """Forecast the number of steps until ``measure`` exceeds its 90th percentile, per upload."""
    readings = read_table(spark, data_dir, "sensor_readings")
    series = _build_time_series(readings, "upload_id", measure)
    thresholds = exact_percentiles(
        series, ["upload_id"], [measure], [RETRAIN_QUANTILE]
    ).select(
        "upload_id",
        F.col("value_count").alias("points"),
        F.col("percentiles")[0].alias("threshold"),
    )
    thresholds = materialize(thresholds)
    forecasts = forecast_series(
        series, ["upload_id"], _TIME_ORDER, measure, ARIMA_212, RETRAIN_HORIZON
    )
    forecasts = forecasts.join(
        thresholds.filter(F.col("points") >= MIN_RETRAIN_POINTS),
        "upload_id",
        "left_semi",
    )
    step = _first_true_step(F.transform("forecast", lambda x: x > F.col("threshold")))
    uploads = (
        readings.select("upload_id").distinct().join(thresholds, "upload_id", "left")
    )
    return uploads.join(forecasts, "upload_id", "left").select(
        "upload_id",
        F.coalesce("points", F.lit(0)).alias("points"),
        "threshold",
        F.concat("ar", "ma").alias("coefficients"),
        "forecast",
        F.coalesce(step, F.lit(RETRAIN_HORIZON)).alias("retrain_steps"),
    )
