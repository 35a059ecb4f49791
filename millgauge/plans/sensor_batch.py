"""End-to-end sensor batch job for all uploads: from raw readings to models, warehouse tables and KPIs.

Stored rows and KPIs keep the raw values. Imputed and scaled values are used only by the models, whose feature
selection and scalers are fitted on the training rows alone.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.numeric import finite, finite_array, share
from millgauge.functions.times import time_literal
from millgauge.models import logistic
from millgauge.models.registry import (
    fingerprint,
    register_models,
    save_upload_models,
    timestamped_run_id,
)
from millgauge.operators import features, kpis, metrics
from millgauge.operators.cleaning import sparse_column_names
from millgauge.operators.groups import join_lookup, measured, collect_ordered_list
from millgauge.operators.imputation import gap_fills, with_fills
from millgauge.operators.sampling import exact_split
from millgauge.operators.settings import to_settings_records
from millgauge.plans import ingest, stored_tables
from millgauge.plans.features import (
    save_feature_lists,
    save_lineage,
    save_upload_scalers,
    validate_formulas,
)
from millgauge.plans.forecasting import forecast_failures
from millgauge.plans.monitoring import save_upload_limits
from millgauge.plans.sensor_training import MIN_CLASS_ROWS
from millgauge.session import run_concurrently, materialize, stored
from millgauge.sources.tables import read_table, create_small_table
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import (
    DEFAULT_RUN_TIME,
    FAILURE_LABEL,
    MEASURES,
    FAILURE_MODES,
)

UPLOAD_MODELS_TABLE = "upload_failure_models"

_UPLOAD_KEYS = ["upload_id"]
_REPAIR_KEYS = ["sensor_id", "failure_timestamp", "resolved_timestamp"]
_PENALTIES = (0.05, 0.005, 0.0005)
_log = logging.getLogger(__name__)


def sensor_batch_job(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Clean each upload, derive features, set limits, forecast, train, store the results and return its KPIs."""
    table_names = (
        "sensor_readings",
        "upload_requests",
        "dataset_settings",
        "repair_log",
    )
    tables = [read_table(spark, data_dir, name) for name in table_names]
    return run_sensor_batch(*tables, warehouse or Warehouse.scratch(spark), run_time)


def run_sensor_batch(
    readings: DataFrame,
    requests: DataFrame,
    settings_updates: DataFrame,
    repairs: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
) -> DataFrame:
    """Run the job on the given tables and return this run's ``upload_kpis`` rows for their uploads."""
    profiles = materialize(_profile_uploads(readings))
    run_ts = time_literal(run_time)
    uploads = profiles.join(requests, "upload_id", "left")
    trainable_readings = join_lookup(
        readings, measured(profiles.filter("trained")), _UPLOAD_KEYS, "inner"
    )
    masked_measures = (
        F.when(~F.array_contains("dropped_columns", name), finite(name)).alias(name)
        for name in MEASURES
    )
    unimputed = trainable_readings.select(
        "upload_id", "reading_id", F.col(FAILURE_LABEL).alias("label"), *masked_measures
    )
    trainable_uploads = uploads.filter("trained")
    target = F.when(F.col("has_target"), F.array(F.lit(FAILURE_LABEL))).otherwise(
        F.array()
    )
    (lineage, model_metrics), *_ = run_concurrently(
        warehouse.spark,
        [
            lambda: train_upload_models(
                unimputed,
                MEASURES,
                trainable_uploads,
                settings_updates,
                warehouse,
                UPLOAD_MODELS_TABLE,
                run_time,
            ),
            lambda: _log_forecasts(trainable_readings, warehouse, run_time),
            lambda: save_upload_limits(readings, requests, settings_updates, warehouse),
            lambda: save_upload_scalers(readings, warehouse),
            lambda: stored_tables.save_readings(
                warehouse, ingest.pack_readings(readings), run_time
            ),
            lambda: stored_tables.save_targets(
                warehouse, ingest.packed_targets(readings)
            ),
            lambda: stored_tables.upsert_settings(
                warehouse, to_settings_records(uploads, "target", target, run_ts)
            ),
            lambda: ingest.append_production_log(readings, warehouse, run_time),
            lambda: warehouse.merge(
                "repairs", ingest.with_repair_duration_and_source(repairs), _REPAIR_KEYS
            ),
        ],
    )
    kpi_rows = _build_kpi_rows(
        profiles, model_metrics, _compute_upload_mttr(readings, repairs)
    ).withColumn("metric_time", run_ts)
    metrics_with_company = model_metrics.join(
        requests.select("upload_id", "company_id"), "upload_id", "left"
    )
    upsert_keys = profiles.select("upload_id", run_ts.alias("metric_time"))
    report, *_ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.upsert("upload_kpis", kpi_rows, upsert_keys),
            lambda: register_models(
                warehouse,
                metrics_with_company,
                UPLOAD_MODELS_TABLE,
                "sensor_csv",
                FAILURE_LABEL,
                run_time,
            ),
            lambda: save_feature_lists(lineage, trainable_uploads, warehouse, run_time),
        ],
    )
    stored_tables.save_uploads(warehouse, uploads)
    return report.drop("metric_time")


def _profile_uploads(readings: DataFrame) -> DataFrame:
    """Compute summary statistics for each upload in a single pass over the raw readings."""
    failure = F.col(FAILURE_LABEL)
    has_target = F.count(failure) > 0
    has_modes = F.count(F.coalesce(*FAILURE_MODES)) > 0
    return readings.groupBy("upload_id").agg(
        sparse_column_names(MEASURES).alias("dropped_columns"),
        F.count("*").alias("prod_count"),
        F.coalesce(F.avg(finite("torque_nm")), F.lit(0.0)).alias("avg_value"),
        share(failure.isNull() | (failure == 0)).alias("first_time_pass_rate"),
        (
            F.least(F.count_if(failure == 0), F.count_if(failure == 1))
            >= MIN_CLASS_ROWS
        ).alias("trained"),
        has_target.alias("has_target"),
        stored_tables.task_type(has_target, has_modes).alias("task_type"),
    )


def _impute_and_split(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values and assign each reading to the training or test split.

    The 80/20 split is stratified by class, so that rare failures appear in both sets.
    """
    split, fill_values = run_concurrently(
        readings.sparkSession,
        [
            lambda: exact_split(readings, [*_UPLOAD_KEYS, "label"], "reading_id"),
            lambda: gap_fills(readings, _UPLOAD_KEYS, "reading_id", columns),
        ],
    )
    return stored(
        with_fills(split, fill_values, "reading_id", columns).select(
            *readings.columns, "split"
        )
    )


def train_upload_models(
    readings: DataFrame,
    columns: Sequence[str],
    uploads: DataFrame,
    settings_updates: DataFrame,
    warehouse: Warehouse,
    table: str,
    run_time: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Tune a ``label`` classifier per upload. Return the feature lineage, and the test metrics with alarm counts.

    The best models are stored in ``table``, alongside ``<table>_leaderboard`` and ``<table>_importances``. A model's
    ``run_id`` fingerprints its readings and formulas, and its row lists the features it was fitted with.
    """
    imputed, formulas = run_concurrently(
        warehouse.spark,
        [
            lambda: _impute_and_split(readings, columns),
            lambda: validate_formulas(uploads, settings_updates, warehouse),
        ],
    )
    is_labelled = F.col("label").isin(0, 1)
    is_training = is_labelled & (F.col("split") == "train")
    is_test = is_labelled & (F.col("split") == "test")

    selected = features.select_features(
        imputed.filter(is_training),
        _UPLOAD_KEYS,
        "reading_id",
        columns,
        "label",
        formulas,
    )
    runs = _compute_run_ids(readings, columns, formulas, table, run_time)
    lineage = save_lineage(
        selected.join(runs, "upload_id"), runs, table, warehouse, run_time
    )
    derived_values = F.transform(
        "feature_values", lambda value: F.when(F.abs(value) < float("inf"), value)
    )
    examples = features.with_feature_values(
        imputed, lineage, _UPLOAD_KEYS, columns
    ).select(
        "upload_id",
        "reading_id",
        "split",
        "label",
        F.concat(finite_array(columns), derived_values).alias("point"),
    )
    examples = stored(examples)

    variants = [
        logistic.Variant(f"ridge {penalty} on {name}", penalty, num_inputs)
        for name, num_inputs in [
            ("measures", len(columns)),
            ("measures and features", None),
        ]
        for penalty in _PENALTIES
    ]
    best_models, leaderboards = logistic.search_logistic(
        examples.filter(is_training), _UPLOAD_KEYS, "reading_id", variants
    )
    save = partial(save_upload_models, warehouse, runs=runs, run_time=run_time)
    feature_list = collect_ordered_list(
        F.struct("feature_name", "formula"), "feature_name"
    ).alias("features")
    models = save(
        table,
        best_models.join(
            lineage.groupBy("upload_id").agg(feature_list), "upload_id", "left"
        ),
    )
    model_metrics, *_ = run_concurrently(
        warehouse.spark,
        [
            partial(_compute_metrics_and_alarms, examples, models, is_test),
            partial(save, f"{table}_leaderboard", leaderboards),
            partial(save, f"{table}_importances", _importances(models, columns)),
        ],
    )
    return lineage, model_metrics.join(runs, "upload_id")


def _compute_run_ids(
    readings: DataFrame,
    columns: Sequence[str],
    formulas: DataFrame,
    name: str,
    run_time: datetime,
) -> DataFrame:
    reading_hashes = readings.groupBy("upload_id").agg(
        fingerprint("reading_id", "label", *columns).alias("readings")
    )
    formula_hashes = formulas.groupBy("upload_id").agg(
        fingerprint("formula").alias("formulas")
    )
    run_id = timestamped_run_id(name, run_time, "upload_id", "readings", "formulas")
    return measured(
        reading_hashes.join(formula_hashes, "upload_id", "left").select(
            "upload_id", run_id
        )
    )


def _compute_metrics_and_alarms(
    examples: DataFrame, models: DataFrame, is_test: Column
) -> DataFrame:
    scored = join_lookup(examples, models, _UPLOAD_KEYS).withColumn(
        "score", logistic.probability()
    )
    scored = stored(scored.select("upload_id", "split", "label", "score"))
    test_metrics = metrics.compute_binary_metrics(
        scored.filter(is_test).withColumn("positive", F.col("label") == 1), _UPLOAD_KEYS
    )
    predictions = scored.withColumn(
        "predicted_failure", F.col("score") >= metrics.DECISION_THRESHOLD
    )
    return materialize(
        kpis.compute_alarm_counts(predictions, _UPLOAD_KEYS).join(
            test_metrics, "upload_id", "left"
        )
    )


def _importances(models: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute feature importances for each upload's model as the absolute standardized coefficients."""
    input_names = F.concat(
        F.lit(list(columns)), F.coalesce("features.feature_name", F.array())
    )
    abs_coefficients = F.transform(
        "coefficients", lambda coefficient: F.abs(coefficient)
    )
    importances = models.withColumns(
        {"input_name": input_names, "importance": abs_coefficients}
    )
    exploded = importances.selectExpr(
        "upload_id",
        "array_max(importance) AS most",
        "inline(arrays_zip(input_name, importance))",
    )
    return exploded.withColumn(
        "scaled_importance", F.try_divide("importance", "most")
    ).drop("most")


def _log_forecasts(
    readings: DataFrame, warehouse: Warehouse, run_time: datetime
) -> None:
    """Log each upload's next-failure forecast. Errors are recorded in ``skipped_steps`` and do not fail the job."""
    try:
        forecasts = forecast_failures(readings, "upload_id")
        log_entries = forecasts.select(
            "upload_id", "points", "interval_minutes", "detected_from"
        )
        warehouse.merge("upload_forecast_log", log_entries, ["upload_id", "points"])
    except Exception as error:
        _log.exception("The failure forecast was skipped.")
        error_rows = [
            ("failure forecast", run_time, f"{type(error).__name__}: {error}")
        ]
        skipped_steps = create_small_table(
            warehouse.spark,
            error_rows,
            "step string, run_time timestamp_ntz, error string",
        )
        warehouse.merge("skipped_steps", skipped_steps, ["step", "run_time"])


def _compute_upload_mttr(readings: DataFrame, repairs: DataFrame) -> DataFrame:
    """Compute each upload's mean time to repair (MTTR), pre-aggregating repairs per machine before the join."""
    machines = readings.select("upload_id", "sensor_id").dropna().distinct()
    machine_stats = join_lookup(
        machines,
        kpis.compute_repair_stats(repairs, ["sensor_id"]),
        ["sensor_id"],
        "inner",
    )
    weighted_mean = F.try_divide(
        F.sum(F.col("mttr_minutes") * F.col("repairs")), F.sum("repairs")
    )
    return machine_stats.groupBy("upload_id").agg(weighted_mean.alias("mttr_minutes"))


def _build_kpi_rows(
    profiles: DataFrame, model_metrics: DataFrame, upload_mttr: DataFrame
) -> DataFrame:
    joined = profiles.join(model_metrics, "upload_id", "left").join(
        upload_mttr, "upload_id", "left"
    )
    return joined.fillna({"mttr_minutes": 0.0, "alarm_count": 0, "q_cost": 0.0}).select(
        "upload_id",
        "dropped_columns",
        "prod_count",
        "avg_value",
        "first_time_pass_rate",
        "mttr_minutes",
        F.lit(kpis.NOMINAL_MTBF_MINUTES).alias("mtbf_minutes"),
        F.lit(1.0).alias("automation_rate"),
        "trained",
        "auc_score",
        "alarm_count",
        "q_cost",
    )
