"""Feature engineering, selection and scaling."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.numeric import finite, finite_columns, quoted, fast_round
from millgauge.functions.times import time_literal
from millgauge.models.registry import format_model_version
from millgauge.operators import features
from millgauge.operators.cleaning import find_dense_columns
from millgauge.operators.feed import deduplicate_messages, extract_measure_columns
from millgauge.operators.groups import join_lookup, measured, collect_ordered_list
from millgauge.operators.scaling import fit_scalers, standardize_value
from millgauge.operators.settings import to_settings_records, get_saved_formulas
from millgauge.plans.inputs import OFFSET_COLUMN, read_machine_history, read_stations
from millgauge.plans.stored_tables import upsert_settings
from millgauge.session import run_concurrently, materialize
from millgauge.sources.tables import (
    get_numeric_columns,
    read_table,
    create_small_table,
    spread,
)
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import (
    CORE_MEASURES,
    DEFAULT_RUN_TIME,
    FAILURE_LABEL,
    LABELS,
    MEASURES,
)

_SCALED_DECIMALS = 9


def pairwise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product, ratio and difference of every pair of core measures for each reading."""
    measures = read_table(spark, data_dir, "sensor_readings").select(
        "reading_id", *finite_columns(CORE_MEASURES)
    )
    feature_exprs = (
        f"{sql} AS {quoted(name)}"
        for name, sql in features.pairwise_sql(CORE_MEASURES).items()
    )
    return measures.selectExpr("reading_id", *feature_exprs)


def validate_formulas(
    requests: DataFrame, settings: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert each upload's saved formulas into ``checked_formulas`` with a ``valid`` flag, and return the valid ones."""
    formulas = get_saved_formulas(requests, settings, MEASURES)
    return warehouse.upsert(
        "checked_formulas", formulas, requests.select("upload_id")
    ).filter("valid")


def save_upload_scalers(readings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit a scaler per upload and upsert it into ``upload_scalers``."""
    scalers = materialize(fit_scalers(readings, ["upload_id"], MEASURES))
    return warehouse.upsert("upload_scalers", scalers, scalers.select("upload_id"))


def save_lineage(
    selected_features: DataFrame,
    uploads: DataFrame,
    used_by: str,
    warehouse: Warehouse,
    run_time: datetime,
) -> DataFrame:
    """Upsert the features a run selected for the table ``used_by`` into ``feature_lineage``, preserving other runs.

    Features used by a model are recorded under its ``run_id``, which both input DataFrames must then contain.
    """
    run_id = (
        F.col("run_id") if "run_id" in uploads.columns else F.lit(None).cast("string")
    )
    run_columns = {
        "used_by": F.lit(used_by),
        "version": format_model_version(run_time),
        "run_id": run_id,
    }
    run_keys = uploads.withColumns(run_columns).select("upload_id", *run_columns)
    return warehouse.upsert(
        "feature_lineage", selected_features.withColumns(run_columns), run_keys
    )


def formula_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Evaluate each valid user-defined formula on every reading of the file it was saved for."""
    requests = read_table(spark, data_dir, "upload_requests")
    settings = read_table(spark, data_dir, "dataset_settings")
    formulas = validate_formulas(
        requests, settings, warehouse or Warehouse.scratch(spark)
    )
    readings = read_table(spark, data_dir, "sensor_readings")
    evaluated = features.with_feature_values(
        readings, formulas, ["upload_id"], MEASURES, "inner"
    )
    exploded = evaluated.select(
        "*", F.posexplode("feature_names").alias("place", "feature_name")
    )
    return exploded.selectExpr(
        "reading_id",
        "feature_name",
        "upload_id",
        "feature_values[place] AS feature_value",
    )


def correlation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every pairwise feature of the measures and flag those correlated with failure or any failure mode."""
    scores = features.candidate_scores(
        read_table(spark, data_dir, "sensor_readings"), MEASURES, LABELS
    )
    return scores.select(
        "feature_name", "score", (F.col("score") >= features.MIN_SCORE).alias("kept")
    )


def top_k_features(
    spark: SparkSession,
    data_dir: str,
    count: int = features.TOP_FEATURES,
    ranks: Sequence[int] | None = None,
) -> DataFrame:
    """Return the pairwise features of the dense station columns that are most correlated with the final offset.

    Pass ``ranks`` to keep only the features at those ranks, for example after reviewing the full list.
    """
    units, station_columns = read_stations(spark, data_dir)
    top_features = features.top_candidates(
        units, find_dense_columns(units, station_columns, finite), OFFSET_COLUMN, count
    )
    selected = (
        top_features
        if ranks is None
        else top_features.filter(F.col("feature_rank").isin(list(ranks)))
    )
    return selected.select("feature_rank", "feature_name", "score")


def prune_collinear(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report station columns collinear with an earlier column, and write the table without them to ``pruned_stations``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    units, station_columns = read_stations(spark, data_dir)
    report = materialize(features.collinearity(units, station_columns))
    warehouse.replace(
        "pruned_stations",
        units.drop(*(row.column_name for row in report.filter("dropped").collect())),
    )
    return report


def standardize(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Convert every measure to a z-score within its upload, and write the scalers to ``upload_scalers``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    readings = read_table(spark, data_dir, "sensor_readings")
    scalers = save_upload_scalers(readings, warehouse)
    z_scores = (
        fast_round(standardize_value(finite(name), i), _SCALED_DECIMALS).alias(name)
        for i, name in enumerate(MEASURES)
    )
    return join_lookup(readings, scalers, ["upload_id"]).select(
        "reading_id", "upload_id", *z_scores, FAILURE_LABEL
    )


def apply_scaler(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Standardize live messages using scalers fitted on each machine's historical readings.

    Writes the scalers to ``machine_scalers`` and messages from machines without a scaler to ``unscaled_messages``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    fitted_scalers = fit_scalers(
        read_machine_history(spark, data_dir), ["sensor_id"], CORE_MEASURES
    )
    scalers = warehouse.replace("machine_scalers", fitted_scalers)
    messages = deduplicate_messages(read_table(spark, data_dir, "sensor_feed"))
    unmatched = join_lookup(
        messages.select("message_id", "sensor_id"), scalers, ["sensor_id"], "left_anti"
    )
    warehouse.replace(
        "unscaled_messages", unmatched.withColumn("error", F.lit("no saved scaler"))
    )
    measures = messages.select(
        "message_id", "sensor_id", *extract_measure_columns(CORE_MEASURES)
    )
    z_scores = (
        fast_round(standardize_value(F.col(name), i), _SCALED_DECIMALS).alias(name)
        for i, name in enumerate(CORE_MEASURES)
    )
    return join_lookup(measures, scalers, ["sensor_id"], "inner").select(
        "message_id", "sensor_id", *z_scores
    )


def prepare_training_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop: Sequence[str] | None = None,
) -> DataFrame:
    """Build model input from the readings by dropping ID-like, text and collinear columns and standardizing the rest.

    ``drop`` overrides the detected ID-like columns. Writes the result with all its labels to ``training_table``, and
    the reason each column was dropped to ``dropped_columns``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    readings = read_table(spark, data_dir, "sensor_readings")
    drop_reasons = features.id_and_text_columns(readings, keep=LABELS)
    if drop is not None:
        drop_reasons = {
            name: reason for name, reason in drop_reasons.items() if reason == "text"
        } | dict.fromkeys(drop, "asked")
    candidates = get_numeric_columns(readings, excluding=[*LABELS, *drop_reasons])
    collinear, scaler = run_concurrently(
        spark,
        [
            partial(features.collinear_columns, readings, candidates),
            fit_scalers(readings, [], candidates).first,
        ],
    )
    z_scores = {
        name: (finite(name) - center) / scale
        for name, center, scale in zip(candidates, scaler.centers, scaler.spreads)
        if name not in collinear
    }
    training_table = readings.select(
        "reading_id",
        F.lit(list(z_scores)).cast("array<string>").alias("feature_names"),
        F.array(*z_scores.values()).cast("array<double>").alias("features"),
        *LABELS,
    )
    report = create_small_table(
        spark, (drop_reasons | collinear).items(), "column_name string, reason string"
    )
    saved_table, _ = warehouse.replace_all(
        training_table=training_table, dropped_columns=report
    )
    return saved_table.select("reading_id", "feature_names", "features", FAILURE_LABEL)


def save_feature_lists(
    lineage: DataFrame, uploads: DataFrame, warehouse: Warehouse, run_time: datetime
) -> None:
    """Upsert each upload's list of feature names, even if empty, as the ``features`` setting of its file."""
    ordered_names = collect_ordered_list(
        "feature_name", F.struct("feature_type", "feature_rank")
    )
    feature_lists = uploads.join(
        lineage.groupBy("upload_id").agg(ordered_names.alias("names")),
        "upload_id",
        "left",
    )
    upsert_settings(
        warehouse,
        to_settings_records(
            feature_lists,
            "features",
            F.coalesce("names", F.array()),
            time_literal(run_time),
        ),
    )


def engineer_features(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """For each upload, select non-redundant pairwise features correlated with failure, plus user-defined features.

    Upserts their formulas into ``feature_lineage`` and the readings with their feature values into
    ``engineered_readings``. Only uploads that have readings in this batch are updated.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    readings = read_table(spark, data_dir, "sensor_readings")
    requests = read_table(spark, data_dir, "upload_requests")
    user_formulas = validate_formulas(
        requests, read_table(spark, data_dir, "dataset_settings"), warehouse
    )
    selected = features.select_features(
        readings, ["upload_id"], "reading_id", MEASURES, FAILURE_LABEL, user_formulas
    )
    uploads = requests.select("upload_id", "file_key").join(
        readings.select("upload_id").distinct(), "upload_id"
    )
    selected, uploads = run_concurrently(
        spark, [partial(materialize, selected), partial(measured, uploads)]
    )
    batch_features = selected.join(uploads, "upload_id", "left_semi")
    lineage = save_lineage(
        batch_features, uploads, "engineered_readings", warehouse, run_time
    )
    engineered = features.with_feature_values(
        spread(readings), lineage, ["upload_id"], MEASURES
    )
    run_concurrently(
        spark,
        [
            partial(
                warehouse.upsert,
                "engineered_readings",
                engineered,
                uploads.select("upload_id"),
            ),
            partial(save_feature_lists, lineage, uploads, warehouse, run_time),
        ],
    )
    return selected.select(
        "upload_id", "feature_name", "feature_type", "feature_rank", "score"
    )
