"""Ingest sensor CSV files with arbitrary schemas, then train and register a model per upload from the stored rows.

An upload's feature vector (``point``) holds only its own inputs, so files with different column counts are trained in
one run. To avoid data leakage, imputation, feature selection, scaling and model fitting use only the training split.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions import csv_text
from millgauge.models import logistic, registry
from millgauge.operators import metrics, point_features
from millgauge.operators.cleaning import MAX_MISSING_RATIO
from millgauge.operators.features import TOP_FEATURES
from millgauge.operators.groups import (
    GLOBAL_GROUP_KEY,
    with_global_group_key,
    join_lookup,
    measured,
    collect_ordered_list,
)
from millgauge.operators.imputation import with_filled_points
from millgauge.operators.ordering import with_running_aggregates
from millgauge.operators.quantiles import exact_percentiles
from millgauge.operators.sampling import with_split_and_fold
from millgauge.operators.scaling import fit_point_scalers
from millgauge.operators.settings import with_saved_targets
from millgauge.plans.csv_ingest import ingest_csv_uploads
from millgauge.plans.stored_tables import (
    RAW_RECORDS_TABLE,
    UPLOADS_TABLE,
    read_requested_rows,
)
from millgauge.session import run_concurrently, stored
from millgauge.sources.tables import read_table
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import DEFAULT_RUN_TIME, FAILURE_HEADER, FAILURE_MODE_HEADERS

MODELS_TABLE = "file_models"
FORMULAS_TABLE = "file_model_formulas"
LEADERBOARDS_TABLE = "file_model_leaderboards"
SCORES_TABLE = "file_model_scores"
CHOICES = "file_targets"
LIMITS = "file_limits"
SCALERS = "file_scalers"
UNTRAINED = "untrained_files"

MIN_CLASS_RECORDS = 5

_UPLOAD_KEYS = ["upload_id"]
_EXCLUDED_INPUTS = ["UDI", FAILURE_HEADER, *FAILURE_MODE_HEADERS]
_FEATURE_SUBSETS = {
    "inputs": {"inputs": -TOP_FEATURES},
    "inputs and features": {},
    "features": {"start": -TOP_FEATURES},
}
_MODEL_VARIANTS = [
    logistic.Variant(f"ridge {penalty} on {name}", penalty, **subset_kwargs)
    for name, subset_kwargs in _FEATURE_SUBSETS.items()
    for penalty in (0.05, 0.005)
]


def csv_to_model_job(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Ingest the requested sensor files, train a model for each on its own columns, and score all their records."""
    warehouse = warehouse or Warehouse.scratch(spark)
    requests = read_table(spark, data_dir, "upload_requests")
    files = read_table(spark, data_dir, "csv_files")
    ingest_csv_uploads(requests, files, warehouse, run_time, keep_raw=True)
    return train_and_score_stored_files(
        requests, read_table(spark, data_dir, "dataset_settings"), warehouse, run_time
    )


def train_and_score_stored_files(
    requests: DataFrame, settings: DataFrame, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Train on the fully ingested uploads in ``requests`` and return each record's ``label``, ``split`` and ``score``.

    ``target_column`` is the first candidate present in the file, checking the saved targets before the request's.
    ``input_names`` are the other numeric columns that are at most 50% missing, excluding row counters and failure
    flags. An upload with at least one input and five records per class is trained on 80% of its labelled records, and
    is retrained only if its data or target changes. Other uploads are written to ``untrained_files``.

    Each upload's selected columns, input ranges and scaler are written to ``file_targets``, ``file_limits`` and
    ``file_scalers``. Each ``file_models`` row holds a model with its inputs, derived features and scaler; see
    ``with_feature_vectors`` and ``with_scores``.
    """
    requests = requests.filter("file_type = 'sensor_csv'")
    records = read_requested_rows(
        warehouse, RAW_RECORDS_TABLE, requests
    ).withColumnRenamed("row_id", "row_no")
    ingested = with_saved_targets(requests, settings).join(
        read_requested_rows(warehouse, UPLOADS_TABLE, requests),
        "upload_id",
        "left_semi",
    )
    plans = measured(_build_training_plans(records, ingested))
    points = stored(
        with_feature_vectors(records, plans).select(
            "upload_id", "row_no", "label", "point"
        )
    )
    upload_ids = plans.select("upload_id")
    column_config = plans.select(
        "upload_id", "file_key", "target_column", "input_names"
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(
                _train_and_register,
                points,
                plans.filter("problem IS NULL"),
                warehouse,
                run_time,
            ),
            partial(_save_limits_and_scalers, points, plans, warehouse),
            partial(warehouse.upsert, CHOICES, column_config, upload_ids),
            partial(
                warehouse.upsert,
                UNTRAINED,
                plans.select("upload_id", "problem").dropna(),
                upload_ids,
            ),
        ],
    )
    scores = warehouse.read(
        SCORES_TABLE, "run_id string, row_no long, split string, score double"
    )
    scores = join_lookup(scores, plans.select("run_id"), ["run_id"], "left_semi")
    scored = join_lookup(points, plans, _UPLOAD_KEYS).join(
        scores, ["run_id", "row_no"], "left"
    )
    return scored.select(
        "upload_id", "row_no", "target_column", "label", "input_names", "split", "score"
    )


def with_feature_vectors(records: DataFrame, column_config: DataFrame) -> DataFrame:
    """Add a ``label`` and a feature vector (``point``) to raw records.

    ``column_config`` gives each upload's ``target_column`` and ``input_names``; the models table can also be passed.
    """

    def get_cell(name: Column) -> Column:
        return F.get("cells", F.array_position("headings", name).cast("int") - 1)

    feature_vector = F.transform(
        F.transform("input_names", get_cell), csv_text.as_finite_number
    )
    joined = join_lookup(
        records,
        column_config.select("upload_id", "target_column", "input_names"),
        _UPLOAD_KEYS,
        "inner",
    )
    vectorized = joined.withColumns(
        {
            "label": csv_text.parse_flag(get_cell(F.col("target_column"))),
            "point": feature_vector,
        }
    )
    return vectorized.drop("target_column", "input_names")


def with_scores(points: DataFrame, models: DataFrame) -> DataFrame:
    """Replace each row's ``point`` with the ``run_id`` and ``score`` of its upload's model. Nulls are mean-imputed."""
    parameters = models.select(
        "upload_id",
        "run_id",
        "features",
        "centers",
        "spreads",
        "intercept",
        "coefficients",
    )
    joined = join_lookup(
        points, measured(parameters), _UPLOAD_KEYS, "inner"
    ).withColumn("point", _append_derived_features())
    return joined.select(
        *points.drop("point").columns, "run_id", logistic.probability().alias("score")
    )


def _append_derived_features() -> Column:
    """Append the upload's derived features to ``point``, null-padded to exactly ``TOP_FEATURES`` elements."""
    padded_values = F.concat(
        point_features.feature_values(),
        F.array_repeat(F.lit(None).cast("double"), TOP_FEATURES),
    )
    return F.concat("point", F.slice(padded_values, 1, TOP_FEATURES))


def _build_training_plans(records: DataFrame, uploads: DataFrame) -> DataFrame:
    """Resolve each upload's target and input columns, and set ``problem`` if the upload cannot be trained."""
    cells = records.select(
        "upload_id", "row_no", F.posexplode(F.map_from_arrays("headings", "cells"))
    )
    flag = csv_text.parse_flag(F.col("value"))
    column_stats = cells.groupBy("upload_id", F.col("key").alias("name")).agg(
        F.min("pos").alias("place"),
        (F.max("row_no") + 1).alias("row_count"),
        F.when(F.bool_and(csv_text.is_float(F.col("value"))), F.count("value")).alias(
            "numbers"
        ),
        F.least(F.count_if(flag), F.count_if(~flag)).alias("rarer_class"),
        registry.fingerprint("row_no", "key", "value").alias("fingerprint"),
    )
    file_stats = column_stats.groupBy("upload_id").agg(
        collect_ordered_list(F.struct("name", "numbers", "rarer_class"), "place").alias(
            "columns"
        ),
        F.max("row_count").alias("row_count"),
        registry.fingerprint("fingerprint").alias("fingerprint"),
    )
    target_sources = (
        "saved_targets",
        F.array("binary_target_column"),
        "multilabel_target_columns",
    )
    target_candidates = F.array_compact(
        F.concat(*(F.coalesce(names, F.array()) for names in target_sources))
    )
    dense_columns = F.filter(
        "columns",
        lambda column: column["numbers"]
        >= (1 - MAX_MISSING_RATIO) * F.col("row_count"),
    )
    resolved = uploads.join(file_stats, "upload_id", "left").withColumns(
        {
            "target_column": F.get(
                F.filter(
                    target_candidates,
                    lambda name: F.array_contains("columns.name", name),
                ),
                0,
            ),
            "input_names": F.array_except(
                dense_columns.getField("name"),
                F.concat(target_candidates, F.lit(_EXCLUDED_INPUTS)),
            ),
        }
    )
    target_stats = F.get(
        F.filter("columns", lambda column: column["name"] == F.col("target_column")), 0
    )
    skip_reason = (
        F.when(F.col("columns").isNull(), "no records")
        .when(F.col("target_column").isNull(), "no target")
        .when(F.size("input_names") == 0, "no inputs")
        .when(target_stats["rarer_class"] < MIN_CLASS_RECORDS, "a class is too rare")
    )
    run_id = registry.run_id(
        MODELS_TABLE, "upload_id", "fingerprint", "target_column", "input_names"
    )
    plan_columns = [
        "upload_id",
        "company_id",
        "file_key",
        "target_column",
        "input_names",
        "row_count",
    ]
    return resolved.select(*plan_columns, skip_reason.alias("problem"), run_id)


def _save_limits_and_scalers(
    points: DataFrame, plans: DataFrame, warehouse: Warehouse
) -> None:
    input_names = plans.select("upload_id", "input_names")
    upload_ids = plans.select("upload_id")
    cells = points.select("upload_id", F.posexplode("point").alias("place", "reading"))
    limits = join_lookup(
        exact_percentiles(cells, ["upload_id", "place"], ["reading"], [0.05, 0.95]),
        input_names,
        _UPLOAD_KEYS,
    )
    limit_exprs = [
        "input_names[place] AS input_name",
        "percentiles[0] AS min_value",
        "percentiles[1] AS max_value",
    ]
    warehouse.upsert(LIMITS, limits.selectExpr("upload_id", *limit_exprs), upload_ids)
    warehouse.upsert(
        SCALERS,
        join_lookup(fit_point_scalers(points, _UPLOAD_KEYS), input_names, _UPLOAD_KEYS),
        upload_ids,
    )


def _train_and_register(
    points: DataFrame, plans: DataFrame, warehouse: Warehouse, run_time: datetime
) -> None:
    """Train, score and register a model for each run that is not yet registered.

    Scores and formulas are derived from the saved models, so they stay consistent after an interrupted run.
    """
    if (
        plans := measured(registry.filter_unregistered_runs(warehouse, plans))
    ).isEmpty():
        return
    imputed = _split_and_impute(points, plans)
    training = imputed.filter("split = 'train'").withColumn(
        "label", F.col("label").cast("int")
    )
    selected = plans.join(
        point_features.select_point_features(training, _UPLOAD_KEYS, "id"),
        "upload_id",
        "left",
    )
    selected = measured(
        selected.withColumn("features", F.coalesce("features", F.array())).drop(
            "row_count", "problem"
        )
    )
    examples = join_lookup(
        training, selected.select("upload_id", "features"), _UPLOAD_KEYS
    ).withColumn("point", _append_derived_features())
    best_models, leaderboard = logistic.search_logistic(
        stored(examples.drop("features")), _UPLOAD_KEYS, "id", _MODEL_VARIANTS
    )
    leaderboard = leaderboard.join(plans.select("upload_id", "run_id"), "upload_id")
    models, _ = registry.append_new_runs(
        warehouse,
        {
            MODELS_TABLE: best_models.join(selected, "upload_id"),
            LEADERBOARDS_TABLE: leaderboard,
        },
    )

    models = models.join(plans, "run_id", "left_semi")
    formulas = F.transform(
        "features",
        lambda feature: point_features.describe_feature(feature, F.col("input_names")),
    )
    scores = stored(with_scores(imputed, models).drop("id", "fold"))
    registry.append_new_runs(
        warehouse,
        {
            SCORES_TABLE: scores,
            FORMULAS_TABLE: models.select("run_id", "upload_id", F.inline(formulas)),
        },
    )
    test_metrics = metrics.compute_binary_metrics(
        scores.filter("split = 'test'").withColumnRenamed("label", "positive"),
        _UPLOAD_KEYS,
    )
    trained_runs = test_metrics.join(plans, "upload_id")
    registry.register_models(
        warehouse,
        trained_runs,
        MODELS_TABLE,
        "sensor_csv",
        F.col("target_column"),
        run_time,
    )


def _split_and_impute(points: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``split``, ``fold`` and a globally unique ``id`` to the records of ``plans``, then impute missing values.

    Imputed values are computed from the training split only.
    """
    row_counts = with_global_group_key(
        plans.select("upload_id", "row_count"), "upload_id"
    )
    id_offsets = with_running_aggregates(
        row_counts, [GLOBAL_GROUP_KEY], _UPLOAD_KEYS, sums=["row_count"]
    )
    id_offsets = measured(id_offsets.selectExpr("upload_id", "row_count_before AS id"))
    indexed = join_lookup(points, id_offsets, _UPLOAD_KEYS, "inner").withColumn(
        "id", F.col("id") + F.col("row_no")
    )
    labelled = with_split_and_fold(
        indexed.filter("label IS NOT NULL"), _UPLOAD_KEYS, "row_no", "label"
    )
    records = stored(
        labelled.unionByName(indexed.filter("label IS NULL"), allowMissingColumns=True)
    )
    return stored(with_filled_points(records, _UPLOAD_KEYS, "split <=> 'train'"))
