"""Compute feature attributions for each reading's risk, using a fleet-wide forest or its upload's best model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.bags import to_json_object
from millgauge.functions.numeric import finite_array
from millgauge.functions.times import parse_time
from millgauge.models import additive, registry, tree_attributions
from millgauge.models.ensembles import fit_ensembles
from millgauge.models.group_search import Candidates
from millgauge.models.tree_growth import Ensemble
from millgauge.operators.groups import (
    GLOBAL_GROUP_KEY,
    with_global_group_key,
    join_lookup,
    measured,
)
from millgauge.plans import upload_search
from millgauge.plans.scoring import READING_ATTRIBUTIONS_TABLE
from millgauge.plans.sensor_training import MIN_CLASS_ROWS
from millgauge.session import stored
from millgauge.sources.tables import read_table, spread
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import DEFAULT_RUN_TIME, FAILURE_LABEL, MEASURES

MODELS_TABLE = "explained_ensembles"
FOREST_CONFIG = Ensemble(trees=16, depth=6, min_weight=5, smoothing=2, input_share=0.5)

_UPLOAD_KEYS = ["upload_id"]


def tree_model_explanation_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train a forest to predict failure from all labelled readings and compute exact attributions for each reading."""
    readings = spread(read_table(spark, data_dir, "sensor_readings"))
    return explain_with_tree_ensemble(readings, warehouse or Warehouse.scratch(spark))


def explain_with_tree_ensemble(
    readings: DataFrame, warehouse: Warehouse, ensemble: Ensemble = FOREST_CONFIG
) -> DataFrame:
    """Return each reading's ``model_output``, decomposed into a ``base_value`` plus per-measure ``attributions``.

    The attributions are Shapley values, with the labelled readings as the background distribution. Non-finite
    measures are imputed with their median. The ensemble is saved in ``explained_ensembles`` and retrained only if the
    labelled readings change. The attributions are stored as JSON in ``reading_attributions``. All three columns are
    null if either class has fewer than ten readings.
    """
    features_df = with_global_group_key(readings, "reading_id").withColumn(
        "point", finite_array(MEASURES)
    )
    if (
        model_df := _load_or_train_ensemble(
            features_df.filter(F.col(FAILURE_LABEL).isin(0, 1)), warehouse, ensemble
        )
    ) is None:
        null_exprs = [
            "double(NULL) model_output",
            "double(NULL) base_value",
            "CAST(NULL AS array<double>) attributions",
        ]
        return readings.selectExpr("reading_id", FAILURE_LABEL, *null_exprs)
    model = model_df.first().asDict()
    shap_values = tree_attributions.attributions(
        readings.sparkSession, model, F.col("point")
    )
    explanations = join_lookup(
        features_df.withColumn("attributions", shap_values),
        additive.packed(model_df),
        [GLOBAL_GROUP_KEY],
    ).select(
        "reading_id",
        "upload_id",
        "model_id",
        parse_time(F.col("time_text")).alias("ts"),
        FAILURE_LABEL,
        additive.packed_output(readings.sparkSession).alias("model_output"),
        F.lit(tree_attributions.base_value(model)).alias("base_value"),
        "attributions",
    )
    explanations = stored(explanations)
    _store_attributions(explanations, warehouse)
    return explanations.drop("upload_id", "model_id", "ts")


def upload_explanation_job(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Score each reading with the best model for its upload's target and attribute the result to its measures."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("sensor_readings", "upload_requests", "dataset_settings")
    ]
    return explain_with_best_models(
        *tables, warehouse or Warehouse.scratch(spark), run_time
    )


def explain_with_best_models(
    readings: DataFrame,
    requests: DataFrame,
    dataset_settings: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    candidates: Candidates = upload_search.CANDIDATE_MODELS,
) -> DataFrame:
    """Return each reading's ``score`` from its upload's best model, with exact ``attributions`` of ``model_output``.

    Best models are selected as in ``search_upload_models``; the search runs only for uploads without an up-to-date
    model. The output is a probability for forests and log-odds otherwise, and equals ``base_value`` plus the
    attributions. ``main_cause`` is the measure with the largest positive attribution (the first on ties), or null if
    none is positive. Readings from uploads that are ineligible for the search get nulls; the rest are stored in
    ``reading_attributions``, once per model.
    """
    search_plans = upload_search.run_pending_searches(
        readings, requests, dataset_settings, warehouse, run_time, candidates
    )
    saved_models = warehouse.read(
        upload_search.BEST_MODELS_TABLE,
        f"run_id string, model_family string, {additive.MODEL_SCHEMA}",
    )
    best_models = search_plans.select(
        "upload_id", "target", "run_id", registry.model_id()
    ).join(saved_models, "run_id")
    feature_vector = finite_array(MEASURES).alias("point")
    train_df = (
        upload_search.build_labelled_examples(readings, search_plans)
        .filter("split = 'train'")
        .select("upload_id", feature_vector)
    )
    best_models = measured(
        tree_attributions.with_leaf_covers(best_models, train_df, _UPLOAD_KEYS)
    )

    features_df = spread(readings).select(
        "reading_id",
        "upload_id",
        parse_time(F.col("time_text")).alias("ts"),
        feature_vector,
    )
    model_output = additive.packed_output(readings.sparkSession)
    output_cols = additive.estimate(model_output).alias("score"), model_output.alias(
        "model_output"
    )
    joined_df = join_lookup(features_df, additive.packed(best_models), _UPLOAD_KEYS)
    scored_df = joined_df.select(
        *features_df.columns, "model_id", "target", "model_family", *output_cols
    )
    explanations = stored(
        tree_attributions.with_group_attributions(
            scored_df, best_models, _UPLOAD_KEYS, "reading_id"
        )
    )
    _store_attributions(explanations.filter("model_id IS NOT NULL"), warehouse)
    max_attribution = F.array_max("attributions")
    top_measure = F.element_at(
        F.lit(MEASURES), F.array_position("attributions", max_attribution).cast("int")
    )
    return explanations.drop("model_id", "ts").withColumn(
        "main_cause", F.when(max_attribution > 0, top_measure)
    )


def _store_attributions(explanations: DataFrame, warehouse: Warehouse) -> None:
    attributions_json = to_json_object(
        {name: F.col("attributions")[index] for index, name in enumerate(MEASURES)}
    ).alias("attributions")
    margin = F.col("model_output").alias("margin")
    summaries = explanations.select(
        "reading_id",
        "upload_id",
        "model_id",
        "ts",
        margin,
        "base_value",
        attributions_json,
    )
    warehouse.merge(READING_ATTRIBUTIONS_TABLE, summaries, ["reading_id", "model_id"])


def _load_or_train_ensemble(
    labelled_df: DataFrame, warehouse: Warehouse, ensemble: Ensemble
) -> DataFrame | None:
    minority_count_expr = F.least(
        *(F.count_if(F.col(FAILURE_LABEL) == label) for label in (0, 1))
    )
    run_id_expr = registry.run_id(
        MODELS_TABLE,
        registry.fingerprint("reading_id", FAILURE_LABEL, *MEASURES),
        F.lit(repr(ensemble)),
    )
    minority_count, run_id = labelled_df.agg(minority_count_expr, run_id_expr).first()
    if minority_count < MIN_CLASS_ROWS:
        return None

    def read_saved_model() -> DataFrame:
        schema = (
            f"run_id string, model_id long, {additive.MODEL_SCHEMA}, covers array<long>"
        )
        return warehouse.read(MODELS_TABLE, schema).filter(F.col("run_id") == run_id)

    if read_saved_model().isEmpty():
        examples = stored(
            labelled_df.select(
                GLOBAL_GROUP_KEY,
                "reading_id",
                F.col(FAILURE_LABEL).alias("label"),
                "point",
                *MEASURES,
            )
        )
        fitted_model = fit_ensembles(
            examples,
            [GLOBAL_GROUP_KEY],
            "reading_id",
            MEASURES,
            {ensemble.family: ensemble},
        )
        model_with_covers = tree_attributions.with_leaf_covers(
            fitted_model, examples, [GLOBAL_GROUP_KEY]
        ).withColumn("run_id", F.lit(run_id))
        registry.append_new_runs(
            warehouse,
            {
                MODELS_TABLE: model_with_covers.drop(
                    GLOBAL_GROUP_KEY, "held_out"
                ).select("*", registry.model_id())
            },
        )
    return measured(with_global_group_key(read_saved_model(), "model_id"))
