"""Train a failure model per company on its historical readings and serve it through the model registry."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.numeric import (
    all_finite,
    finite,
    finite_array,
    names_where_true,
    sigmoid,
)
from millgauge.functions.times import parse_time, time_literal
from millgauge.models import additive, registry
from millgauge.models.group_search import Ridge, search_classifiers
from millgauge.models.isolation import MIN_ROWS, isolation_forests, isolation_score
from millgauge.models.linear_scores import margin
from millgauge.models.tree_growth import Ensemble
from millgauge.operators.groups import (
    GLOBAL_GROUP_KEY,
    with_global_group_key,
    join_lookup,
    measured,
)
from millgauge.operators.metrics import DECISION_THRESHOLD
from millgauge.operators.sampling import assign_fold
from millgauge.plans.sensor_training import MIN_CLASS_ROWS
from millgauge.session import run_concurrently, stored
from millgauge.sources.tables import read_table, spread
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import CORE_MEASURES, DEFAULT_RUN_TIME, FAILURE_LABEL

MODELS_TABLE = "company_models"
LEADERBOARDS_TABLE = "company_leaderboards"
ANOMALY_FOREST_TABLE = "anomaly_forest"
PREDICTIONS_TABLE = "served_predictions"
UNTRAINED = "untrained_companies"
UNSCORED = "unscored_readings"

HISTORY_CUTOFF = "2025-06-01"
CANDIDATE_MODELS = {
    "ridge": Ridge(penalty=0.001),
    "forest": Ensemble(trees=16, depth=5, min_weight=5, smoothing=2, input_share=0.6),
}

_COMPANY_KEYS = ["company_id"]
_FOREST_SCHEMA = "run_id string, forest array<double>"


def sensor_retrain_and_serve_job(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    history_until: str = HISTORY_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Train a failure model per company on its historical uploads, then score all readings with the registered models.

    Training uses the uploads requested before ``history_until``. If ``retrain`` is false, only saved models are used.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    input_registry = read_table(spark, data_dir, "model_registry")
    is_history = (
        F.col("created_at") < time_literal(datetime.fromisoformat(history_until))
    ).alias("is_history")
    uploads = measured(
        read_table(spark, data_dir, "upload_requests").select(
            "upload_id", "company_id", is_history
        )
    )
    readings = join_lookup(
        spread(read_table(spark, data_dir, "sensor_readings")), uploads, ["upload_id"]
    )
    if retrain:
        retrain_company_models(
            readings, F.col("is_history"), input_registry, warehouse, run_time
        )
    return serve_company_models(readings, input_registry, warehouse, run_time)


def retrain_company_models(
    readings: DataFrame,
    is_history: Column,
    given: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
) -> None:
    """Train on the labelled historical readings that have all core measures. ``readings`` must have a ``company_id``.

    For each company with at least ten rows per class, the better of a linear model and a random forest is written to
    ``company_models`` and registered with its cross-validation metrics in the warehouse's copy of the ``given``
    registry. Other companies are written to ``untrained_companies``. A single isolation forest, ``anomaly_forest``, is
    fitted on the training readings of all companies. A model is retrained only if its training data has changed.
    """
    history = readings.filter(
        is_history & all_finite(CORE_MEASURES) & F.col(FAILURE_LABEL).isin(0, 1)
    )
    history = stored(
        history.select(
            "company_id",
            "reading_id",
            F.col(FAILURE_LABEL).alias("label"),
            *CORE_MEASURES,
        )
    )
    company_stats = history.groupBy("company_id").agg(
        F.count_if(F.col("label") == 1).alias("failures"),
        F.count_if(F.col("label") == 0).alias("others"),
        registry.run_id(
            MODELS_TABLE,
            "company_id",
            registry.fingerprint("reading_id", "label", *CORE_MEASURES),
        ),
    )
    companies = stored(
        readings.select("company_id")
        .dropna()
        .distinct()
        .join(company_stats, "company_id", "left")
        .fillna(0)
    )
    is_trainable = F.least("failures", "others") >= MIN_CLASS_ROWS
    runs = companies.filter(is_trainable).select("company_id", "run_id")
    untrained = companies.filter(~is_trainable)
    run_concurrently(
        warehouse.spark,
        [
            partial(_train_and_register, history, runs, given, warehouse, run_time),
            partial(_train_isolation_forest, history, warehouse),
            partial(
                warehouse.upsert,
                UNTRAINED,
                untrained.drop("run_id"),
                companies.select("company_id"),
            ),
        ],
    )


def serve_company_models(
    readings: DataFrame, given: DataFrame, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Score each reading with its company's registered model, falling back to the ``given`` registry's serving model.

    Scores, including the ``anomaly_score`` from the saved isolation forest, are merged into ``served_predictions``
    by reading and model. Readings missing a core measure get null scores and are written to ``unscored_readings``.
    """
    spark = warehouse.spark
    fallback = registry.get_serving_models(given, [FAILURE_LABEL])[FAILURE_LABEL]
    forests = [
        row.forest
        for row in warehouse.read(ANOMALY_FOREST_TABLE, _FOREST_SCHEMA).take(1)
    ]
    anomaly_score = (
        isolation_score(spark, forests, F.lit(0), CORE_MEASURES)
        if forests
        else F.lit(None).cast("double")
    )
    models = measured(registry.saved_models(warehouse, MODELS_TABLE, "company_id"))
    is_retrained = F.col("model_id").isNotNull()
    fallback_score = sigmoid(margin(fallback, lambda term: finite(term.measure)))
    company_score = additive.estimate(additive.packed_output(spark))
    score = F.when(
        all_finite(CORE_MEASURES),
        F.when(is_retrained, company_score).otherwise(fallback_score),
    )
    vectorized = readings.withColumns(
        {"anomaly_score": anomaly_score, "point": finite_array(CORE_MEASURES)}
    )
    scored = join_lookup(vectorized, additive.packed(models), _COMPANY_KEYS).select(
        "reading_id",
        "upload_id",
        "company_id",
        parse_time(F.col("time_text")).alias("ts"),
        F.coalesce("model_id", F.lit(fallback.model_id)).alias("model_id"),
        is_retrained.alias("retrained"),
        score.alias("failure_score"),
        (F.col("failure_score") >= DECISION_THRESHOLD).alias("predicted_failure"),
        "anomaly_score",
        time_literal(run_time).alias("tested_at"),
        names_where_true({name: finite(name).isNull() for name in CORE_MEASURES}).alias(
            "lacking"
        ),
    )
    scored = stored(scored)
    unscored = scored.filter("size(lacking) > 0").select(
        "reading_id", "upload_id", "lacking"
    )
    predictions = scored.filter("size(lacking) = 0").drop("lacking")
    run_concurrently(
        spark,
        [
            partial(
                warehouse.merge,
                PREDICTIONS_TABLE,
                predictions,
                ["reading_id", "model_id"],
            ),
            partial(warehouse.merge, UNSCORED, unscored, ["reading_id"]),
        ],
    )
    return scored.drop("upload_id", "ts", "tested_at", "lacking")


def _train_and_register(
    history: DataFrame,
    runs: DataFrame,
    given: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
) -> None:
    if (runs := measured(registry.filter_unregistered_runs(warehouse, runs))).isEmpty():
        return
    examples = join_lookup(history, runs, _COMPANY_KEYS, "left_semi")
    examples = stored(
        examples.withColumns(
            {"split": F.lit("train"), "fold": assign_fold("reading_id")}
        )
    )
    search_results = search_classifiers(
        examples, _COMPANY_KEYS, "reading_id", CORE_MEASURES, CANDIDATE_MODELS
    )
    best_models, leaderboard = (df.join(runs, "company_id") for df in search_results)
    registry.append_new_runs(
        warehouse, {MODELS_TABLE: best_models, LEADERBOARDS_TABLE: leaderboard}
    )
    cv_metrics = best_models.selectExpr(
        *runs.columns,
        "cv_accuracy AS accuracy",
        "cv_f1 AS f1_score",
        "cv_auc AS auc_score",
    )
    registry.register_models(
        warehouse,
        cv_metrics,
        MODELS_TABLE,
        "sensor_csv",
        FAILURE_LABEL,
        run_time,
        given,
    )


def _train_isolation_forest(history: DataFrame, warehouse: Warehouse) -> None:
    run_id_expr = registry.run_id(
        ANOMALY_FOREST_TABLE, registry.fingerprint("reading_id", *CORE_MEASURES)
    )
    row_count, run_id = history.agg(F.count("*"), run_id_expr).first()
    if (
        row_count >= MIN_ROWS
        and warehouse.read(ANOMALY_FOREST_TABLE, _FOREST_SCHEMA)
        .filter(F.col("run_id") == run_id)
        .isEmpty()
    ):
        forest = isolation_forests(
            with_global_group_key(history, "reading_id"),
            [GLOBAL_GROUP_KEY],
            "reading_id",
            CORE_MEASURES,
        )
        warehouse.replace(
            ANOMALY_FOREST_TABLE, forest.select(F.lit(run_id).alias("run_id"), "forest")
        )
