"""Per-upload model search over linear models, forests and boosted trees for the user-selected target."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgauge.functions.numeric import finite, finite_array, names_where_true
from millgauge.models import additive, registry
from millgauge.models.group_search import Candidates, Ridge, search_classifiers
from millgauge.models.tree_growth import Ensemble
from millgauge.operators.cleaning import is_dense
from millgauge.operators.groups import join_lookup, measured
from millgauge.operators.ordering import first_per_group
from millgauge.operators.sampling import fifth_or_more, with_split_and_fold
from millgauge.operators.settings import with_saved_targets
from millgauge.plans.sensor_training import MIN_CLASS_ROWS
from millgauge.session import stored
from millgauge.sources.tables import read_table
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import DEFAULT_RUN_TIME, FAILURE_LABEL, LABELS, MEASURES

BEST_MODELS_TABLE = "upload_leaders"
LEADERBOARDS_TABLE = "upload_leaderboards"
IMPORTANCES_TABLE = "upload_leader_importances"
SKIPPED_UPLOADS_TABLE = "unsearched_uploads"

CANDIDATE_MODELS = {
    "firm ridge": Ridge(penalty=0.02),
    "loose ridge": Ridge(penalty=0.001),
    "shallow forest": Ensemble(
        trees=24, depth=3, min_weight=5, smoothing=2, input_share=0.4
    ),
    "deep forest": Ensemble(
        trees=24, depth=5, min_weight=3, smoothing=2, input_share=0.4
    ),
    "shallow boosting": Ensemble(
        trees=20, depth=2, min_weight=0.3, smoothing=2, learning_rate=0.3
    ),
    "deep boosting": Ensemble(
        trees=12,
        depth=3,
        min_weight=0.3,
        smoothing=2,
        input_share=0.7,
        learning_rate=0.4,
    ),
}

_UPLOAD_KEYS = ["upload_id"]
_SUMMARY_SCHEMA = "run_id string, model_family string, candidate_rank int, cv_auc double, test_auc double, importances array<double>"


def upload_model_search_job(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run a model search for each upload's target and return its best linear, forest and boosted-tree models."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("sensor_readings", "upload_requests", "dataset_settings")
    ]
    return search_upload_models(
        *tables, warehouse or Warehouse.scratch(spark), run_time
    )


def search_upload_models(
    readings: DataFrame,
    requests: DataFrame,
    dataset_settings: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    candidates: Candidates = CANDIDATE_MODELS,
) -> DataFrame:
    """Return the best candidate by cross-validated AUC for each eligible upload and model family.

    The target is the first label the user saved for the file, defaulting to the failure flag. The inputs are the
    measures that are finite in at least half the readings. 20% of the labelled readings are held out for
    ``test_auc``, and ``importances`` holds the relative importance of each measure.

    All candidates are written to ``upload_leaderboards``. The best model is saved in ``upload_leaders`` and
    registered, and its feature importances are written to ``upload_leader_importances``. Uploads with no inputs or
    fewer than ten readings in either class are listed in ``unsearched_uploads``. The search is rerun for an upload
    only if its readings, target or candidates change.
    """
    search_plans = run_pending_searches(
        readings, requests, dataset_settings, warehouse, run_time, candidates
    )
    leaderboard = warehouse.read(LEADERBOARDS_TABLE, _SUMMARY_SCHEMA).join(
        search_plans, "run_id"
    )
    return first_per_group(
        leaderboard, ["upload_id", "model_family"], ["candidate_rank"]
    ).select(
        "upload_id",
        "model_family",
        "target",
        "row_count",
        fifth_or_more(F.col("row_count")).alias("test_rows"),
        "cv_auc",
        F.row_number()
        .over(Window.partitionBy("upload_id").orderBy("candidate_rank"))
        .alias("model_rank"),
        "test_auc",
        "importances",
    )


def run_pending_searches(
    readings: DataFrame,
    requests: DataFrame,
    dataset_settings: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    candidates: Candidates,
) -> DataFrame:
    """Run any pending model searches and return each eligible upload's ``target``, ``inputs`` and ``run_id``."""
    search_plans = stored(
        _build_search_plans(readings, requests, dataset_settings, candidates)
    )
    eligible_plans = search_plans.filter("problem IS NULL")
    warehouse.upsert(
        SKIPPED_UPLOADS_TABLE,
        search_plans.select("upload_id", "target", "problem").dropna(),
        search_plans.select("upload_id"),
    )
    if not (
        pending_plans := measured(
            registry.filter_unregistered_runs(warehouse, eligible_plans)
        )
    ).isEmpty():
        _run_model_search(readings, pending_plans, candidates, warehouse, run_time)
    return eligible_plans


def build_labelled_examples(readings: DataFrame, search_plans: DataFrame) -> DataFrame:
    """Return the inputs, ``label``, ``split`` and ``fold`` of labelled readings for the uploads in ``search_plans``.

    ``search_plans`` has the schema returned by ``run_pending_searches``.
    """
    label = F.coalesce(
        *(F.when(F.col("target") == name, F.col(name)) for name in LABELS)
    ).alias("label")
    feature_cols = (
        F.when(F.array_contains("inputs", name), finite(name)).alias(name)
        for name in MEASURES
    )
    labelled_df = join_lookup(readings, search_plans, _UPLOAD_KEYS, "inner").select(
        "upload_id", "reading_id", label, *feature_cols
    )
    return with_split_and_fold(
        labelled_df.filter("label IN (0, 1)"), _UPLOAD_KEYS, "reading_id", "label"
    )


def add_best_model_scores(readings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``model_id``, ``target`` and ``score`` from each upload's latest best model, or nulls if it has none."""
    best_models = additive.packed(
        measured(registry.saved_models(warehouse, BEST_MODELS_TABLE, "upload_id"))
    )
    joined_df = join_lookup(
        readings.withColumn("point", finite_array(MEASURES)), best_models, _UPLOAD_KEYS
    )
    score = additive.estimate(additive.packed_output(readings.sparkSession))
    return joined_df.select(
        *readings.columns, "model_id", "target", score.alias("score")
    )


def _build_search_plans(
    readings: DataFrame,
    requests: DataFrame,
    dataset_settings: DataFrame,
    candidates: Candidates,
) -> DataFrame:
    """Build each upload's search plan in one pass over the readings. ``problem`` says why an upload is ineligible."""
    profiles = readings.groupBy("upload_id").agg(
        names_where_true({name: is_dense(finite(name)) for name in MEASURES}).alias(
            "inputs"
        ),
        F.array(*(F.count_if(F.col(name) == 1) for name in LABELS)).alias("ones"),
        F.array(*(F.count_if(F.col(name) == 0) for name in LABELS)).alias("zeros"),
        registry.fingerprint("reading_id", *MEASURES, *LABELS).alias("fingerprint"),
    )
    target = F.coalesce(
        F.get(F.filter("saved_targets", lambda name: name.isin(LABELS)), 0),
        F.lit(FAILURE_LABEL),
    )
    profiles_with_target = profiles.join(
        with_saved_targets(requests, dataset_settings), "upload_id", "left"
    ).withColumn("target", target)
    target_position = F.array_position(F.lit(LABELS), F.col("target")).cast("int")
    positive_count = F.element_at("ones", target_position)
    negative_count = F.element_at("zeros", target_position)
    has_rare_class = F.least(positive_count, negative_count) < MIN_CLASS_ROWS
    return profiles_with_target.select(
        "upload_id",
        "company_id",
        "target",
        "inputs",
        (positive_count + negative_count).alias("row_count"),
        F.when(F.size("inputs") == 0, "no inputs")
        .when(has_rare_class, "a class is too rare")
        .alias("problem"),
        registry.run_id(
            BEST_MODELS_TABLE,
            "upload_id",
            "target",
            "fingerprint",
            F.lit(repr(dict(candidates))),
        ),
    )


def _run_model_search(
    readings: DataFrame,
    search_plans: DataFrame,
    candidates: Candidates,
    warehouse: Warehouse,
    run_time: datetime,
) -> None:
    examples = stored(build_labelled_examples(readings, search_plans))
    search_results = search_classifiers(
        examples, _UPLOAD_KEYS, "reading_id", MEASURES, candidates
    )

    run_metadata = search_plans.select("upload_id", "company_id", "target", "run_id")
    best_models, leaderboard = (
        df.join(run_metadata, "upload_id") for df in search_results
    )
    importance_cols = F.explode(
        F.map_from_arrays(F.lit(MEASURES), "importances")
    ).alias("measure", "importance_share")
    importances = best_models.select("upload_id", "run_id", importance_cols)
    registry.append_new_runs(
        warehouse,
        {
            BEST_MODELS_TABLE: best_models,
            LEADERBOARDS_TABLE: leaderboard,
            IMPORTANCES_TABLE: importances,
        },
    )
    metrics_df = best_models.withColumnsRenamed(
        dict(zip(("test_accuracy", "test_f1", "test_auc"), registry.METRIC_COLUMNS))
    )
    model_metadata = metrics_df.select(*run_metadata.columns, *registry.METRIC_COLUMNS)
    registry.register_models(
        warehouse,
        model_metadata,
        BEST_MODELS_TABLE,
        "sensor_csv",
        F.col("target"),
        run_time,
    )
