"""Model registry: look up the serving version of a model and register newly trained ones.

A model's ``run_id`` is derived from its training inputs, so a rerun finds the existing model and changed data
produces a new one.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from millgauge.functions.times import format_file_timestamp, time_literal
from millgauge.images.tiles import TileModel
from millgauge.operators.ordering import first_per_group
from millgauge.session import run_concurrently
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import IMAGE_TARGET

REGISTRY_TABLE = "model_registry"
METRIC_COLUMNS = ["accuracy", "f1_score", "auc_score"]

# Column types for registry rows that store their model parameters inline.
_PARAMETER_TYPES = {
    "intercept": "double",
    "terms": "array<struct<measure string, feed_key string, center double, spread double, weight double>>",
    "filters": "array<struct<kernel array<double>, bias double, weight double>>",
}


def get_latest_active_models(registry: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's latest active row by ``created_at``, breaking ties by highest id. Metrics are ignored."""
    return first_per_group(
        registry.filter("is_active"), keys, [F.desc("created_at"), F.desc("model_id")]
    )


def get_serving_models(registry: DataFrame, targets: Sequence[str]) -> dict[str, Row]:
    """Return the latest active row for each of ``targets``, considering only rows with inline parameters."""
    candidates_df = registry.filter(
        F.col("target").isin(*targets) & F.col("intercept").isNotNull()
    )
    models = {
        row.target: row
        for row in get_latest_active_models(candidates_df, ["target"]).collect()
    }
    if missing_targets := [target for target in targets if target not in models]:
        raise LookupError(
            f"The registry has no active model for {', '.join(missing_targets)}."
        )
    return models


def get_serving_image_model(registry: DataFrame) -> TileModel:
    """Return the latest active image model."""
    return TileModel.from_row(
        get_serving_models(registry, [IMAGE_TARGET])[IMAGE_TARGET]
    )


def load_latest_pipeline(
    warehouse: Warehouse, target: str
) -> tuple[int, PipelineModel] | None:
    """Load the latest active pipeline saved by a training job for ``target``. Return ``(id, pipeline)`` or None."""
    schema = "model_id long, target string, is_active boolean, created_at timestamp_ntz, model_path string"
    saved_df = warehouse.read(REGISTRY_TABLE, schema).filter(
        (F.col("target") == target) & F.col("model_path").isNotNull()
    )
    latest = get_latest_active_models(saved_df, ["target"]).first()
    return latest and (latest.model_id, PipelineModel.load(latest.model_path))


def load_merged_registry(
    base_registry: DataFrame, warehouse: Warehouse | None
) -> DataFrame:
    """Merge ``base_registry`` with the models registered, activated or deactivated in the warehouse."""
    if warehouse is None or not warehouse.exists(REGISTRY_TABLE):
        return base_registry
    stored_df = warehouse.read(
        REGISTRY_TABLE,
        base_registry.withColumn("switched", F.lit(None).cast("boolean")).schema,
    )
    combined_df = stored_df.withColumn("precedence", F.expr("if(switched, 0, 2)")).drop(
        "switched"
    )
    combined_df = combined_df.unionByName(
        base_registry.withColumn("precedence", F.lit(1))
    )
    return first_per_group(combined_df, ["target", "model_id"], ["precedence"]).drop(
        "precedence"
    )


def set_model_active(
    warehouse: Warehouse, base_registry: DataFrame, model_id: int, active: bool = True
) -> None:
    """Activate or deactivate a model in the warehouse's copy of ``base_registry``.

    Deactivating the latest model rolls back to the previous active one.
    """
    warehouse.merge(REGISTRY_TABLE, base_registry, ["model_id"])
    model_df = warehouse.read(REGISTRY_TABLE).filter(F.col("model_id") == model_id)
    if model_df.isEmpty():
        raise LookupError(f"The registry has no model {model_id}.")
    updated_df = model_df.withColumns(
        {"is_active": F.lit(active), "switched": F.lit(True)}
    )
    warehouse.upsert(REGISTRY_TABLE, updated_df, model_df.select("model_id"))


def fingerprint(*columns: Column | str) -> Column:
    """Aggregate ``columns`` into an order-independent hash. Rows must be distinct, as duplicates cancel out under XOR."""
    return F.bit_xor(F.xxhash64(*columns, *map(F.isnull, columns)))


def run_id(model_name: str, *key_columns: Column | str) -> Column:
    """Derive a ``run_id`` from ``model_name`` and the ``key_columns`` that identify its training inputs."""
    return F.md5(F.concat_ws("/", F.lit(model_name), *key_columns)).alias("run_id")


def timestamped_run_id(
    model_name: str, run_time: datetime, *key_columns: Column | str
) -> Column:
    """Derive a ``run_id`` that includes ``run_time``, for jobs that retrain on every run."""
    return run_id(model_name, F.lit(run_time.isoformat()), *key_columns)


def model_id() -> Column:
    """Derive the ``model_id`` from the row's ``run_id``."""
    return F.shiftrightunsigned(F.xxhash64("run_id"), 1).alias("model_id")


def format_model_version(run_time: datetime) -> Column:
    """Format ``run_time`` as a model version, such as ``v20250701_000000``."""
    return F.concat(F.lit("v"), format_file_timestamp(time_literal(run_time)))


def build_image_parameter_columns(model: TileModel) -> dict[str, Column]:
    """Build the columns that store an image model's parameters in a registry row."""
    filters = [
        {"kernel": kernel, "bias": bias, "weight": weight}
        for kernel, bias, weight in zip(
            model.kernels.T.tolist(), model.biases.tolist(), model.weights.tolist()
        )
    ]
    filters_column = F.from_json(
        F.lit(json.dumps(filters)), _PARAMETER_TYPES["filters"]
    )
    return {
        "intercept": F.lit(model.intercept),
        "terms": F.array().cast(_PARAMETER_TYPES["terms"]),
        "filters": filters_column,
    }


def append_new_runs(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Append the rows with a new ``run_id`` to each of ``tables``, and return the full tables."""
    merge_tasks = [
        partial(warehouse.merge, name, df, ["run_id"]) for name, df in tables.items()
    ]
    return run_concurrently(warehouse.spark, merge_tasks)


def save_upload_models(
    warehouse: Warehouse,
    table: str,
    fitted: DataFrame,
    runs: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Merge per-upload models into ``table``, keyed by each upload's ``run_id`` in ``runs``, and return their stored rows."""
    versioned_df = fitted.join(runs, "upload_id").withColumn(
        "version", format_model_version(run_time)
    )
    return warehouse.merge(table, versioned_df, ["run_id"]).join(
        runs, "run_id", "left_semi"
    )


def filter_unregistered_runs(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Return the ``runs`` whose ``run_id`` is not registered. Registration is a job's last step, so these are pending."""
    return runs.join(
        warehouse.read(REGISTRY_TABLE, "run_id string"), "run_id", "left_anti"
    )


def register_models(
    warehouse: Warehouse,
    trained_df: DataFrame,
    model_name: str,
    process_type: str,
    target: str | Column,
    run_time: datetime,
    base_registry: DataFrame | None = None,
    model_path: str | None = None,
) -> None:
    """Insert an active registry row for each new ``run_id`` in ``trained_df``, plus any new rows of ``base_registry``.

    ``trained_df`` may include the ``METRIC_COLUMNS``, the model's ``upload_id`` and ``company_id``, and its parameters.
    A model without inline parameters is stored at ``model_path`` or, if there is none, in the table ``model_name``
    under its run id. ``created_at`` is set to ``run_time`` or just after the latest existing row, whichever is later,
    so the new rows become the serving versions.
    """
    missing_columns = [
        column
        for column in ("upload_id", "company_id", *METRIC_COLUMNS)
        if column not in trained_df.columns
    ]
    timestamps_df = warehouse.read(REGISTRY_TABLE, "created_at timestamp_ntz")
    timestamps_df = (
        timestamps_df
        if base_registry is None
        else timestamps_df.union(base_registry.select("created_at"))
    )
    (next_created_at,) = timestamps_df.agg(
        F.max("created_at") + F.expr("INTERVAL 1 MICROSECOND")
    ).first()
    entries_df = trained_df.withColumns(
        dict.fromkeys(missing_columns, F.lit(None))
    ).select(
        model_id(),
        F.lit(model_name).alias("model_name"),
        format_model_version(run_time).alias("version"),
        "run_id",
        F.col("upload_id").cast("long").alias("trained_on_upload_id"),
        F.col("company_id").cast("string"),
        F.lit(process_type).alias("process_type"),
        F.lit(target).alias("target"),
        F.lit(True).alias("is_active"),
        time_literal(max(run_time, next_created_at or run_time)).alias("created_at"),
        F.lit(model_path).cast("string").alias("model_path"),
        *(F.col(metric).cast("double") for metric in METRIC_COLUMNS),
        *(
            parameter
            for parameter in _PARAMETER_TYPES
            if parameter in trained_df.columns
        ),
    )
    if base_registry is not None:
        entries_df = base_registry.unionByName(entries_df, allowMissingColumns=True)
    warehouse.merge(REGISTRY_TABLE, entries_df, ["model_id"])
