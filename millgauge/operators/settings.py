"""Per-file user settings: target, features, formulas and limits. The most recently saved record takes precedence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.functions import formulas
from millgauge.operators.groups import join_lookup
from millgauge.operators.ordering import first_per_group


def get_latest_settings(settings_df: DataFrame) -> DataFrame:
    """Return the latest settings record for each ``file_key`` and ``kind``."""
    return first_per_group(
        settings_df, ["file_key", "kind"], [F.desc("saved_at"), F.desc("setting_id")]
    )


def _join_to_uploads(requests_df: DataFrame, per_file_df: DataFrame) -> DataFrame:
    return join_lookup(
        requests_df.select("upload_id", "file_key"), per_file_df, ["file_key"], "inner"
    ).drop("file_key")


def with_saved_targets(requests_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Add ``saved_targets``: the target column names saved for the request's file, or null if there are none."""
    targets_df = get_latest_settings(settings_df.filter("kind = 'target'")).selectExpr(
        "file_key", "entries AS saved_targets"
    )
    return join_lookup(requests_df, targets_df, ["file_key"])


def get_saved_bounds(
    requests_df: DataFrame, settings_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each upload's user-defined limits, one row per bound.

    A bound is ``valid`` if it refers to one of ``columns`` and has finite limits with ``min_value < max_value``.
    """
    bounds_df = get_latest_settings(settings_df.filter("kind = 'limits'")).select(
        "file_key", F.inline("bounds")
    )
    is_valid_range = F.expr(
        "double('-inf') < min_value AND min_value < max_value AND max_value < double('inf')"
    )
    is_valid = F.coalesce(
        F.col("measure").isin(*columns) & is_valid_range, F.lit(False)
    )
    return _join_to_uploads(requests_df, bounds_df.withColumn("valid", is_valid))


def get_saved_formulas(
    requests_df: DataFrame, settings_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each upload's formulas over ``columns``, deduplicated by ``feature_name``, with a ``valid`` flag."""
    formulas_df = get_latest_settings(settings_df.filter("kind = 'formulas'")).select(
        "file_key", F.explode("entries").alias("text")
    )
    grouped = formulas_df.groupBy(
        "file_key",
        formulas.feature_name(F.col("text")).alias("feature_name"),
        formulas.is_valid(F.col("text"), len(columns)).alias("valid"),
    )
    return _join_to_uploads(requests_df, grouped.agg(F.min("text").alias("formula")))


def to_settings_records(
    uploads_df: DataFrame, kind: str, entries: Column, saved_at: Column
) -> DataFrame:
    """Convert a job's per-upload selections to settings records. The highest upload ID breaks ties per ``file_key``."""
    empty_bounds = F.array().cast(
        "array<struct<measure: string, min_value: double, max_value: double>>"
    )
    return uploads_df.select(
        F.col("upload_id").alias("setting_id"),
        "file_key",
        F.lit(kind).alias("kind"),
        saved_at.alias("saved_at"),
        entries.cast("array<string>").alias("entries"),
        empty_bounds.alias("bounds"),
    )
