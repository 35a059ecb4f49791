"""Data quality checks for missing and infinite values, and basic cleaning steps."""

import math
import operator
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.functions.numeric import (
    count_matching_cells,
    finite_array,
    names_where_true,
    present,
    quoted,
)
from millgauge.functions.times import add_minutes, parse_time, time_literal
from millgauge.operators.groups import join_lookup, measured
from millgauge.operators.ordering import SortOrder, with_position
from millgauge.sources.tables import get_numeric_columns, create_small_table

# Columns with a higher fraction of missing values than this are dropped.
MAX_MISSING_RATIO = 0.5

# An integer target with more distinct values than this is treated as continuous rather than categorical.
MAX_CLASSES = 20

# Start time and interval assumed for readings that have no timestamps.
SYNTHETIC_TIME_START = datetime(2025, 5, 20, 9)
SYNTHETIC_TIME_STEP_MINUTES = 3


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count null and NaN values per column and overall, in a single pass."""
    numeric_cols = set(get_numeric_columns(df))
    missing_counts = [
        F.count_if(F.isnull(present(name) if name in numeric_cols else quoted(name)))
        for name in df.columns
    ]
    counts_df = df.agg(
        F.count("*").alias("row_count"), F.array(*missing_counts).alias("missing")
    )
    per_column_df = counts_df.select(
        "row_count",
        F.explode(F.map_from_arrays(F.lit(df.columns), "missing")).alias(
            "column_name", "missing_cells"
        ),
        F.expr("aggregate(missing, 0L, (total, cells) -> total + cells)").alias(
            "total_missing_cells"
        ),
    )
    total_cells = F.col("row_count") * len(df.columns)
    return per_column_df.select(
        "column_name",
        "row_count",
        "missing_cells",
        F.try_divide("missing_cells", "row_count").alias("missing_share"),
        "total_missing_cells",
        F.try_divide(100.0 * F.col("total_missing_cells"), total_cells).alias(
            "total_missing_pct"
        ),
    )


def infinite_cells(columns: Sequence[str]) -> Column:
    """Count how many of a row's ``columns`` are positive or negative infinity."""
    return count_matching_cells(columns, math.inf, -math.inf)


def count_infinite_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count each group's rows, positive and negative infinities, and rows containing an infinity."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.sum(count_matching_cells(columns, math.inf)).alias("positive_cells"),
        F.sum(count_matching_cells(columns, -math.inf)).alias("negative_cells"),
        F.count_if(infinite_cells(columns) > 0).alias("affected_rows"),
    )


def is_dense(value: Column, max_missing_ratio: float = MAX_MISSING_RATIO) -> Column:
    """Aggregate function: check that the fraction of nulls in ``value`` is at most ``max_missing_ratio``."""
    return F.count_if(value.isNull()) <= F.count("*") * max_missing_ratio


def find_dense_columns(
    df: DataFrame,
    columns: Sequence[str],
    value_expr: Callable[[str], Column] = present,
    max_missing_ratio: float = MAX_MISSING_RATIO,
) -> list[str]:
    """Return the ``columns`` within ``max_missing_ratio``. A value is missing where ``value_expr`` yields null."""
    row_count, *non_null_counts = df.agg(
        F.count("*"), *(F.count(value_expr(name)) for name in columns)
    ).first()
    return [
        name
        for name, count in zip(columns, non_null_counts)
        if row_count - count <= row_count * max_missing_ratio
    ]


def sparse_column_names(columns: Sequence[str]) -> Column:
    """Aggregate function: list the ``columns`` whose fraction of null or NaN values exceeds ``MAX_MISSING_RATIO``."""
    return names_where_true({name: ~is_dense(present(name)) for name in columns})


def filter_complete_rows(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Drop rows with missing values, ignoring each group's sparse columns. Adds ``kept_names`` and ``kept_values``."""
    dense_flags = {name: is_dense(present(name)) for name in columns}
    density_df = df.groupBy(*keys).agg(
        F.array(*dense_flags.values()).alias("_dense"),
        names_where_true(dense_flags).alias("kept_names"),
    )
    # ``present`` never returns NaN, so NaN is a safe sentinel for the excluded columns.
    masked_values = (
        F.when(F.col("_dense")[i], present(name)).otherwise(math.nan)
        for i, name in enumerate(columns)
    )
    missing_flags = (
        F.col("_dense")[i] & present(name).isNull() for i, name in enumerate(columns)
    )
    complete_df = join_lookup(df, measured(density_df), keys).filter(
        ~reduce(operator.or_, missing_flags)
    )
    return complete_df.withColumn(
        "kept_values", F.array_remove(F.array(*masked_values), math.nan)
    ).drop("_dense")


def timed_rows(df: DataFrame, time_col: str = "time_text") -> DataFrame:
    """Parse ``time_col`` into ``ts`` and drop rows without a valid timestamp."""
    return df.withColumn("ts", parse_time(F.col(time_col))).filter(
        F.col("ts").isNotNull()
    )


def with_synthetic_timestamps(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    start: datetime = SYNTHETIC_TIME_START,
    step_minutes: int = SYNTHETIC_TIME_STEP_MINUTES,
) -> DataFrame:
    """Add evenly spaced ``ts`` timestamps to the rows of each group."""
    ts = add_minutes(time_literal(start), F.col("position") * step_minutes)
    return (
        with_position(df, keys, order)
        .withColumn("ts", ts)
        .drop("position", "group_rows")
    )


def infer_task_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer whether each column is a classification or regression target from its text or finite numeric values.

    ``router_task`` treats any integer-valued column as classification. ``trainer_task`` does so only up to
    ``MAX_CLASSES`` distinct values.
    """
    all_numeric_cols = set(get_numeric_columns(df))
    numeric_cols = [name for name in columns if name in all_numeric_cols]
    text_cols = [name for name in columns if name not in all_numeric_cols]

    def count_distinct_values(
        values: Column, is_text: bool, is_integer: Column
    ) -> DataFrame:
        distinct_df = (
            df.select(F.posexplode(values).alias("place", "value"))
            .filter("value IS NOT NULL")
            .distinct()
        )
        stats_df = distinct_df.groupBy("place").agg(
            F.count("*").alias("values"), F.bool_and(is_integer).alias("whole")
        )
        return stats_df.withColumn("is_text", F.lit(is_text))

    text_array = F.array(
        *(F.col(quoted(name)).cast("string") for name in text_cols)
    ).cast("array<string>")
    counts_df = count_distinct_values(
        finite_array(numeric_cols), False, F.rint("value") == F.col("value")
    ).unionByName(count_distinct_values(text_array, True, F.lit(True)))
    column_rows = [(name, i, False) for i, name in enumerate(numeric_cols)]
    column_rows += [(name, i, True) for i, name in enumerate(text_cols)]
    columns_df = create_small_table(
        df.sparkSession, column_rows, "column_name string, place int, is_text boolean"
    )
    distinct_count = F.coalesce("values", F.lit(0))
    all_integers = F.coalesce("whole", F.lit(True))
    is_text = F.col("is_text")

    def to_task_type(is_classification: Column) -> Column:
        return F.when(is_classification, "classification").otherwise("regression")

    return columns_df.join(counts_df, ["place", "is_text"], "left").select(
        "column_name",
        distinct_count.alias("distinct_values"),
        F.when(~is_text, all_integers).alias("all_whole"),
        F.when(distinct_count == 0, "unknown")
        .otherwise(to_task_type(all_integers))
        .alias("router_task"),
        to_task_type(is_text | (all_integers & (distinct_count <= MAX_CLASSES))).alias(
            "trainer_task"
        ),
    )
