"""Row numbering, running aggregates and top-N selection within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millgauge.operators.groups import join_lookup, measured, split_by_group_size
from millgauge.session import materialize, get_compute_partition_count

SortOrder = Sequence[Column | str]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    Each column ``c`` in ``sums`` adds ``c_before`` and the group total ``c_total``. Each column in ``maxima`` adds
    ``c_before``, which is null in the first row. A plain window would sort a whole group in one task, so large
    groups are range-partitioned by ``order`` and each partition is combined with the aggregates of earlier ones.
    """
    small_groups_df, large_groups_df = split_by_group_size(df, keys)
    result_df = _compute_running_by_window(small_groups_df, keys, order, sums, maxima)
    if large_groups_df is None:
        return result_df
    return result_df.unionByName(
        _compute_running_by_range_partition(large_groups_df, keys, order, sums, maxima)
    )


def _compute_running_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            f"{name}_before": F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
            for name in sums
        }
        | {f"{name}_total": F.sum(name).over(full_window) for name in sums}
        | {f"{name}_before": F.max(name).over(preceding_window) for name in maxima}
    )


def _compute_running_by_range_partition(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    range_keys = [*keys, "_range"]
    ranged_df = df.repartitionByRange(
        get_compute_partition_count(df.sparkSession), *keys, *order
    )
    # Range boundaries are sampled, so materialize to ensure both reads below see the same partitioning.
    ranged_df = materialize(ranged_df.withColumn("_range", F.spark_partition_id()))
    range_totals_df = ranged_df.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
    )
    offsets_df = _compute_running_by_window(
        range_totals_df, keys, ["_range"], sums, maxima
    )
    offsets_df = measured(
        offsets_df.select(*range_keys, F.struct("*").alias("_carried"))
    )
    joined_df = join_lookup(
        _compute_running_by_window(ranged_df, range_keys, order, sums, maxima),
        offsets_df,
        range_keys,
    )
    return joined_df.withColumns(
        {
            f"{name}_before": F.col(f"{name}_before") + F.col(f"_carried.{name}_before")
            for name in sums
        }
        | {f"{name}_total": F.col(f"_carried.{name}_total") for name in sums}
        | {
            f"{name}_before": F.greatest(f"{name}_before", f"_carried.{name}_before")
            for name in maxima
        }
    ).drop("_range", "_carried")


def with_position(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the group size as ``group_rows``."""
    counted_df = with_running_aggregates(
        df.withColumn("_row", F.lit(1)), keys, order, sums=["_row"]
    )
    return counted_df.withColumnsRenamed(
        {"_row_before": "position", "_row_total": "group_rows"}
    ).drop("_row")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1. Spark applies the limit before the shuffle."""
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def first_per_group(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order, 1, "_rank").drop("_rank")


def top_n_rows(df: DataFrame, order: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the first ``n`` rows overall, ranked from 1. Only those rows are ranked in a single partition."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )
