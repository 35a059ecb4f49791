"""Skew-tolerant per-group operations. A single upload, machine or company may account for a third of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from millgauge.functions.draws import random_index
from millgauge.functions.numeric import quoted
from millgauge.session import get_max_block_rows, materialize

GLOBAL_GROUP_KEY = "_whole_table"

MAX_BROADCAST_BYTES = 32 * 2**20


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a per-group lookup table to ``df`` using null-safe equality on ``keys``.

    Spark broadcasts a stored ``lookup`` if its files are small; pass a computed one through ``measured`` first. If it
    is too large to broadcast, adaptive query execution splits the skewed partitions. That only applies to a join that
    shares no shuffle with an upstream or downstream aggregation, which the null-safe comparison ensures.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
        )
    )
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def measured(lookup: DataFrame) -> DataFrame:
    """Materialize ``lookup`` and add a broadcast hint if its in-memory size is small enough.

    Spark cannot estimate an aggregate's size up front, and would otherwise start shuffling the other side of the join.
    """
    return _materialize_with_size(lookup)[0]


def _materialize_with_size(lookup: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized, hinted ``lookup`` and its size in bytes, observed during the write to avoid an extra job."""
    row_size_sql = " + ".join(
        _build_size_sql(quoted(field.name), field.dataType) for field in lookup.schema
    )
    sized_df = lookup.withColumn("_row_bytes", F.expr(row_size_sql))
    observed_df = sized_df.observe("size", F.expr("coalesce(sum(_row_bytes), 0)")).drop(
        "_row_bytes"
    )
    materialized_df = materialize(observed_df)
    # An ``Observation`` would block on an event that a busy listener bus may drop.
    size_bytes = (
        observed_df._jdf.queryExecution().observedMetrics().apply("size").getLong(0)
    )
    return (
        F.broadcast(materialized_df)
        if size_bytes <= MAX_BROADCAST_BYTES
        else materialized_df.hint("merge")
    ), size_bytes


def _build_size_sql(expr: str, kind: DataType) -> str:
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "8",
                *(
                    _build_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"coalesce(24L + 8L * array_size({expr}), 8)"
    if isinstance(kind, ArrayType):
        return f"coalesce(aggregate({expr}, 24L, (total, item) -> total + {_build_size_sql('item', kind.elementType)}), 8)"
    return (
        f"8L + coalesce(octet_length({expr}), 0)"
        if isinstance(kind, StringType | BinaryType)
        else "8L"
    )


def with_global_group_key(df: DataFrame, row_id: str) -> DataFrame:
    """Add the ``GLOBAL_GROUP_KEY`` column so that per-group operators treat ``df`` as a single group."""
    # A literal key would be constant-folded, turning joins on it into nested loop joins.
    return df.withColumn(GLOBAL_GROUP_KEY, random_index("whole table", 1, row_id))


def find_large_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> DataFrame | None:
    """Return the keys and ``group_rows`` count of groups too large for one task, or None if there are none."""
    max_rows = max_rows or get_max_block_rows(df.sparkSession)
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    large_groups, size_bytes = _materialize_with_size(
        group_sizes.filter(F.col("group_rows") > max_rows)
    )
    return large_groups if size_bytes else None


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows of groups that fit in one task and rows of larger groups (None if there are none)."""
    large_groups = find_large_groups(df, keys, max_rows)
    if large_groups is None:
        return df, None
    return join_lookup(df, large_groups, keys, "left_anti"), join_lookup(
        df, large_groups, keys, "left_semi"
    )


def collect_ordered_list(value: Column | str, order: Column | str) -> Column:
    """Aggregate function: collect values, including nulls, sorted by ``order``. Use only on groups of bounded size."""
    entry = F.named_struct(F.lit("order"), order, F.lit("value"), value)
    return F.sort_array(F.collect_list(entry))["value"]
