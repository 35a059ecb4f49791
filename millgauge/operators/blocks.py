"""Split groups into blocks of bounded size and apply NumPy functions to one block at a time."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millgauge.functions.draws import random_index
from millgauge.operators.groups import join_lookup, find_large_groups
from millgauge.session import get_max_block_rows, get_compute_partition_count

# Each row holds an entire block or photo, so output batches are kept small.
_ROWS_PER_RESULT = 32


def assign_blocks(
    df: DataFrame, keys: Sequence[str], row_id: str, max_rows: int | None = None
) -> DataFrame:
    """Randomly split each group into blocks of about ``max_rows`` rows. Adds ``block`` (index) and ``blocks`` (count)."""
    max_rows = max_rows or get_max_block_rows(df.sparkSession)
    return assign_blocks_for_large_groups(
        df, find_large_groups(df, keys, max_rows), keys, row_id, max_rows
    )


def assign_blocks_for_large_groups(
    df: DataFrame,
    large_groups: DataFrame | None,
    keys: Sequence[str],
    row_id: str,
    max_rows: int,
) -> DataFrame:
    """Assign blocks like ``assign_blocks``, reusing a precomputed ``find_large_groups`` result."""
    counted_df = _with_block_count(df, large_groups, keys, max_rows)
    return counted_df.withColumn(
        "block", random_index("block", F.col("blocks"), row_id)
    )


def salted_join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], row_id: str, max_rows: int
) -> DataFrame:
    """Run ``join_lookup`` with salted keys, for lookups with large rows such as whole files.

    Adaptive query execution only detects skew in a join's input, but here it is a hot key's output that is large. Each
    key's rows are therefore split into blocks of about ``max_rows``, and the lookup row is replicated to every block.
    """
    large_groups = find_large_groups(df, keys, max_rows)
    salted_df, replicated_df = (
        _with_block_count(side, large_groups, keys, max_rows) for side in (df, lookup)
    )
    salted_df = salted_df.withColumn(
        "block", random_index("block", F.col("blocks"), row_id)
    ).drop("blocks")
    replicated_df = replicated_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).drop("blocks")
    return join_lookup(salted_df, replicated_df.hint("merge"), [*keys, "block"]).drop(
        "block"
    )


def _with_block_count(
    df: DataFrame, large_groups: DataFrame | None, keys: Sequence[str], max_rows: int
) -> DataFrame:
    if large_groups is None:
        return df.withColumn("blocks", F.lit(1).cast("long"))
    num_blocks = F.coalesce(F.ceil(F.col("group_rows") / max_rows), F.lit(1))
    return (
        join_lookup(df, large_groups, keys)
        .withColumn("blocks", num_blocks)
        .drop("group_rows")
    )


def pack_blocks(
    df: DataFrame, block_keys: Sequence[str], point_col: str, *other_cols: str
) -> DataFrame:
    """Collect each block into one row: its ``rows`` count, the flattened ``point_col``, and ``other_cols`` as arrays.

    ``block_keys`` must bound the block size, as the group keys plus the ``block`` from ``assign_blocks`` do.
    """
    members = F.collect_list(F.struct(point_col, *other_cols)).alias("members")
    blocks_df = (
        df.repartition(get_compute_partition_count(df.sparkSession), *block_keys)
        .groupBy(*block_keys)
        .agg(members)
    )
    return blocks_df.select(
        *block_keys,
        F.size("members").alias("rows"),
        F.flatten(f"members.{point_col}").alias(point_col),
        *(F.col(f"members.{name}").alias(name) for name in other_cols),
    )


def apply_per_row(
    df: DataFrame,
    func: Callable[..., Sequence],
    inputs: Sequence[str],
    returns: str,
    keep: Sequence[str],
    rows_at_once: int = _ROWS_PER_RESULT,
) -> DataFrame:
    """Apply ``func(*inputs)`` to each row and return the ``keep`` columns followed by the results.

    ``returns`` is the DDL schema of the results. Arrays are passed to ``func`` as NumPy arrays with nulls converted to
    NaN, and NaN in the results is converted back to null.
    """
    keep, inputs = list(keep), list(inputs)
    result_schema = StructType.fromDDL(returns)
    output_names = keep + result_schema.names
    result_types = to_arrow_schema(result_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows_at_once):
                chunk = batch.slice(start, rows_at_once)
                results = map(
                    func,
                    *(chunk[name].to_numpy(zero_copy_only=False) for name in inputs),
                )
                columns = [
                    pa.array(values, arrow_type, from_pandas=True)
                    for values, arrow_type in zip(zip(*results), result_types)
                ]
                yield pa.RecordBatch.from_arrays(
                    [*(chunk[name] for name in keep), *columns], output_names
                )

    input_df = df.select(*dict.fromkeys(keep + inputs))
    return input_df.mapInArrow(
        process_batches,
        StructType([input_df.schema[name] for name in keep] + result_schema.fields),
    )


def array_sum(col_name: str) -> Column:
    """Aggregate function: sum equal-length double arrays element-wise, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(col_name))))


def array_mean(col_name: str) -> Column:
    """Aggregate function: average equal-length double arrays element-wise. See ``array_sum``."""
    return vector_to_array(Summarizer.mean(array_to_vector(F.col(col_name))))
