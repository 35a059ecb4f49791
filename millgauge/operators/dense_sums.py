"""Sum large dense vectors with tree aggregation, either globally or per group."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgauge.operators.blocks import array_sum

_FAN_IN = 16


def tree_sum(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    size: int,
    dtype: type = np.int64,
) -> np.ndarray:
    """Aggregate ``df`` into a vector of length ``size`` by calling ``accumulate(vector, batch)`` on every batch.

    Each task updates its own vector in place. The partial sums are merged level by level, so that no task or driver
    receives more than a few of them, regardless of the number of partitions.
    """

    def aggregate_partitions(input_df: DataFrame, update: Callable) -> DataFrame:
        def fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size, dtype)
            for batch in batches:
                update(total, batch)
            if total.any():
                yield pa.record_batch({"vector": [total.tobytes()]})

        return input_df.mapInArrow(fold_batches, "vector binary")

    def add_vectors(total: np.ndarray, batch: pa.RecordBatch | pa.Table) -> None:
        for vector in batch["vector"]:
            total += np.frombuffer(vector.as_py(), dtype)

    partial_sums = aggregate_partitions(df, accumulate)
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > _FAN_IN:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        partial_sums = aggregate_partitions(
            partial_sums.repartition(num_partitions), add_vectors
        )
    result = np.zeros(size, dtype)
    add_vectors(result, partial_sums.toArrow())
    return result


def tree_sum_by_key(
    df: DataFrame, keys: Sequence[str], vector_col: str, num_partitions: int
) -> DataFrame:
    """Sum the ``vector_col`` arrays per group. ``num_partitions`` is the approximate partition count of ``df``.

    A group may have rows in every partition, so it is summed level by level, as in ``tree_sum``.
    """
    df = df.withColumn("_branch", F.spark_partition_id())
    while num_partitions > _FAN_IN:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        df = df.groupBy(
            *keys, (F.col("_branch") % num_partitions).alias("_branch")
        ).agg(array_sum(vector_col).alias(vector_col))
    return df.groupBy(*keys).agg(array_sum(vector_col).alias(vector_col))
