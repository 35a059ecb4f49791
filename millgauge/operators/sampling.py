"""Seeded sampling, train/test splits and class balancing. Results do not depend on row order or partitioning."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millgauge.functions.draws import random_long, random_uniform, random_index
from millgauge.functions.numeric import finite_array
from millgauge.operators.groups import join_lookup, measured, collect_ordered_list
from millgauge.operators.neighbours import nearest_neighbours
from millgauge.operators.ordering import top_n_per_group, with_position
from millgauge.session import (
    get_max_block_rows,
    materialize,
    get_compute_partition_count,
)
from millgauge.vocabulary import SEED

NUM_FOLDS = 5
NO_FOLD = -1
BACKFILL_ROWS = 5

# Number of nearest neighbours SMOTE samples from, and the target ratio of minority to majority class size.
SMOTE_NEIGHBOURS = 5
SMOTE_RATIO = 0.5


def bounded_sample(
    df: DataFrame, keys: Sequence[str], id_col: str, n: int, seed: int = SEED
) -> DataFrame:
    """Sample up to ``n`` rows per group without replacement, adding ``draw_no`` and the group size ``population``."""
    sampled_df = top_n_per_group(
        df, keys, [random_long("sample", id_col, seed=seed), id_col], n, "draw_no"
    )
    return join_lookup(
        sampled_df, df.groupBy(*keys).agg(F.count("*").alias("population")), keys
    )


def assign_fold(id_col: str, seed: int = SEED) -> Column:
    """Return the row's zero-based cross-validation fold."""
    return random_index("fold", NUM_FOLDS, id_col, seed=seed).cast("int")


def assign_split(id_col: str, test_fraction: float = 0.2, seed: int = SEED) -> Column:
    """Return ``test`` for about ``test_fraction`` of the rows and ``train`` for the rest, without a shuffle."""
    return F.when(
        random_uniform("split", id_col, seed=seed) < test_fraction, "test"
    ).otherwise("train")


def fifth_or_more(rows: Column) -> Column:
    """Return 20% of ``rows``, rounded up."""
    return F.ceil(rows / 5)


def nearest_fifth(rows: Column) -> Column:
    """Return 20% of ``rows``, rounded to the nearest integer."""
    return F.round(rows / 5).cast("long")


def exact_split(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    test_size_fn: Callable[[Column], Column] = fifth_or_more,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column that marks exactly ``test_size_fn(group_rows)`` random rows per group as ``test``.

    For a stratified split, include the class column in ``keys``.
    """
    shuffled_df = with_position(
        df, keys, [random_long("split", id_col, seed=seed), id_col]
    )
    sized_df = shuffled_df.withColumn("test_rows", test_size_fn(F.col("group_rows")))
    split = F.when(F.col("position") < F.col("test_rows"), "test").otherwise("train")
    return sized_df.withColumn("split", split).drop("position")


def with_split_and_fold(
    df: DataFrame, keys: Sequence[str], id_col: str, *strata: str
) -> DataFrame:
    """Mark a random 20% (rounded up) of each group as ``test`` in ``split``, and assign the other rows a ``fold``.

    Rows are shuffled within ``strata`` and assigned round-robin, so the test set and every fold are stratified.
    """
    shuffled_df = with_position(
        df, keys, [*strata, random_long("split", *keys, id_col), id_col]
    )
    is_test = F.col("position") % 5 == 0
    train_position = F.expr("position - position div 5")
    fold = F.when(~is_test, train_position % NUM_FOLDS).cast("int")
    assigned_df = shuffled_df.withColumns(
        {"split": F.when(is_test, "test").otherwise("train"), "fold": fold}
    )
    return assigned_df.drop("position", "group_rows")


def sample_missing_class_rows(
    df: DataFrame,
    key: str,
    id_col: str,
    label_col: str,
    n: int = BACKFILL_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """For each group with only one class of the boolean ``label_col``, sample up to ``n`` rows of the other class.

    ``key`` identifies the receiving group, ``source_<key>`` the source group, and ``loan_no`` numbers the samples
    from 1. Each class is shuffled once, and each group takes consecutive rows from a random offset, wrapping around.
    """
    labels_df = df.select(key, id_col, label_col)
    pool_df = with_position(
        labels_df, [label_col], [random_long("ring", id_col, seed=seed), id_col]
    )
    pool_df = pool_df.select(
        label_col, "position", id_col, F.col(key).alias(f"source_{key}")
    )
    counts_df = labels_df.groupBy(label_col).agg(F.count("*").alias("supply"))
    label_range_df = labels_df.groupBy(key).agg(
        F.min(label_col).alias("least"), F.max(label_col).alias("greatest")
    )
    missing_df = (
        label_range_df.filter("least = greatest")
        .select(key, (~F.col("least")).alias(label_col))
        .join(counts_df, label_col)
    )
    slots_df = missing_df.withColumn(
        "loan_no", F.explode(F.sequence(F.lit(1), F.least("supply", F.lit(n))))
    )
    position = (
        random_index("loan", F.col("supply"), key, seed=seed) + F.col("loan_no")
    ) % F.col("supply")
    return (
        slots_df.withColumn("position", position)
        .join(pool_df, [label_col, "position"])
        .drop("position", "supply")
    )


def generate_smote_samples(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    columns: Sequence[str],
    label_col: str,
    ratio: float = SMOTE_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Generate rows that bring each group's minority classes up to ``ratio`` of its largest (Chawla et al., 2002).

    Each row is interpolated by a random fraction ``gap`` between a random row, ``base_id``, and one of its nearest
    neighbours in the same class, ``neighbour_id``. ``synthetic_no`` numbers the rows within each class.
    ``df`` must contain ``label_col`` and have only finite values in ``columns``.
    """
    class_keys = [*keys, label_col]
    majority_count = F.max("minority").over(Window.partitionBy(*keys))
    counts_df = df.groupBy(*class_keys).agg(F.count("*").alias("minority"))
    counts_df = counts_df.withColumn(
        "needed", F.floor(majority_count * ratio) - F.col("minority")
    )
    counts_df = materialize(counts_df.filter("needed > 0 AND minority >= 2"))
    minority_df = join_lookup(df, measured(counts_df), class_keys, "left_semi")
    minority_df = materialize(
        minority_df.select(
            *class_keys, F.col(id_col).alias("id"), finite_array(columns).alias("point")
        )
    )
    knn_df = nearest_neighbours(
        minority_df.withColumn("wanted", F.lit([0])),
        class_keys,
        SMOTE_NEIGHBOURS,
        decimals=10,
    )
    base_df = with_position(minority_df, class_keys, ["id"]).join(
        knn_df.groupBy("id").agg(
            collect_ordered_list("donor", "donor").alias("neighbours")
        ),
        "id",
    )

    sample_keys = [*keys, "synthetic_no"]
    slots_df = _replicate_rows(counts_df, keys, "needed", "synthetic_no")
    slots_df = slots_df.withColumn(
        "position", random_index("base", F.col("minority"), *sample_keys, seed=seed)
    )
    neighbour_idx = random_index(
        "neighbour", F.size("neighbours"), *sample_keys, seed=seed
    ).cast("int")
    sampled_df = join_lookup(slots_df, base_df, [*class_keys, "position"]).withColumns(
        {
            "neighbour_id": F.col("neighbours")[neighbour_idx],
            "gap": random_uniform("gap", *sample_keys, seed=seed),
        }
    )
    neighbour_points_df = minority_df.select(
        F.col("id").alias("neighbour_id"), F.col("point").alias("other")
    )
    interpolated = (
        F.expr(f"point[{i}] + gap * (other[{i}] - point[{i}])").alias(name)
        for i, name in enumerate(columns)
    )
    return sampled_df.join(neighbour_points_df, "neighbour_id", "left").select(
        *sample_keys,
        label_col,
        F.col("id").alias("base_id"),
        "neighbour_id",
        "gap",
        *interpolated,
    )


def _replicate_rows(
    df: DataFrame, keys: Sequence[str], count_col: str, index_col: str
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 1 in ``index_col``. Large counts are split across tasks."""
    chunk_size = get_max_block_rows(df.sparkSession)
    chunks_df = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), count_col, F.lit(chunk_size)))
    )
    chunks_df = chunks_df.repartition(
        get_compute_partition_count(df.sparkSession), *keys, "_first"
    )
    indices = F.sequence(
        "_first", F.least(F.col("_first") + chunk_size - 1, F.col(count_col))
    )
    return chunks_df.withColumn(index_col, F.explode(indices)).drop("_first")
