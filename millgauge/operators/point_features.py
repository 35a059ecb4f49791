"""Pairwise feature selection for groups whose ``point`` vectors differ in length.

A vector of 200 values yields about 60,000 products, ratios and differences, so its columns are split into tiles and
each task processes one row block for one pair of tiles. Groups need no padding, and wide ones span several tasks.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.functions.numeric import fast_round
from millgauge.operators.blocks import pack_blocks, assign_blocks
from millgauge.operators.correlation import block_correlations
from millgauge.operators.features import (
    DIVISOR_OFFSET,
    MAX_FEATURE_CORRELATION,
    MIN_SCORE,
    TOP_FEATURES,
    pair_values,
)
from millgauge.operators.groups import join_lookup, measured, collect_ordered_list
from millgauge.operators.ordering import top_n_per_group
from millgauge.session import materialize

_TILE_SIZE = 32
_TILE_COLUMNS = ["first_tile", "second_tile"]

# Feature name tokens and formula templates, indexed by operation code.
_OPERATION_NAMES = ["x", "div", "minus"]
_FORMULA_TEMPLATES = ["$%d * $%d", f"$%d / ($%d + {DIVISOR_OFFSET:f})", "$%d - $%d"]


def select_point_features(
    examples_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Select each group's ``features``, best first, as structs of ``first``, ``second``, ``operation`` and ``score``.

    ``examples_df`` must be materialized and have a ``point`` and a numeric ``label``. The score is the absolute
    correlation with the label. Of the best ``TOP_FEATURES`` that reach ``MIN_SCORE``, those highly correlated with
    a higher-ranked feature are dropped. Groups with no selected features are omitted.
    """
    assigned_df = assign_blocks(examples_df.filter("size(point) > 1"), keys, id_col)
    scores_df = _score_candidates(assigned_df, keys).filter(F.col("score") >= MIN_SCORE)
    order = [F.desc("score"), "first", "second", "operation"]
    ranked_df = materialize(
        top_n_per_group(scores_df, keys, order, TOP_FEATURES, "feature_rank")
    )
    features_agg = collect_ordered_list(
        F.struct("first", "second", "operation", "score"), "feature_rank"
    ).alias("features")

    joined_df = join_lookup(
        assigned_df, measured(ranked_df.groupBy(*keys).agg(features_agg)), keys, "inner"
    )
    blocks_df = pack_blocks(
        joined_df.withColumn("point", feature_values()), [*keys, "block"], "point"
    )
    corr_df = block_correlations(blocks_df, keys, lambda values: (values, values))
    corr_df = corr_df.filter(
        (F.col("right") < F.col("left"))
        & (fast_round(F.col("correlation"), 9) > MAX_FEATURE_CORRELATION)
    )
    redundant_df = corr_df.select(*keys, (F.col("left") + 1).alias("feature_rank"))
    return (
        join_lookup(ranked_df, redundant_df, [*keys, "feature_rank"], "left_anti")
        .groupBy(*keys)
        .agg(features_agg)
    )


def feature_values() -> Column:
    """Evaluate a row's ``features`` against its ``point``, replacing non-finite results with null."""

    def evaluate(feature: Column) -> Column:
        a = F.col("point")[feature["first"]]
        b = F.col("point")[feature["second"]]
        operation = feature["operation"]
        return (
            F.when(operation == 0, a * b)
            .when(operation == 1, F.try_divide(a, b + DIVISOR_OFFSET))
            .otherwise(a - b)
        )

    return F.transform(
        F.transform("features", evaluate),
        lambda value: F.when(F.abs(value) < float("inf"), value),
    )


def describe_feature(feature: Column, names: Column) -> Column:
    """Return a struct of ``feature_name``, ``formula`` and ``score``, given the ``names`` of the point's elements."""
    first = feature["first"]
    second = feature["second"]
    operation = feature["operation"]
    return F.struct(
        F.concat_ws(
            "_", names[first], F.lit(_OPERATION_NAMES)[operation], names[second]
        ).alias("feature_name"),
        F.printf(F.lit(_FORMULA_TEMPLATES)[operation], first, second).alias("formula"),
        feature["score"].alias("score"),
    )


def _score_candidates(assigned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    tiled_df = assigned_df.withColumn(
        "first_tile", F.expr(f"explode(sequence(0, size(point) - 2, {_TILE_SIZE}))")
    )
    tiled_df = tiled_df.withColumn(
        "second_tile",
        F.expr(f"explode(sequence(first_tile, size(point) - 1, {_TILE_SIZE}))"),
    )
    first, second = (
        F.slice("point", F.col(tile_col) + 1, _TILE_SIZE) for tile_col in _TILE_COLUMNS
    )
    is_same_tile = F.col("first_tile") == F.col("second_tile")
    point = F.concat(
        F.array(F.col("label").cast("double")),
        first,
        F.when(is_same_tile, F.array()).otherwise(second),
    )
    blocks_df = pack_blocks(
        tiled_df.withColumn("point", point), [*keys, "block", *_TILE_COLUMNS], "point"
    )
    corr_df = block_correlations(
        blocks_df, [*keys, *_TILE_COLUMNS], _build_candidates_and_label, *_TILE_COLUMNS
    )

    pair_idx = F.floor(F.col("left") / 3)
    second_idx = (
        F.when(is_same_tile, (1 + F.sqrt(1 + 8 * pair_idx)) / 2)
        .otherwise(pair_idx / _TILE_SIZE)
        .cast("int")
    )
    first_idx = (
        F.when(is_same_tile, pair_idx - second_idx * (second_idx - 1) / 2)
        .otherwise(pair_idx % _TILE_SIZE)
        .cast("int")
    )
    return corr_df.select(
        *keys,
        (F.col("first_tile") + first_idx).alias("first"),
        (F.col("second_tile") + second_idx).alias("second"),
        (F.col("left") % 3).cast("int").alias("operation"),
        fast_round(F.col("correlation"), 9).alias("score"),
    )


def _build_candidates_and_label(
    rows: np.ndarray, first_tile: int, second_tile: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate feature matrix and the label column for a block of rows.

    Each row holds the label followed by one or two tiles. Pairs are ordered by second column index, then by first.
    """
    values = rows[:, 1:]
    if first_tile == second_tile:
        second_idx, first_idx = np.tril_indices(values.shape[1], -1)
    else:
        second_idx, first_idx = np.divmod(
            np.arange(_TILE_SIZE * _TILE_SIZE, _TILE_SIZE * values.shape[1]), _TILE_SIZE
        )
    return pair_values(values, first_idx, second_idx), rows[:, :1]
