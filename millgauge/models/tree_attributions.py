"""Exact Shapley values for tree ensembles, using path-dependent TreeSHAP (Lundberg et al., 2020).

For a coalition of features, the probability of reaching a leaf is a product of one factor per feature. For a feature in
the coalition, the factor is 1 if the point satisfies the path's splits on that feature and 0 otherwise. For any other
feature, it is the fraction of training rows that satisfied them. The Shapley value of this product is the integral of a
polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly with a few nodes. It depends on the point
only through the splits it satisfies, so it is precomputed for every leaf and every pattern of satisfied splits.

A single model is broadcast and applied without a shuffle. Per-group models are joined to blocks of their group's rows.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.models.additive import packed, reached_leaves
from millgauge.operators.blocks import apply_per_row, pack_blocks, assign_blocks
from millgauge.operators.groups import join_lookup, measured

_MAX_CELLS_PER_BATCH = 2**20
_MODEL_COLUMNS = [
    "fills",
    "intercept",
    "slopes",
    "depth",
    "split_inputs",
    "thresholds",
    "leaves",
    "covers",
]


def with_leaf_covers(
    models: DataFrame, examples: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``covers`` to each group's model: the number of the group's ``point`` rows that reach each leaf."""
    models, leaf = measured(models), F.explode(reached_leaves(models.sparkSession))
    leaves_df = join_lookup(
        examples.select(*keys, "point"), packed(models), keys
    ).withColumn("leaf", leaf)
    leaf_counts = F.map_from_entries(F.collect_list(F.struct("leaf", "count"))).alias(
        "covers"
    )
    covers = F.expr(
        "transform(leaves, (_, leaf) -> coalesce(try_element_at(covers, leaf), 0))"
    )
    joined_df = join_lookup(
        models,
        leaves_df.groupBy(*keys, "leaf").count().groupBy(*keys).agg(leaf_counts),
        keys,
    )
    return joined_df.withColumn("covers", covers)


def base_value(model: Mapping) -> float:
    """Return the model's mean output over the rows counted in its ``covers``."""
    num_rows = sum(model["covers"][: 2 ** model["depth"]])
    return (
        model["intercept"] + float(np.dot(model["covers"], model["leaves"])) / num_rows
    )


def attributions(spark: SparkSession, model: Mapping, point: Column) -> Column:
    """Return the Shapley value of each feature in ``point``, relative to ``base_value``, for a forest or boosted trees."""
    broadcast_model = spark.sparkContext.broadcast(dict(model))

    @F.arrow_udf("array<double>")
    def explain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        explainer = _TabulatedModel(broadcast_model.value)
        for points in batches:
            shap_values = explainer.attributions(
                points.flatten().to_numpy(zero_copy_only=False)
            )
            yield pa.FixedSizeListArray.from_arrays(
                shap_values.ravel(), shap_values.shape[1]
            ).cast(pa.list_(pa.float64()))

    return explain(point)


def with_group_attributions(
    df: DataFrame, models: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Replace each row's ``point`` with its ``base_value`` and ``attributions`` under its group's model.

    ``models`` has at most one row per group, as returned by ``with_leaf_covers`` for the training rows. Linear models,
    forests and boosted trees may be mixed. Rows of groups without a model are kept, with null results. Large groups are
    split into blocks, so no task has to hold an entire group.
    """
    passthrough = F.struct(*df.drop(*keys, "point").columns)
    blocks_df = pack_blocks(
        assign_blocks(df.withColumn("_others", passthrough), keys, row_id),
        [*keys, "block"],
        "point",
        "_others",
    )
    joined_df = join_lookup(blocks_df, models.select(*keys, *_MODEL_COLUMNS), keys)
    result_schema = "base_value double, attributions array<array<double>>"
    result_df = apply_per_row(
        joined_df,
        _explain_block,
        ["point", *_MODEL_COLUMNS],
        result_schema,
        [*keys, "_others"],
        rows_at_once=1,
    )
    result_df = result_df.select(
        *keys, "base_value", F.inline(F.arrays_zip("_others", "attributions"))
    )
    return result_df.select(*keys, "_others.*", "base_value", "attributions")


def _explain_block(points: np.ndarray, *parts) -> tuple[float | None, list]:
    model = dict(zip(_MODEL_COLUMNS, parts))
    if model["covers"] is None:
        return None, []
    return base_value(model), list(_TabulatedModel(model).attributions(points))


class _TabulatedModel:
    """Explainer for a model's trees and linear part. The linear part imputes feature means, so its terms average zero."""

    def __init__(self, model: Mapping):
        self._fills, self._slopes = (
            np.array(model[name], float) for name in ("fills", "slopes")
        )
        self._leaves = 2 ** int(model["depth"])
        parts = (
            model[name] for name in ("split_inputs", "thresholds", "leaves", "covers")
        )
        parts = (np.array(part, float).reshape(-1, self._leaves) for part in parts)
        self._trees = [
            _TabulatedTree(*tree, len(self._fills))
            for tree in zip(*parts)
            if model["depth"]
        ]

    def attributions(self, flat_points: np.ndarray) -> np.ndarray:
        points = flat_points.reshape(-1, len(self._fills))
        shap_values = np.nan_to_num(self._slopes * (points - self._fills))
        points = np.where(np.isnan(points), self._fills, points)
        batch_size = max(1, _MAX_CELLS_PER_BATCH // (len(self._fills) * self._leaves))
        for start in range(0, len(points), batch_size):
            shap_values[start : start + batch_size] += sum(
                tree.attributions(points[start : start + batch_size])
                for tree in self._trees
            )
        return shap_values


class _TabulatedTree:
    """Precomputed Shapley values for one tree, excluding leaves that no training row reaches."""

    def __init__(
        self,
        inputs: np.ndarray,
        thresholds: np.ndarray,
        leaves: np.ndarray,
        covers: np.ndarray,
        width: int,
    ):
        depth = len(leaves).bit_length() - 1
        covered_leaves = np.flatnonzero(covers)
        paths = (covered_leaves[:, None] + len(leaves)) >> np.arange(depth, -1, -1)
        self._inputs = inputs.astype(int)
        self._thresholds = thresholds
        self._tests = paths[:, :-1]
        self._turns = paths[:, 1:] % 2 == 1
        node_covers = np.concatenate(
            [
                [0],
                *(
                    covers.reshape(2**level, -1).sum(axis=1)
                    for level in range(depth + 1)
                ),
            ]
        )
        is_split_feature = self._inputs[self._tests][..., None] == np.arange(width)
        cover_ratios = node_covers[paths[:, 1:]] / node_covers[self._tests]
        absent_factors = np.where(is_split_feature, cover_ratios[..., None], 1).prod(
            axis=1, keepdims=True
        )
        failed_splits = (np.arange(len(leaves))[:, None] >> np.arange(depth)) % 2 == 0
        present_factors = ~(failed_splits @ is_split_feature)
        integrals = np.zeros(present_factors.shape)
        for node, weight in zip(*np.polynomial.legendre.leggauss(depth // 2 + 1)):
            factors = absent_factors + (node + 1) / 2 * (
                present_factors - absent_factors
            )
            integrals += weight / 2 * factors.prod(axis=2, keepdims=True) / factors
        self._table = (
            integrals
            * (present_factors - absent_factors)
            * leaves[covered_leaves, None, None]
        )

    def attributions(self, points: np.ndarray) -> np.ndarray:
        goes_right = points.T[self._inputs] > self._thresholds[:, None]
        patterns = np.zeros((len(self._table), len(points)), np.int32)
        for level, (split_nodes, directions) in enumerate(
            zip(self._tests.T, self._turns.T)
        ):
            patterns += (goes_right[split_nodes] == directions[:, None]) * np.int32(
                2**level
            )
        return self._table[np.arange(len(self._table))[:, None], patterns].sum(axis=0)
