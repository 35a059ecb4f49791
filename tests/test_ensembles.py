"""Reference implementation and fixtures for per-group tree ensembles, plus an optimizer test."""

import math

import numpy as np
import pytest

from millgauge.functions.numeric import finite_array
from millgauge.models.descent import minimize
from millgauge.operators.groups import join_lookup
from millgauge.session import stored
from millgauge.sources.tables import create_small_table
from tests.helpers import INF, NAN, to_matrix

COLUMNS = ["a", "b", "c", "never"]


@pytest.fixture(scope="module")
def examples(spark):
    """Return a large null-key group and a small keyed group, with labels that are not linearly separable."""
    rng = np.random.default_rng(21)
    points = rng.normal(size=(900, 3)) * [1, 2, 1]
    points[:, 1] = points[:, 1].round()
    labels = (
        np.abs(points[:, 0]) + 0.5 * (points[:, 1] > 0) + 0.2 * rng.normal(size=900)
        > 1.2
    ).astype(int)
    points[::11, 0], points[::13, 2] = NAN, INF
    records = zip(
        range(900), [None] * 750 + [1] * 150, np.arange(900) % 5, labels, *points.T
    )
    schema = "id long, key int, fold int, label int, a double, b double, c double, never double"
    return stored(
        create_small_table(spark, records, schema).withColumn(
            "point", finite_array(COLUMNS)
        )
    )


def filled(records, model):
    points = to_matrix(records, COLUMNS)
    return np.where(np.isnan(points), np.array(model["fills"], float), points)


def reference_tree_predictions(points, bin_edges, gradients, weights, depth, ensemble):
    """Return one greedy tree's contribution to each point's prediction, using an exhaustive split search."""

    def node_score(mask):
        return gradients[mask].sum() ** 2 / (weights[mask].sum() + ensemble.smoothing)

    left_masks = (
        [
            points[:, feature] <= edge
            for feature in range(3)
            for edge in bin_edges[feature]
        ]
        if depth
        else []
    )
    left_masks = [
        left
        for left in left_masks
        if min(weights[left].sum(), weights[~left].sum()) >= ensemble.min_weight
    ]
    predictions = np.full(
        len(points),
        ensemble.learning_rate * gradients.sum() / (weights.sum() + ensemble.smoothing),
    )
    best_split = max(
        left_masks,
        key=lambda left: round(node_score(left) + node_score(~left), 9),
        default=None,
    )
    if best_split is not None and node_score(best_split) + node_score(
        ~best_split
    ) > node_score(best_split | ~best_split):
        for mask in (best_split, ~best_split):
            predictions[mask] = reference_tree_predictions(
                points[mask],
                bin_edges,
                gradients[mask],
                weights[mask],
                depth - 1,
                ensemble,
            )
    return predictions


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = np.array([-2 * (1 - x) - 400 * x * (y - x**2), 200 * (y - x**2)])
        return (1 - x) ** 2 + 100 * (y - x**2) ** 2, gradient

    assert minimize(
        rosenbrock, np.array([-1.2, 1.0]), passes=200, tolerance=0
    ) == pytest.approx([1, 1])
