"""Train an image model in the model registry's format, using full-batch gradients aggregated by Spark.

Filters are trained on tile summaries: the brightness of each 2x2 pixel cell, plus the tile's red and blue totals. The
summary is linear in the pixels, so each filter can be exported as an ordinary kernel. Photos are decoded once, and each
training pass reads only their summaries.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millgauge.images.tiles import GRID_SIZE, TILE_SIZE, TileModel, split_into_tiles
from millgauge.models.descent import minimize
from millgauge.operators.dense_sums import tree_sum
from millgauge.operators.photos import read_photos
from millgauge.vocabulary import SEED

NUM_FILTERS = 16
MAX_PASSES = 30
L2_PENALTY = 0.002

_CELL_SIZE = 2
_IMAGE_BATCH_SIZE = 16

# Whitening regularizer, as a fraction of the largest variance. Avoids amplifying noise in low-variance components.
_NOISE_FLOOR = 0.01


def _build_summary_basis() -> np.ndarray:
    row, column, channel = np.unravel_index(
        np.arange(TILE_SIZE * TILE_SIZE * 3), (TILE_SIZE, TILE_SIZE, 3)
    )
    cells = np.eye((TILE_SIZE // _CELL_SIZE) ** 2)[
        row // _CELL_SIZE * (TILE_SIZE // _CELL_SIZE) + column // _CELL_SIZE
    ]
    return np.column_stack([cells, channel == 0, channel == 2])


_SUMMARY_BASIS = _build_summary_basis()
_SUMMARY_DIM = _SUMMARY_BASIS.shape[1]


def with_tile_summaries(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Decode photos with ``read_photos`` and add the tile ``summary`` column that ``fit_tile_model`` expects."""
    return read_photos(
        files,
        keep,
        lambda images: [(split_into_tiles(images) @ _SUMMARY_BASIS).astype("<u2")],
        "summary binary",
    )


def fit_tile_model(
    photos: DataFrame,
    num_filters: int = NUM_FILTERS,
    max_passes: int = MAX_PASSES,
    l2_penalty: float = L2_PENALTY,
) -> TileModel:
    """Fit a tile model from seeded random filters in at most ``max_passes`` passes. The result has no id yet.

    ``photos`` must be a non-empty, materialized DataFrame with ``summary`` and ``is_ok`` columns. The objective is the
    mean log loss plus ``l2_penalty / 2`` times the squared L2 norm of the parameters.
    """
    photos = photos.select("summary", "is_ok")
    num_photos, whitening = _fit_whitening(photos)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        accumulate = partial(
            _accumulate_loss_and_gradient, parameters=parameters, whitening=whitening
        )
        means = (
            tree_sum(photos, accumulate, 1 + len(parameters), np.float64) / num_photos
        )
        return (
            means[0] + l2_penalty / 2 * parameters @ parameters,
            means[1:] + l2_penalty * parameters,
        )

    kernels = np.random.default_rng(SEED).normal(
        size=(_SUMMARY_DIM + 1, num_filters)
    ) / np.sqrt(_SUMMARY_DIM)
    # The last two rows are the top principal component and the bias: start with alternating signs and varied thresholds.
    kernels[-2], kernels[-1] = np.resize([1, -1], num_filters), np.linspace(
        -2, 0, num_filters
    )
    best_parameters = minimize(
        objective, np.r_[np.zeros(1 + num_filters), kernels.ravel()], max_passes
    )
    intercept, weights, kernels = _unpack_parameters(best_parameters, whitening)
    return TileModel(
        None,
        float(intercept),
        255 * _SUMMARY_BASIS @ kernels[:-1],
        kernels[-1],
        weights,
    )


def _iter_tile_batches(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(tiles, labels)`` in small chunks: a row per tile (summary plus a bias term), and a label per photo."""
    for start in range(0, len(batch), _IMAGE_BATCH_SIZE):
        chunk = batch.slice(start, _IMAGE_BATCH_SIZE)
        tiles = np.ones((len(chunk) * GRID_SIZE**2, _SUMMARY_DIM + 1))
        tiles[:, :-1] = np.frombuffer(
            b"".join(chunk["summary"].to_pylist()), "<u2"
        ).reshape(-1, _SUMMARY_DIM)
        yield tiles, chunk["is_ok"].to_numpy(zero_copy_only=False)


def _fit_whitening(photos: DataFrame) -> tuple[float, np.ndarray]:
    """Return the photo count and a PCA whitening matrix for tile rows (components by ascending variance, bias last)."""

    def accumulate_gram(gram: np.ndarray, batch: pa.RecordBatch) -> None:
        for tiles, _ in _iter_tile_batches(batch):
            gram += (tiles.T @ tiles).ravel()

    sums = tree_sum(
        photos, accumulate_gram, (_SUMMARY_DIM + 1) ** 2, np.float64
    ).reshape(_SUMMARY_DIM + 1, -1)
    means = sums[-1, :-1] / sums[-1, -1]
    scales = _SUMMARY_BASIS.sum(axis=0)
    covariance = (sums[:-1, :-1] / sums[-1, -1] - np.outer(means, means)) / np.outer(
        scales, scales
    )
    variances, components = np.linalg.eigh(covariance)
    projection = (
        components
        / scales[:, None]
        / np.sqrt(variances + max(_NOISE_FLOOR * variances[-1], 1))
    )
    return sums[-1, -1] / GRID_SIZE**2, np.block(
        [[projection, np.zeros((_SUMMARY_DIM, 1))], [-means @ projection, 1]]
    )


def _unpack_parameters(
    parameters: np.ndarray, whitening: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the intercept, weights and kernels for raw tile rows. Defects cover few tiles, so weights are scaled up."""
    num_filters = (len(parameters) - 1) // (_SUMMARY_DIM + 2)
    kernels = whitening @ parameters[1 + num_filters :].reshape(-1, num_filters)
    return parameters[0], GRID_SIZE * parameters[1 : 1 + num_filters], kernels


def _accumulate_loss_and_gradient(
    sums: np.ndarray,
    batch: pa.RecordBatch,
    parameters: np.ndarray,
    whitening: np.ndarray,
) -> None:
    intercept, weights, kernels = _unpack_parameters(parameters, whitening)
    for tiles, labels in _iter_tile_batches(batch):
        activations = np.maximum(tiles @ kernels, 0).reshape(
            len(labels), GRID_SIZE**2, -1
        )
        pooled = activations.mean(axis=1)
        margins = intercept + pooled @ weights
        softplus = np.logaddexp(0, margins)
        errors = np.exp(margins - softplus) - labels
        tile_errors = ((activations > 0) * errors[:, None, None]).reshape(
            len(tiles), -1
        )
        kernel_grad = whitening.T @ (tiles.T @ tile_errors) * weights / GRID_SIZE**2
        sums += np.r_[
            (softplus - labels * margins).sum(),
            errors.sum(),
            GRID_SIZE * errors @ pooled,
            kernel_grad.ravel(),
        ]
