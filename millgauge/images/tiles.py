"""Registered image models: a single layer of filters over square tiles, followed by global average pooling."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from millgauge.images.pixels import IMAGE_SIZE

TILE_SIZE = 10
GRID_SIZE = IMAGE_SIZE // TILE_SIZE


def split_into_tiles(images: np.ndarray) -> np.ndarray:
    """Split each preprocessed image into flattened tiles of pixel values, in row-major order."""
    return (
        images.reshape(-1, GRID_SIZE, TILE_SIZE, GRID_SIZE, TILE_SIZE * 3)
        .swapaxes(2, 3)
        .reshape(-1, GRID_SIZE**2, TILE_SIZE**2 * 3)
        .astype(float)
    )


class TileModel(NamedTuple):
    """Model parameters from one row of the model registry."""

    model_id: int
    intercept: float
    kernels: np.ndarray
    biases: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_row(cls, row: Mapping) -> "TileModel":
        """Build a model from a registry row."""
        filters = row["filters"]
        kernels, biases, weights = (
            np.array([f[name] for f in filters])
            for name in ("kernel", "bias", "weight")
        )
        return cls(
            row["model_id"],
            row["intercept"],
            kernels.reshape(-1, TILE_SIZE * TILE_SIZE * 3).T,
            biases,
            weights,
        )

    def tile_values(self, tiles: np.ndarray) -> np.ndarray:
        """Score each tile; higher values indicate a good part."""
        return np.maximum(tiles @ self.kernels / 255 + self.biases, 0) @ self.weights

    def margins(self, tile_scores: np.ndarray) -> np.ndarray:
        """Return the log-odds that each image shows a good part."""
        return self.intercept + tile_scores.mean(axis=-1)


def compute_grad_cam(tile_scores: np.ndarray) -> np.ndarray:
    """Compute each image's Grad-CAM heatmap (Selvaraju et al., 2017), normalized to a maximum of 1.

    With average pooling, a filter's gradient is its weight, so the heatmap is the ReLU of the tile scores.
    """
    heatmaps = np.maximum(tile_scores, 0)
    max_values = heatmaps.max(axis=1, keepdims=True)
    return (heatmaps / np.where(max_values > 0, max_values, 1)).reshape(
        -1, GRID_SIZE, GRID_SIZE
    )
