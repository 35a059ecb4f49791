"""Channel statistics and heatmap overlays for batches of preprocessed ``IMAGE_SIZE`` x ``IMAGE_SIZE`` RGB images."""

import numpy as np

IMAGE_SIZE = 300

# Jet colormap: red, green and blue are clipped triangular functions centred at 3/4, 1/2 and 1/4 of the range.
_JET_COLORMAP = 255 * (
    1.5 - np.abs(4 * np.arange(256)[:, None] / 255 - np.array([3, 2, 1]))
).clip(0, 1)
_IMAGE_ALPHA = 0.6


def channel_means(images: np.ndarray) -> np.ndarray:
    """Return the mean red, green and blue values of each image, from 0 to 255."""
    return images.sum(axis=1, dtype=np.uint32).sum(axis=1) / (
        images.shape[1] * images.shape[2]
    )


def upsample_bilinear(planes: np.ndarray, height: int, width: int) -> np.ndarray:
    """Upsample each plane by bilinear interpolation, with pixel centres aligned and edges replicated."""
    for size in (width, height):
        transposed = np.ascontiguousarray(planes.swapaxes(1, 2), float)
        source_coords = (
            (np.arange(size) + 0.5) * transposed.shape[1] / size - 0.5
        ).clip(0, transposed.shape[1] - 1)
        lower_indices = source_coords.astype(int)
        planes = np.diff(transposed, axis=1, append=transposed[:, -1:]).take(
            lower_indices, axis=1
        )
        planes *= (source_coords - lower_indices)[:, None]
        planes += transposed.take(lower_indices, axis=1)
    return planes


def overlays(images: np.ndarray, heatmaps: np.ndarray) -> np.ndarray:
    """Alpha-blend each image with its colour-mapped heatmap. Heatmap values must be in ``[0, 1]``."""
    colormap_indices = (255 * upsample_bilinear(heatmaps, *images.shape[1:3])).astype(
        np.uint8
    )
    blended = (
        ((1 - _IMAGE_ALPHA) * _JET_COLORMAP + 0.5)
        .astype(np.float32)
        .take(colormap_indices, axis=0)
    )
    blended += np.float32(_IMAGE_ALPHA) * images
    return blended.astype(np.uint8)
