"""Compact feature vectors of preprocessed images, used as classifier input.

Defects can occur anywhere on a part, so the features capture patch brightness and contrast at several scales
and discard position. Brightness is normalized by the image mean to compensate for lighting.
"""

import numpy as np

_PATCH_SIZES = (5, 10, 20, 30)
_QUANTILES = np.array([0, 0.005, 0.02, 0.1, 1])


def describe(image: np.ndarray) -> np.ndarray:
    """Compute brightness and local contrast quantiles for each patch size."""
    base_patches = _sum_patches(
        image.reshape(len(image), -1).astype(np.uint16),
        _PATCH_SIZES[0],
        3 * _PATCH_SIZES[0],
    )
    base_patches = base_patches / (base_patches.mean() + 1)
    features = []
    for patch_size in _PATCH_SIZES:
        stride = patch_size // _PATCH_SIZES[0]
        patches = _sum_patches(base_patches, stride, stride) / stride**2
        neighbour_sums = (
            patches[:-2, 1:-1]
            + patches[2:, 1:-1]
            + patches[1:-1, :-2]
            + patches[1:-1, 2:]
        )
        for values in (patches, patches[1:-1, 1:-1] - neighbour_sums / 4):
            features.append(
                np.sort(values, axis=None)[
                    np.ceil(_QUANTILES * (values.size - 1)).astype(int)
                ]
            )
    return np.concatenate(features)


def _sum_patches(plane: np.ndarray, height: int, width: int) -> np.ndarray:
    band_sums = plane.reshape(-1, height, plane.shape[1]).sum(axis=1, dtype=plane.dtype)
    return band_sums.reshape(len(band_sums), -1, width).sum(axis=2)
