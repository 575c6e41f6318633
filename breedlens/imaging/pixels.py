"""NumPy kernels that convert a decoded image to network input inside Spark tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

IMAGE_SIZE = 224

# Allocate and free a large block so that glibc stops returning the kernels' temporary arrays to
# the OS after every use. This avoids repeated page faults.
np.empty(2**24, np.uint8)


def _nearest_indices(length: int) -> np.ndarray:
    """Return the nearest source index for each of the ``IMAGE_SIZE`` output pixels on one axis."""
    return (2 * np.arange(IMAGE_SIZE) + 1) * length // (2 * IMAGE_SIZE)


@lru_cache(maxsize=1024)
def _resize_pool_matrix(length: int, pool: int) -> np.ndarray:
    """Build a matrix that resizes one axis to ``IMAGE_SIZE`` and average-pools it by ``pool``."""
    resize_matrix = np.eye(length, dtype=np.float32)[_nearest_indices(length)]
    return (
        resize_matrix[: IMAGE_SIZE - IMAGE_SIZE % pool]
        .reshape(-1, pool, length)
        .mean(axis=1)
    )


def resize(rgb: np.ndarray) -> np.ndarray:
    """Resize a (height, width, 3) uint8 image to an ``IMAGE_SIZE`` square by nearest neighbour."""
    return rgb.take(_nearest_indices(rgb.shape[1]), axis=1).take(
        _nearest_indices(rgb.shape[0]), axis=0
    )


def preprocess(rgb: np.ndarray, pool: int = 1) -> np.ndarray:
    """Resize an image, scale it to [0, 1] and apply average pooling with window size ``pool``.

    The result has shape (3, height, width). Resizing and pooling are fused into one small matrix
    multiplication per axis, so the full-size intermediate image is never materialised.
    """
    if pool == 1:
        return resize(rgb).transpose(2, 0, 1) / np.float32(255)
    planes = np.ascontiguousarray(rgb.transpose(2, 0, 1)) / np.float32(255)
    return (
        _resize_pool_matrix(rgb.shape[0], pool)
        @ planes
        @ _resize_pool_matrix(rgb.shape[1], pool).T
    )
