"""Exact integer matrix multiplication using fast floating-point BLAS.

A float64 represents every integer up to 2^53 exactly. Integers are split into limbs small enough that every sum of
limb products stays below that limit, regardless of summation order. The partial products are recombined as integers.
"""

import numpy as np

_FLOAT64_PRECISION_BITS = 53


def exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` for (batched) int64 matrices, as int64 if it cannot overflow, else as Python integers."""
    inner_dim = left.shape[-1]
    limb_bits = (_FLOAT64_PRECISION_BITS - inner_dim.bit_length()) // 2
    dtype = _select_integer_dtype(inner_dim * _max_abs(left) * _max_abs(right))
    right_limbs = _split_into_limbs(right, limb_bits)
    products = (
        (a @ b).astype(np.int64).astype(dtype, copy=False) << limb_bits * (i + j)
        for i, a in enumerate(_split_into_limbs(left, limb_bits))
        for j, b in enumerate(right_limbs)
    )
    return sum(products, next(products))


def find_nearest_rows(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared distance to it.

    Both inputs are batched int64 matrices. Ties go to the lowest index.
    """
    dtype = _select_integer_dtype(
        points.shape[-1] * (_max_abs(points) + _max_abs(centroids)) ** 2
    )
    point_sq_norms, centroid_sq_norms = (
        (rows.astype(dtype) ** 2).sum(axis=-1) for rows in (points, centroids)
    )
    dot_products = exact_matmul(points, centroids.swapaxes(-1, -2)).astype(
        dtype, copy=False
    )
    partial_distances = centroid_sq_norms[..., None, :] - 2 * dot_products
    nearest = partial_distances.argmin(axis=-1)
    return (
        nearest,
        point_sq_norms
        + np.take_along_axis(partial_distances, nearest[..., None], axis=-1)[..., 0],
    )


def _split_into_limbs(values: np.ndarray, limb_bits: int) -> list[np.ndarray]:
    """Split values into base-2^limb_bits digits as float64, least significant first, each with the sign of its value."""
    magnitudes = np.abs(values)
    signs = np.sign(values).astype(float)
    shifts = range(0, max(_max_abs(values).bit_length(), 1), limb_bits)
    return [
        signs * ((magnitudes >> shift) & ((1 << limb_bits) - 1)) for shift in shifts
    ]


def _max_abs(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))


def _select_integer_dtype(bound: int) -> type:
    return np.int64 if bound < 1 << 63 else object
