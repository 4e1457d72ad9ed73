"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of the shifted matrix has the same eigenvectors, with eigenvalue 1 above the shift and -1
below. Averaging it with the identity therefore gives a projector onto the upper part of the spectrum. This
splits the space into two invariant subspaces, each of which is split recursively.
"""

from collections.abc import Iterator

import numpy as np

_MACHINE_EPSILON = np.finfo(float).eps
_MAX_SHIFT_ATTEMPTS = 50


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max() or 1.0
    tolerance = (
        4 * _MACHINE_EPSILON * np.sqrt(len(matrix)) * np.linalg.norm(matrix / scale)
    )
    values, vectors = _divide_and_conquer(
        matrix / scale, tolerance, np.random.default_rng(0)
    )
    vectors = vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    )
    order = np.argsort(-values, kind="stable")
    return scale * values[order], vectors[:, order]


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the polar factor of a nonsingular matrix by the QR-based dynamically weighted Halley iteration (QDWH).

    Each iteration maps the singular values in ``[lower_bound, 1]`` as close to 1 as a rational function of type (3, 2)
    can. Starting from machine epsilon, this converges in six iterations and needs no matrix inversion.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = _MACHINE_EPSILON
    while lower_bound < 1 - 4 * _MACHINE_EPSILON:
        a, b, c = _halley_weights(lower_bound)
        basis = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))[0]
        factor = (
            b / c * factor + (a - b / c) / np.sqrt(c) * basis[:size] @ basis[size:].T
        )
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    """Return the optimal ``a``, ``b`` and ``c`` for the map x(a + bx^2) / (1 + cx^2)."""
    d = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
    a = (
        np.sqrt(1 + d)
        + np.sqrt(
            8 - 4 * d + 8 * (2 - lower_bound**2) / (lower_bound**2 * np.sqrt(1 + d))
        )
        / 2
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _divide_and_conquer(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    block = (block + block.T) / 2
    if np.linalg.norm(block - np.diag(block.diagonal())) <= tolerance:
        return block.diagonal(), np.eye(len(block))
    bases = _invariant_subspaces(block, tolerance, rng)
    values, vectors = zip(
        *(
            _divide_and_conquer(basis.T @ block @ basis, tolerance, rng)
            for basis in bases
        )
    )
    return np.concatenate(values), np.hstack(
        [basis @ sub_vectors for basis, sub_vectors in zip(bases, vectors)]
    )


def _invariant_subspaces(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return orthonormal bases of the invariant subspaces for the upper and lower parts of the spectrum.

    A shift equal to an eigenvalue gives no valid projector. The off-diagonal block then exceeds ``tolerance``,
    and the next shift is tried.
    """
    identity = np.eye(len(block))
    centred = block - block.diagonal().mean() * identity
    for shift in _candidate_shifts(centred, rng):
        projector = (polar_factor(centred - shift * identity) + identity) / 2
        rank = round(np.trace(projector))
        if 0 < rank < len(block):
            initial_basis = np.linalg.qr(
                projector @ rng.normal(size=(len(block), rank))
            )[0]
            upper, lower = np.hsplit(
                np.linalg.qr(projector @ initial_basis, "complete")[0], [rank]
            )
            if np.linalg.norm(lower.T @ centred @ upper) <= tolerance:
                return [upper, lower]
    raise np.linalg.LinAlgError("no shift divides the spectrum")


def _candidate_shifts(centred: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield a median eigenvalue estimate, then random shifts near the mean, which has eigenvalues on both sides."""
    yield np.median(centred.diagonal())
    yield from rng.uniform(-1, 1, _MAX_SHIFT_ATTEMPTS) * np.linalg.norm(centred) / len(
        centred
    )
