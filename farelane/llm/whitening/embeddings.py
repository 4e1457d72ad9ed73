"""PCA whitening for a table of embeddings.

Spark aggregates the covariance matrix over all rows. The driver eigendecomposes it and broadcasts the principal
components. The vectors themselves are never shuffled or collected.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import share
from farelane.llm.vectors import (
    to_list_array,
    valid_vector_or_null,
    matrix_udf,
    aggregate_vectors,
    infer_vector_width,
)
from farelane.llm.whitening.spectrum import compute_eigenpairs

# A variance below this fraction of the largest is too close to rounding error to be scaled to 1 reliably.
_MIN_VARIANCE_RATIO = 1e-11


class Moments(NamedTuple):
    """The count, mean and population covariance of a set of vectors.

    The mean is ``origin`` plus a small ``offset``. Storing them separately avoids losing precision when centring
    vectors far from zero.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    covariance: np.ndarray


class WhiteningModel(NamedTuple):
    """The moments of the fitted vectors, their principal components as columns, and the variances, largest first."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def width(self) -> int:
        """The expected length of the input vectors."""
        return len(self.components)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def fit_whitening(
    df: DataFrame, components: int | None = None, max_width: int = 4096
) -> WhiteningModel:
    """Fit the top ``components`` principal components (all by default) of the ``embedding`` column.

    Vectors are excluded if they are null, contain a null or non-finite value, or differ from the most common length,
    however long they are. Duplicate rows each count, and other columns are ignored. Components with equal variance get
    an arbitrary orthogonal basis. Zero-variance directions are dropped, so constant or empty input gives no components.

    Raises:
        ValueError: if the most common length exceeds ``max_width``, which bounds the size of the covariance matrix.
    """
    width = infer_vector_width(df, "embedding")
    if width > max_width:
        raise ValueError(
            f"most vectors have {width} dimensions, which is more than {max_width}"
        )
    stats = moments(df, "embedding", width)
    if not stats.count:
        return WhiteningModel(stats, np.empty((0, 0)), np.empty(0))
    variances, eigenvectors = compute_eigenpairs(stats.covariance)
    top_indices = np.flatnonzero(variances > _MIN_VARIANCE_RATIO * abs(variances[0]))[
        :components
    ]
    return WhiteningModel(stats, eigenvectors[:, top_indices], variances[top_indices])


def whiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add or replace a ``whitened`` column: ``embedding`` centred, projected and scaled to unit variance.

    The result is null for vectors that would be excluded from the fit. Rows are transformed independently,
    so duplicates are preserved and empty input gives empty output.
    """
    transform = (
        model.moments.origin,
        model.moments.offset,
        model.components / np.sqrt(model.variances),
    )
    transform_bc = share(df.sparkSession, transform)

    def whiten_batch(matrix: np.ndarray) -> pa.Array:
        origin, offset, projection = transform_bc.value
        return to_list_array((matrix - origin - offset) @ projection)

    whiten_udf = matrix_udf(whiten_batch, model.width, "array<double>")
    return df.withColumn(
        "whitened", whiten_udf(valid_vector_or_null("embedding", model.width))
    )


def identity_error(df: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the covariance of the ``whitened`` column and the identity.

    On the training data this is rounding error. On new data it measures drift from the model.
    """
    n_components = len(model.variances)
    return float(
        np.abs(
            moments(df, "whitened", n_components).covariance - np.eye(n_components)
        ).max(initial=0)
    )


def moments(df: DataFrame, column: str, width: int) -> Moments:
    """Compute the moments of a column's finite vectors of length ``width``, in two passes to centre them first."""
    valid_df = df.select(
        valid_vector_or_null(F.col(column).cast("array<double>"), width)
    )
    totals = aggregate_vectors(
        valid_df, width, lambda matrix: np.append(matrix.sum(axis=0), len(matrix))
    )
    if not len(totals):
        return Moments(0, np.zeros(width), np.zeros(width), np.zeros((width, width)))
    count = int(totals[-1])
    origin = totals[:-1] / totals[-1]

    def compute_centred_sums(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - origin
        return np.vstack([centred.sum(axis=0), centred.T @ centred])

    means = (
        aggregate_vectors(valid_df, width, compute_centred_sums).reshape(
            width + 1, width
        )
        / count
    )
    return Moments(count, origin, means[0], means[1:] - np.outer(means[0], means[0]))
