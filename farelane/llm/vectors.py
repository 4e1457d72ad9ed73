"""Helpers for processing vector columns as NumPy matrices and aggregating them over a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of elements in the matrix that a task builds from one slice of a batch.
MATRIX_CELLS = 1 << 18


def is_finite_vector(vector: Column | str) -> Column:
    """Check that the vector is not null and contains no null, NaN or infinity. The result is never null."""
    return F.forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    ).eqNullSafe(True)


def infer_vector_width(df: DataFrame, vector: Column | str) -> int:
    """Return the most common length of the finite, non-empty vectors (the shortest on ties), or 0 if there are none."""
    width_counts = (
        df.filter(is_finite_vector(vector))
        .groupBy(F.size(vector).alias("width"))
        .count()
    )
    most_common = (
        width_counts.filter(F.col("width") > 0)
        .orderBy(F.desc("count"), "width")
        .first()
    )
    return most_common["width"] if most_common else 0


def valid_vector_or_null(vector: Column | str, width: int) -> Column:
    """Return the vector if it is finite, non-empty and of length ``width``, otherwise null."""
    column = F.col(vector) if isinstance(vector, str) else vector
    return F.when(
        F.lit(width > 0) & (F.size(column) == width) & is_finite_vector(column), column
    )


def quantize_vector(vector: Column | str, scale: int, zero_point: int = 0) -> Column:
    """Quantize each element to the integer ``floor(scale * element) + zero_point``, or null on 64-bit overflow."""

    def quantize(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**63, F.try_add(F.floor(scaled), F.lit(zero_point))
        )

    return F.transform(vector, quantize)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert non-null Arrow lists to matrix rows, truncated or zero-padded to ``width``."""
    values = pc.list_flatten(vectors)
    if (pc.list_value_length(vectors).to_numpy() != width).any():
        values = pc.list_flatten(
            pc.list_slice(vectors, 0, width, return_fixed_size_list=True)
        ).fill_null(0)
    return values.to_numpy().reshape(len(vectors), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def iter_batch_slices(n_rows: int, cells_per_row: int) -> Iterator[slice]:
    """Split ``n_rows`` rows into slices of at most ``MATRIX_CELLS`` elements, but at least one row each."""
    step = max(MATRIX_CELLS // max(cells_per_row, 1), 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def matrix_udf(
    func: Callable[[np.ndarray], pa.Array], width: int, result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that passes vectors to ``func`` as bounded-size matrices. Null input gives null output."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_batch_slices(len(batch), width):
                is_null = batch[rows].is_null().to_numpy(zero_copy_only=False)
                results = func(to_matrix(batch[rows].drop_null(), width))
                yield (
                    results.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))
                    if is_null.any()
                    else results
                )

    apply.__name__ = func.__name__
    # The UDF is deterministic. Marking it otherwise only stops the optimizer from re-evaluating it for each reference.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def aggregate_vectors(
    df: DataFrame,
    width: int,
    partial_agg: Callable[[np.ndarray], np.ndarray],
    exact: bool = False,
) -> np.ndarray:
    """Apply ``partial_agg`` to matrix batches of a single-column DataFrame and return the flattened sum of the results.

    Null vectors are skipped. Each partition sums its own results and Spark adds those element-wise, so only the final
    total is collected. With ``exact``, the results hold Python integers, whose sums may have up to 38 digits.
    """
    value_type, arrow_type = (
        ("decimal(38, 0)", pa.decimal128(38, 0)) if exact else ("double", pa.float64())
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_null = (batch.column(0).drop_null() for batch in batches)
        total = sum(
            partial_agg(to_matrix(vectors[rows], width))
            for vectors in non_null
            for rows in iter_batch_slices(len(vectors), width)
        )
        if np.ndim(total):
            yield pa.record_batch(
                {
                    "cell": np.arange(total.size),
                    "value": pa.array(total.ravel(), arrow_type),
                }
            )

    partial_sums = df.mapInArrow(sum_partition, f"cell bigint, value {value_type}")
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")["value"]
    )
    return (
        np.array([int(value) for value in sums.to_pylist()], object)
        if exact
        else sums.to_numpy()
    )
