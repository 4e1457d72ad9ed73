"""Product quantization (Jégou, Douze and Schmid, 2011) for a DataFrame of embeddings.

Vectors are quantized to integers and split into equal-length subvectors. Each subvector is replaced by the index of the
nearest centroid in its own codebook, trained with k-means over all rows. The only rounding is the documented flooring,
so codes do not depend on the partitioning or the machine. Only per-centroid sums are shuffled.
"""

import hashlib
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import Ragged, share
from farelane.llm.codes.limbs import find_nearest_rows
from farelane.llm.columns import with_struct_fields
from farelane.llm.vectors import (
    to_list_array,
    to_matrix,
    valid_vector_or_null,
    quantize_vector,
    matrix_udf,
    iter_batch_slices,
    aggregate_vectors,
    infer_vector_width,
)

MAX_CODEBOOK_ENTRIES = 256


class Codebooks(NamedTuple):
    """Integer centroids for vectors of ``width`` dimensions, quantized with ``scale`` steps per unit.

    ``entries`` has shape (parts, centroids, subvector dimensions).
    """

    entries: np.ndarray
    width: int
    scale: int

    def sha256(self) -> str:
        """Return a fingerprint of the codebooks: the SHA-256 of all centroid values as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def assign(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid indices (lowest on ties) and squared distances, each of shape (parts, vectors)."""
        parts, entries, _ = self.entries.shape
        results = [
            find_nearest_rows(subvectors[:, rows], self.entries)
            for rows in iter_batch_slices(subvectors.shape[1], parts * entries)
        ]
        empty = np.empty((parts, 0), np.int64)
        return tuple(np.hstack(arrays) for arrays in zip((empty, empty), *results))


def train_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 256,
    rounds: int = 10,
    scale: int = 256,
    max_width: int = 16384,
) -> Codebooks:
    """Train codebooks with k-means on every ``embedding``, quantizing each component as ``floor(value * scale)``.

    Centroids are initialized from the subvectors of the rows with the lowest ``vec_id`` (nulls last, ties broken by
    vector). With fewer rows than ``entries`` there is one centroid per row, and none for empty input. Each round moves
    every centroid to the floored mean of its assigned subvectors. Centroids of empty clusters are left unchanged.

    Vectors are skipped, whatever their length, if they are null, contain a null, non-finite or 64-bit-overflowing value,
    or differ from the most common length. Vectors are zero-padded if ``parts`` does not divide their length. Duplicate
    rows count each time, and other columns are ignored.

    Raises:
        ValueError: if a centroid index would not fit in a byte, or the most common length exceeds ``max_width``.
            These two limits bound the size of the codebooks.
    """
    if parts < 1 or not 1 <= entries <= MAX_CODEBOOK_ENTRIES:
        raise ValueError(
            f"a code needs a part, and a codebook 1 to {MAX_CODEBOOK_ENTRIES} entries"
        )
    quantized = vectors.select(
        "vec_id", quantize_vector("embedding", scale).alias("vector")
    )
    width = infer_vector_width(quantized, "vector")
    if width > max_width:
        raise ValueError(
            f"most vectors have {width} dimensions, which is more than {max_width}"
        )

    validated = quantized.withColumn("vector", valid_vector_or_null("vector", width))
    seed_rows = (
        validated.dropna(subset="vector")
        .orderBy(F.asc_nulls_last("vec_id"), "vector")
        .limit(entries)
        .toArrow()
    )
    codebooks = Codebooks(
        _split_subvectors(to_matrix(seed_rows["vector"], width), parts), width, scale
    )
    for _ in range(rounds if width else 0):
        codebooks = _update_centroids(validated.select("vector"), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Encode each row's ``embedding``, adding its ``code`` (one byte per subvector) and reconstruction ``error``.

    The error is the squared distance in quantized units, or null if it overflows 64 bits. Both columns are null for
    vectors that training would skip. Rows are processed independently, so duplicates are kept and empty input gives
    empty output. Existing columns with these names are replaced.
    """
    broadcast = share(vectors.sparkSession, codebooks)
    parts = len(codebooks.entries)

    def compute_vector_codes(matrix: np.ndarray) -> pa.Array:
        indices, distances = broadcast.value.assign(_split_subvectors(matrix, parts))
        codes = Ragged(
            indices.T.astype(np.uint8).ravel(), np.arange(len(matrix) + 1) * parts
        ).to_binaries()
        errors = distances.sum(axis=0, dtype=object)
        int64_errors = pa.array(np.where(errors < 1 << 63, errors, None), pa.int64())
        return pa.StructArray.from_arrays([codes, int64_errors], ["code", "error"])

    encode_udf = matrix_udf(
        compute_vector_codes, codebooks.width, "code binary, error bigint"
    )
    return with_struct_fields(
        vectors,
        encode_udf(
            valid_vector_or_null(
                quantize_vector("embedding", codebooks.scale), codebooks.width
            )
        ),
    )


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or replace ``decoded`` with the vector reconstructed from each row's ``code``.

    Each component is the midpoint of its quantization step. Codes that are null or invalid for these codebooks give null.
    """
    broadcast, (parts, entries, subvector_dim) = (
        share(codes.sparkSession, codebooks),
        codebooks.entries.shape,
    )

    def reconstruct_vectors(indices: np.ndarray) -> pa.Array:
        centroids, width, scale = broadcast.value
        quantized = centroids[np.arange(parts), indices].reshape(
            len(indices), parts * subvector_dim
        )
        return to_list_array((quantized[:, :width] + 0.5) / scale)

    indices = _unpack_centroid_indices(F.col("code"), parts)
    valid_indices = F.when(
        (F.length("code") == parts) & (F.array_max(indices) < entries), indices
    )
    return codes.withColumn(
        "decoded",
        matrix_udf(reconstruct_vectors, parts, "array<double>")(valid_indices),
    )


def _unpack_centroid_indices(code: Column, parts: int) -> Column:
    positions = F.sequence(F.lit(1), F.lit(parts))
    return F.transform(
        positions,
        lambda pos: F.conv(F.hex(F.substring(code, pos, 1)), 16, 10).cast("int"),
    )


def _split_subvectors(matrix: np.ndarray, parts: int) -> np.ndarray:
    """Zero-pad and split vectors into an array of shape (parts, vectors, subvector dimensions)."""
    subvector_dim = math.ceil(matrix.shape[1] / parts)
    padded = np.pad(matrix, ((0, 0), (0, parts * subvector_dim - matrix.shape[1])))
    return np.ascontiguousarray(
        padded.reshape(len(matrix), parts, subvector_dim).swapaxes(0, 1)
    )


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    broadcast, (parts, entries, subvector_dim) = (
        share(vectors.sparkSession, codebooks),
        codebooks.entries.shape,
    )

    def compute_sums_and_counts(matrix: np.ndarray) -> np.ndarray:
        subvectors = _split_subvectors(matrix, parts)
        cluster_ids = (
            broadcast.value.assign(subvectors)[0] + entries * np.arange(parts)[:, None]
        )
        values_with_counts = np.pad(
            subvectors, ((0, 0), (0, 0), (0, 1)), constant_values=1
        ).ravel()
        bin_indices = (
            cluster_ids[..., None] * (subvector_dim + 1) + np.arange(subvector_dim + 1)
        ).ravel()
        # Sum the high and low 32 bits separately so that the sums over one matrix stay exact in float64.
        high, low = (
            np.bincount(bin_indices, half, parts * entries * (subvector_dim + 1))
            .astype(np.int64)
            .astype(object)
            for half in (values_with_counts >> 32, values_with_counts & 0xFFFFFFFF)
        )
        return (high << 32) + low

    totals = aggregate_vectors(
        vectors, codebooks.width, compute_sums_and_counts, exact=True
    ).reshape(parts, entries, subvector_dim + 1)
    broadcast.destroy()
    sums, counts = totals[..., :-1], totals[..., -1:]
    means = (sums // np.maximum(counts, 1)).astype(np.int64)
    return codebooks._replace(entries=np.where(counts > 0, means, codebooks.entries))
