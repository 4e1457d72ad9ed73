"""Tests that compare whitening with LAPACK eigenvectors of a covariance matrix computed in integer arithmetic."""

import math

import numpy as np
import pytest

from farelane.llm import vectors as matrices
from farelane.llm.queries import whitened_components
from farelane.llm.whitening.embeddings import fit_whitening, identity_error, whiten
from farelane.llm.whitening.spectrum import compute_eigenpairs, polar_factor
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    INVALID_VECTORS,
    query_corpus,
    make_vectors_df,
    with_passthrough_columns,
    write_corpus,
)


def matrix_with_eigenvalues(eigenvalues):
    rotation = np.linalg.qr(
        np.random.default_rng(len(eigenvalues)).normal(
            size=(len(eigenvalues), len(eigenvalues))
        )
    )[0]
    matrix = (rotation * eigenvalues) @ rotation.T
    return (matrix + matrix.T) / 2


def reference_rows(embeddings):
    """Return the expected query rows without ``identity_error``. Each eigenvector's largest-magnitude entry is positive."""
    quantized = np.array(
        [
            [math.floor(64 * value) + 1_000_000 for value in vector]
            for _, vector in embeddings
        ],
        object,
    )
    n = len(quantized)
    scaled_deviations = n * quantized - quantized.sum(axis=0)
    covariance = (scaled_deviations.T @ scaled_deviations / n**3).astype(float)
    eigenvalues, eigenvectors = (
        array[..., ::-1][..., :32] for array in np.linalg.eigh(covariance)
    )
    eigenvectors = eigenvectors * np.sign(
        [max(eigenvector, key=abs) for eigenvector in eigenvectors.T]
    )
    whitened = (
        (scaled_deviations / n).astype(float) @ eigenvectors / np.sqrt(eigenvalues)
    )
    return [
        (
            vec_id,
            component + 1,
            n,
            sum(deviation * deviation),
            float(value),
            float(eigenvalues[component] / np.trace(covariance)),
        )
        for (vec_id, _), deviation, row in zip(embeddings, scaled_deviations, whitened)
        for component, value in enumerate(row)
    ]


MATRICES = {
    "even": matrix_with_eigenvalues(np.linspace(-1, 2, 64)),
    "graded": matrix_with_eigenvalues(np.logspace(-17, 0, 40)),
    "repeated": matrix_with_eigenvalues(np.repeat([0.0, 1.0, 2.0], 5)),
    "nearly repeated": matrix_with_eigenvalues(1 + np.logspace(-16, -9, 12)),
    "an eigenvalue at the first shift": np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]]),
    "huge": matrix_with_eigenvalues([1e200, 2e200, 3e200]),
    "zero": np.zeros((3, 3)),
    "one number": np.array([[5.0]]),
}


@pytest.mark.parametrize("matrix", MATRICES.values(), ids=MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(matrix):
    eigenvalues, eigenvectors = compute_eigenpairs(matrix)
    tolerance = 1e-13 * np.abs(matrix).max()
    assert np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1]).max() <= tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() <= 1e-14


def test_polar_factor_of_ill_conditioned_matrix_equals_matrix_sign():
    eigenvalues = np.logspace(-8, 0, 10) * np.resize([1, -1], 10)
    assert (
        np.abs(
            polar_factor(matrix_with_eigenvalues(eigenvalues))
            - matrix_with_eigenvalues(np.sign(eigenvalues))
        ).max()
        < 1e-8
    )


def test_whitening_with_large_mean_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(matrices, "MATRIX_CELLS", 100)
    rng = np.random.default_rng(1)
    vectors_df = make_vectors_df(
        spark,
        enumerate((1e9 + rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).tolist()),
    )
    models = [
        fit_whitening(vectors_df.repartition(num_partitions), components=4)
        for num_partitions in (1, 7)
    ]
    first_df, second_df = (whiten(vectors_df, model) for model in models)
    assert_same_rows(
        first_df.select("vec_id", "whitened"), second_df.select("vec_id", "whitened")
    )
    whitened = np.array([row.whitened for row in first_df.collect()])
    assert np.abs(whitened.mean(axis=0)).max() < 1e-13
    assert np.abs(whitened.T @ whitened / 400 - np.eye(4)).max() < 1e-13
    assert identity_error(first_df, models[0]) < 1e-13


def test_identity_error_measures_drift_in_new_data(spark):
    model = fit_whitening(make_vectors_df(spark, enumerate([[-1.0], [1.0]])))
    assert (
        identity_error(
            whiten(make_vectors_df(spark, enumerate([[5.0], [9.0]])), model), model
        )
        == 3
    )


def test_invalid_rows_are_preserved_but_excluded_from_fit(spark):
    # The third dimension is constant, and the other two have equal variance.
    valid_rows = [(None, [x, y, 7.0]) for x in (-2.0, 2.0) for y in (-2.0, 2.0)] * 2
    invalid_rows = list(enumerate([*INVALID_VECTORS, [], [1.0], [1.0] * 100_000]))
    vectors_df = with_passthrough_columns(
        make_vectors_df(spark, valid_rows + invalid_rows), "whitened", "width", "count"
    )
    model = fit_whitening(vectors_df)
    result_df = whiten(vectors_df, model)
    assert result_df.columns == vectors_df.columns
    assert (model.moments.count, model.explained.tolist()) == (8, [0.5, 0.5])
    expected = [(None, [x / 2, y / 2]) for _, (x, y, _) in valid_rows] + [
        (vec_id, None) for vec_id, _ in invalid_rows
    ]
    assert_same_rows(result_df.select("vec_id", "whitened"), expected)


def test_handles_empty_input_identical_rows_and_too_many_dimensions(spark):
    duplicates_df = make_vectors_df(spark, [(1, [0.1, 0.7])] * 3)
    assert [
        row.whitened
        for row in whiten(duplicates_df, fit_whitening(duplicates_df)).collect()
    ] == [[]] * 3
    assert [
        row.whitened
        for row in whiten(
            duplicates_df, fit_whitening(duplicates_df.limit(0))
        ).collect()
    ] == [None] * 3
    assert whiten(duplicates_df.limit(0), fit_whitening(duplicates_df)).collect() == []
    with pytest.raises(ValueError, match="more than 1"):
        fit_whitening(duplicates_df, max_width=1)


def test_query_drops_invalid_vectors_and_keeps_unfitted_vectors(spark, tmp_path):
    fitted = list(enumerate(np.random.default_rng(2).normal(size=(9, 2)).tolist()))
    fitted += [fitted[0], (None, [-0.0, -1e-9])]
    unfitted = [(20, [1e30, 0.0]), (21, [1.0])]
    rows = [
        (*row, None) for row in [*fitted, *unfitted, *enumerate(INVALID_VECTORS, 30)]
    ]
    result_df = whitened_components(
        spark, write_corpus(spark, tmp_path, embeddings=rows)
    )
    expected = reference_rows(fitted)
    expected += [
        (vec_id, row[1], 11, None, None, row[5])
        for vec_id, _ in unfitted
        for row in expected[:2]
    ]
    assert_same_rows(result_df.drop("identity_error"), expected)


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, embeddings=[(1, [-1e9], 0), (2, [0.0], 0), (3, [1e9], 0)]
    )
    assert_same_rows(
        whitened_components(spark, corpus_dir).select("vec_id", "deviation"),
        [(1, None), (2, 0), (3, None)],
    )


def test_sample_data_matches_reference(spark, sample_dir):
    result_df = whitened_components(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    rows = collect_rows(result_df)
    embeddings = query_corpus(sample_dir, "SELECT vec_id, embedding FROM embeddings")
    assert_same_rows([row[:-1] for row in rows], reference_rows(embeddings))
    (error,) = {row[-1] for row in rows}
    assert error < 1e-13
