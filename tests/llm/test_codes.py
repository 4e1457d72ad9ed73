"""Test product quantisation against a reference implementation that uses Python integers."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from farelane.llm import vectors as matrices
from farelane.llm.codes.limbs import exact_matmul, find_nearest_rows
from farelane.llm.codes.quantizer import decode_vectors, encode_vectors, train_codebooks
from farelane.llm.queries import EMBEDDING_CODES_SQL, embedding_codes
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    INVALID_VECTORS,
    query_corpus,
    make_vectors_df,
    with_passthrough_columns,
    write_corpus,
)
from tests.odd_tables import make_df


def reference_rows(embeddings):
    def find_nearest(subvector, codebook):
        return min(
            (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    rows = sorted(embeddings, key=lambda row: row[0])
    codebook_values = []
    subspace_matches = []
    subvector_dim = len(rows[0][1]) // 16
    for start in range(0, 16 * subvector_dim, subvector_dim):
        subvectors = [
            [math.floor(256 * value) for value in vector[start : start + subvector_dim]]
            for _, vector, _ in rows
        ]
        codebook = subvectors[:64]
        for _ in range(2):
            assignments = [
                find_nearest(subvector, codebook)[1] for subvector in subvectors
            ]
            for index in set(assignments):
                members = [
                    subvector
                    for subvector, assigned in zip(subvectors, assignments)
                    if assigned == index
                ]
                codebook[index] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        codebook_values += [value for centroid in codebook for value in centroid]
        subspace_matches.append(
            [find_nearest(subvector, codebook) for subvector in subvectors]
        )

    codes = [
        "".join(f"{index:02x}" for _, index in matches)
        for matches in zip(*subspace_matches)
    ]
    errors = [
        sum(distance for distance, _ in matches) for matches in zip(*subspace_matches)
    ]
    error_by_label = Counter()
    for (*_, label), error in zip(rows, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    return [
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]


@pytest.mark.parametrize("bits", [1, 20, 26, 29, 45, 63])
@pytest.mark.parametrize("terms", [1, 4, 700])
def test_matmul_is_exact_at_any_magnitude(bits, terms):
    rng = np.random.default_rng(bits)
    limit = 2**bits - 1
    left, right = (
        rng.integers(-limit, limit, shape, endpoint=True)
        for shape in [(2, 5, terms), (2, terms, 3)]
    )
    left[0, 0], right[0, :, 0] = limit, -limit
    product = exact_matmul(left, right)
    assert product.tolist() == (left.astype(object) @ right.astype(object)).tolist()
    assert (product.dtype == np.int64) == (terms * limit**2 < 2**63)


@pytest.mark.parametrize("base", [0, 2**29, 2**62])
def test_finds_first_nearest_row_beyond_double_precision(base):
    centroids = base + np.array([[3, 0], [0, 2], [2, 0], [1, 1], [1, -1]])
    nearest, distances = find_nearest_rows(base + np.array([[0, 0], [3, 1]]), centroids)
    assert (nearest.tolist(), distances.tolist()) == ([3, 0], [2, 1])


@pytest.mark.parametrize("centre", [0, 3e6, -1e13])
def test_ties_duplicates_and_skewed_label_match_reference(
    spark, tmp_path, monkeypatch, limit_groups, centre
):
    monkeypatch.setattr(matrices, "MATRIX_CELLS", 2000)
    limit_groups(2)
    vectors = centre + np.random.default_rng(1).integers(-12, 12, size=(150, 32)) / 256
    vectors[::3] = vectors[0]
    rows = [
        (1000 - index, vector, [None, 7, 7, 8][index % 4])
        for index, vector in enumerate(vectors.tolist())
    ]
    rows += rows[-2:]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        embeddings=rows + [(-1, vector, 7) for vector in INVALID_VECTORS],
    )
    assert_same_rows(embedding_codes(spark, corpus_dir), reference_rows(rows))


def test_error_matches_decoded_vector_and_decreases_with_more_rounds(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 7))
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    total_errors = []
    for rounds in (0, 4):
        codebooks = train_codebooks(
            vectors_df, parts=3, entries=16, rounds=rounds, scale=1000
        )
        rows = (
            decode_vectors(encode_vectors(vectors_df, codebooks), codebooks)
            .orderBy("vec_id")
            .collect()
        )
        residuals = np.floor(1000 * vectors) - np.floor(
            1000 * np.array([row.decoded for row in rows])
        )
        assert [row.error for row in rows] == (residuals**2).sum(axis=1).tolist()
        total_errors.append(sum(row.error for row in rows))
    assert total_errors[1] < 0.7 * total_errors[0]


def test_invalid_rows_are_preserved_but_excluded_from_training_and_encoding(spark):
    valid_rows = [(None, [9.0, 9.0]), (2, [4.0, 1.0]), (2, [3.0, 1.0]), (2, [3.0, 1.0])]
    invalid_rows = [
        (0, vector) for vector in [*INVALID_VECTORS, [], [1.0] * 100_000, [1e30, 0.0]]
    ]
    vectors_df = with_passthrough_columns(
        make_vectors_df(spark, valid_rows + invalid_rows),
        "code",
        "error",
        "vector",
        "record",
    )
    codebooks = train_codebooks(vectors_df, parts=2, rounds=1, scale=1)
    assert codebooks.entries.tolist() == [[[3], [3], [4], [9]], [[1], [1], [1], [9]]]
    encoded_df = encode_vectors(vectors_df, codebooks)
    assert encoded_df.columns == vectors_df.columns
    expected = [
        (b"\3\3", 0),
        (b"\2\0", 0),
        (b"\0\0", 0),
        (b"\0\0", 0),
        *[(None, None)] * len(invalid_rows),
    ]
    assert_same_rows(encoded_df.select("code", "error"), expected)

    (outlier,) = encode_vectors(
        make_vectors_df(spark, [(1, [4e9, 1.0])]), codebooks
    ).collect()
    assert (outlier.code, outlier.error) == (b"\3\0", None)
    external_codes_df = make_df(
        spark, [(None,), (b"",), (b"\0",), (b"\0\4",), (b"\2\3",)], "code binary"
    )
    assert [
        row.decoded for row in decode_vectors(external_codes_df, codebooks).collect()
    ] == [*[None] * 4, [4.5, 9.5]]


def test_empty_input_and_invalid_parameters(spark):
    single_row_df = make_vectors_df(spark, [(1, [1.0, 2.0])])
    assert (
        encode_vectors(
            single_row_df.limit(0), train_codebooks(single_row_df, rounds=1)
        ).collect()
        == []
    )
    untrained = train_codebooks(single_row_df.limit(0))
    assert_same_rows(
        decode_vectors(encode_vectors(single_row_df, untrained), untrained),
        [(1, [1.0, 2.0], None, None, None)],
    )
    with pytest.raises(ValueError, match="256 entries"):
        train_codebooks(single_row_df, entries=257)
    with pytest.raises(ValueError, match="more than 1"):
        train_codebooks(single_row_df, max_width=1)


def test_sample_data_and_edge_cases_match_sql(spark, sample_dir, tmp_path):
    tied_vectors = (
        np.random.default_rng(11).integers(-3, 3, size=(150, 32)) / 200
    ).tolist()
    vectors = [*INVALID_VECTORS, *tied_vectors, *tied_vectors[:20]]
    rows = [
        (-vec_id, vector, [None, 1, 2][vec_id % 3])
        for vec_id, vector in enumerate(vectors)
    ]
    for corpus_dir in (sample_dir, write_corpus(spark, tmp_path, embeddings=rows)):
        assert_same_rows(
            embedding_codes(spark, corpus_dir),
            query_corpus(corpus_dir, EMBEDDING_CODES_SQL),
        )


def test_sample_data_matches_reference(spark, sample_dir):
    embeddings = query_corpus(
        sample_dir, "SELECT vec_id, embedding, label FROM embeddings"
    )
    assert_same_rows(embedding_codes(spark, sample_dir), reference_rows(embeddings))
