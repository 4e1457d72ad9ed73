"""Tests for the permutation index, using brute-force k-NN search as the reference."""

import math

import numpy as np
import pytest

from farelane.llm.neighbours import in_place
from farelane.llm.neighbours import index as indexing
from farelane.llm.neighbours import search as searching
from farelane.llm.neighbours.effort import SearchParams, tune_search_params
from farelane.llm.neighbours.files import InvertedFile, Matches
from farelane.llm.neighbours.index import MAX_PIVOTS, build_index, select_valid_vectors
from farelane.llm.neighbours.search import find_matches, route_queries, search
from farelane.llm.queries import nearest_embeddings
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import query_corpus, make_vectors_df, with_passthrough_columns

EXHAUSTIVE_EFFORT = SearchParams(MAX_PIVOTS, 1.0)


@pytest.fixture(params=["in place", "joined"])
def either_way(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(in_place, "BROADCAST_CELLS", -1)


def brute_force_knn(vectors, query_ids, k):
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return neighbours


def recall(result_df, expected):
    actual = collect_rows(result_df)
    assert len(actual) == len(expected)
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def collect_inverted_files(tier):
    num_pivots = len(tier.directions)
    return [
        (row.file % num_pivots, InvertedFile.unpack(row.packed, tier.width))
        for row in tier.files.collect()
    ]


def mean_postings_read(tier, queries_df, k, search_params):
    """Return the mean number of postings read per query for each band."""
    file_ids = np.concatenate(
        route_queries(tier, queries_df, k, search_params.files)
        .toArrow()["files"]
        .to_numpy()
    )
    return (
        np.bincount(
            file_ids // len(tier.directions),
            tier.sizes.ravel()[file_ids],
            len(tier.sizes),
        )
        / queries_df.count()
    )


@pytest.mark.parametrize("shape", ["even", "uneven lengths", "clusters off the origin"])
def test_high_recall_with_small_rerank_fraction(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 24))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(size=(4000, 1))
    elif shape == "clusters off the origin":
        vectors += 3 + 2 * rng.normal(size=(20, 24))[rng.integers(20, size=4000)]
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    (tier,), queries_df = build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0")
    search_params = tune_search_params(
        tier, select_valid_vectors(queries_df), k=11, recall=0.96, probes=100
    )
    assert tier.sizes.sum() == 4 * 4000
    assert (
        search_params.share
        @ mean_postings_read(tier, select_valid_vectors(queries_df), 11, search_params)
        < 0.25 * 4000
    )
    assert (
        recall(
            search([tier], queries_df, 10, effort=search_params),
            brute_force_knn(vectors, range(0, 4000, 20), 10),
        )
        >= 0.9
    )


def test_scan_fraction_is_small_and_shrinks_as_clustered_data_grows(spark):
    rng, scan_fractions = np.random.default_rng(4), []
    for count in (2000, 18_000):
        vectors = np.repeat(
            rng.normal(size=(count // 40, 32)), 40, axis=0
        ) + 0.3 * rng.normal(size=(count, 32))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
        (tier,), queries_df = build_index(vectors_df), vectors_df.filter(
            "vec_id % 20 = 0"
        )
        search_params = tune_search_params(
            tier, select_valid_vectors(queries_df), k=11, recall=0.96
        )
        scan_fractions.append(
            mean_postings_read(
                tier, select_valid_vectors(queries_df), 11, search_params
            ).sum()
            / count
        )
    assert (
        recall(
            search([tier], queries_df, 10, effort=search_params),
            brute_force_knn(vectors, range(0, count, 20), 10),
        )
        >= 0.9
    )
    assert scan_fractions[1] < scan_fractions[0] < 0.07


def test_vectors_are_indexed_under_nearest_pivots_and_ranked_by_footrule(spark):
    vectors = np.random.default_rng(5).normal(size=(100, 5))
    (tier,) = build_index(
        make_vectors_df(spark, enumerate(vectors.tolist())), prefix=6, postings=2
    )
    pivot_order = np.arange(20)[::-1][:12]
    unseen_pivots = {}
    for pivot, file in collect_inverted_files(tier):
        assert np.array_equal(file.vectors, vectors[file.ids])
        ranks = np.array(
            [
                [[*pivot_order, pivot_id].index(pivot_id) for pivot_id in nearest]
                for nearest in file.nearest
            ]
        )
        assert file.footrules(pivot_order[None], 20).tolist() == [
            np.abs(ranks - np.arange(6)).sum(axis=1).tolist()
        ]
        for vec_id, nearest in zip(file.ids.tolist(), file.nearest.tolist()):
            unseen_pivots.setdefault(vec_id, set(nearest[:2])).remove(pivot)
    assert unseen_pivots == {vec_id: set() for vec_id in range(100)}


def test_exhaustive_search_is_exact_across_multiple_parts_and_blocks(
    spark, monkeypatch, either_way
):
    monkeypatch.setattr(indexing, "PART_CELLS", 64 * 8)
    monkeypatch.setattr(searching, "BLOCK_CELLS", 1000)
    vectors = np.random.default_rng(2).integers(1, 4, size=(90, 3)).astype(float)
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    assert_same_rows(
        search(build_index(vectors_df), vectors_df, 3, effort=EXHAUSTIVE_EFFORT),
        brute_force_knn(vectors, range(90), 3),
    )


def test_duplicate_vectors_tie_break_by_lowest_id_and_file_size_stays_bounded(
    spark, monkeypatch, limit_groups, either_way
):
    monkeypatch.setattr(indexing, "PART_CELLS", 64 * 100)
    limit_groups(50)
    vectors = np.random.default_rng(3).normal(size=(900, 8))
    vectors[::3] = 5
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    (tier,) = build_index(vectors_df)
    assert (
        tier.sizes.max() >= 300
        and max(len(file.ids) for _, file in collect_inverted_files(tier)) < 120
    )
    assert_same_rows(
        search([tier], vectors_df.filter("vec_id % 3 = 0"), 5),
        brute_force_knn(vectors, range(0, 900, 3), 5),
    )


def test_score_thresholds_prune_most_matches_but_keep_top_k(spark, either_way):
    vectors = np.random.default_rng(8).normal(size=(3000, 16))
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    (tier,), queries_df = build_index(vectors_df), select_valid_vectors(
        vectors_df.filter("vec_id < 50")
    ).toDF("query", "vector")
    matches = collect_rows(find_matches(tier, queries_df, 11, EXHAUSTIVE_EFFORT))
    assert {(row[0], row[2]) for row in brute_force_knn(vectors, range(50), 10)} <= {
        row[:2] for row in matches
    }
    assert len(matches) < 50 * 11 * len(tier.directions) / 5


def test_broadcast_search_avoids_shuffle_and_matches_join_search(
    spark, monkeypatch, capsys
):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(2000, 12)) * rng.lognormal(size=(2000, 1))
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    search_params = SearchParams(9, 0.2)
    find_matches(
        index[0],
        select_valid_vectors(queries_df).toDF("query", "vector"),
        6,
        search_params,
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "PushedFilters: [In(file" in plan

    broadcast_rows = collect_rows(search(index, queries_df, 5, effort=search_params))
    monkeypatch.setattr(in_place, "BROADCAST_CELLS", 100 * 12)
    monkeypatch.setattr(searching, "read_in_place", None)
    assert_same_rows(search(index, queries_df, 5, effort=search_params), broadcast_rows)


def test_top_k_accumulator_keeps_best_matches_across_batches():
    rng = np.random.default_rng(10)
    accumulator = in_place.TopKAccumulator(queries=7, k=4)
    best_scores = {}
    for _ in range(60):
        batch = Matches(
            rng.integers(6, size=9),
            rng.integers(-15, 15, 9),
            rng.integers(40, size=9) / 2,
        )
        for query_idx, vec_id, score in zip(*batch):
            best_scores[query_idx, vec_id] = max(
                score, best_scores.get((query_idx, vec_id), 0)
            )
        accumulator.offer(
            batch.take(~(batch.scores < accumulator.floors[batch.askers]))
        )
    ranked = sorted(
        ((*key, score) for key, score in best_scores.items()),
        key=lambda match: (-match[2], match[1]),
    )
    expected = [
        match
        for query_idx in range(7)
        for match in [candidate for candidate in ranked if candidate[0] == query_idx][
            :4
        ]
    ]
    assert list(zip(*accumulator.best())) == expected


def test_minimal_search_params_still_return_k_neighbours(spark, either_way):
    vectors_df = make_vectors_df(
        spark, enumerate(np.random.default_rng(6).normal(size=(60, 4)).tolist())
    )
    assert (
        search(
            build_index(vectors_df), vectors_df, 30, effort=SearchParams(1, 0.0)
        ).count()
        == 60 * 30
    )


def test_high_dimensional_vectors_get_separate_tier_and_are_not_truncated(
    spark, either_way
):
    rng = np.random.default_rng(7)
    dims = [100_000, 70_000, *[8] * 18]
    vectors = np.array(
        [np.pad(rng.normal(size=dim), (0, 100_000 - dim)) for dim in dims]
    )
    vectors_df = make_vectors_df(
        spark,
        [(vec_id, vectors[vec_id, :dim].tolist()) for vec_id, dim in enumerate(dims)],
    )
    index = build_index(vectors_df)
    assert [tier.directions.shape for tier in index] == [(9, 8), (2, 100_000)]
    assert_same_rows(
        search(index, vectors_df, 20), brute_force_knn(vectors, range(20), 20)
    )


def test_handles_edge_case_rows(spark, either_way):
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, 0.0]),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [-math.inf]),
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, 0.0, 4.0]),
        (None, [1.0]),
        *invalid_rows,
    ]
    vectors_df = with_passthrough_columns(
        make_vectors_df(spark, rows), "vector", "pivot", "query", "score"
    )
    expected = [
        (1, 1, 2, 3.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -3.0),
    ]
    assert_same_rows(search(build_index(vectors_df), vectors_df, 20), expected)


def test_handles_empty_and_single_row_inputs_and_rejects_zero_postings(
    spark, either_way
):
    single_row_df = make_vectors_df(spark, [(0, [1.0])])
    index = build_index(single_row_df)
    assert search(index, single_row_df, 20).collect() == []
    assert search(index, single_row_df.limit(0), 20).collect() == []
    assert (
        search(build_index(single_row_df.limit(0)), single_row_df, 20).collect() == []
    )
    with pytest.raises(ValueError, match="posting"):
        build_index(single_row_df, postings=0)


def test_recall_and_exact_scores_on_sample_data(spark, sample_dir):
    vectors = np.array(
        [
            row[0]
            for row in query_corpus(
                sample_dir, "SELECT embedding FROM embeddings ORDER BY vec_id"
            )
        ]
    )
    result_df = nearest_embeddings(spark, sample_dir)
    assert (
        recall(result_df, brute_force_knn(vectors, range(0, len(vectors), 20), 20))
        >= 0.9
    )
    for query_id, _, vec_id, score in result_df.collect():
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-14)
