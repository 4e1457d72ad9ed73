"""Test the Jaccard join on synthetic texts built from boilerplate passages against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from farelane.llm.jaccard import groups, passages
from farelane.llm.jaccard.fields import Form, find_field_choices
from farelane.llm.jaccard.passages import compute_passage_keys, generate_passage_splits
from tests.llm.crowds import (
    brute_force_components,
    track_group_expansions,
    compute_components,
)


def make_group(shingle_matrix, sizes):
    members = {
        "node": np.arange(len(shingle_matrix)),
        "n_shingles": sizes,
        "copies": sizes,
    }
    return groups.Group.of(
        pa.table(
            {
                **members,
                "shared": [np.flatnonzero(row).tobytes() for row in shingle_matrix],
            }
        )
    )


def test_edited_contracts_are_split_and_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(groups, "GROUP_TEXTS", 24)
    rng = Random(1)
    expansion_counts = track_group_expansions(monkeypatch)
    clauses = [
        " ".join(f"c{clause}w{word}" for word in range(rng.randint(15, 40)))
        for clause in range(40)
    ]
    contracts = [rng.sample(clauses, 8) for _ in range(2500)]
    contracts += [contract[1:] for contract in contracts[:150]] + [
        [*contract, rng.choice(clauses)] for contract in contracts[100:250]
    ]
    contracts += [contract[4:] + contract[:4] for contract in contracts[200:300]]
    contracts += [clauses, clauses[2:], clauses[:1], clauses[:1] * 2]
    texts = [" ".join(contract) for contract in contracts]
    texts += [text.split(" ", rng.randint(1, 45))[-1] for text in texts[250:400]]
    expected = brute_force_components(texts)
    assert (
        compute_components(spark, texts) == expected
        and 2500 < len(set(expected)) < 2900
    )
    # Pairing all groups would produce over 8,000 pairs.
    assert len(expansion_counts) > 1 and sum(expansion_counts) < 4000


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_similar_sets_matching_any_passage_catalog_share_a_blocking_key(percent):
    rng = np.random.default_rng(percent)
    similar_pair_count = 0
    for depth in [1, 2, 3, 5, 12] * 4:
        lengths = rng.integers(1, 9, 12)
        passage_catalog = Form(
            rng.permutation(lengths.sum()) if depth == 2 else np.arange(lengths.sum()),
            lengths,
            None,
        )
        passage_mask = (rng.random(12) < 0.5) ^ (rng.random((50, 12)) < 0.1)
        shingle_matrix = np.hstack(
            [np.repeat(passage_mask, lengths, axis=1), np.ones((50, 6), bool)]
        )
        shingle_matrix ^= rng.random(shingle_matrix.shape) < rng.choice([0, 0.02])
        sizes = shingle_matrix.sum(axis=1) + rng.integers(0, 2, 50)
        overlaps = shingle_matrix.astype(int) @ shingle_matrix.T
        keys = compute_passage_keys(
            passage_catalog, make_group(shingle_matrix, sizes), depth, percent
        )
        for a, b in combinations(np.flatnonzero(np.diff(keys.bounds)), 2):
            if 100 * overlaps[a, b] >= percent * (sizes[a] + sizes[b] - overlaps[a, b]):
                assert set(keys.row(a)) & set(keys.row(b))
                similar_pair_count += 1
    assert similar_pair_count > 100


def test_key_count_per_text_and_max_keys_limit(monkeypatch):
    # Five passages of two shingles each. The first text may skip one, the second may skip none, and the third overlaps none.
    passage_catalog = Form.of(
        [[np.arange(start, start + 2)] for start in range(0, 10, 2)]
    )
    shingle_matrix = np.array(
        [np.arange(11) < 10, np.arange(11) < 4, np.arange(11) == 10]
    )
    group = make_group(shingle_matrix, shingle_matrix.sum(axis=1))
    keys = compute_passage_keys(passage_catalog, group, 2, 80)
    assert np.diff(keys.bounds).tolist() == [3, 1, 1] and keys.row(1)[0] in keys.row(0)
    monkeypatch.setattr(passages, "MOST_KEYS", 2)
    assert np.diff(
        compute_passage_keys(passage_catalog, group, 2, 80).bounds
    ).tolist() == [0, 1, 1]


def test_identical_texts_produce_no_passage_splits():
    group = make_group(np.ones((20, 5), bool), np.full(20, 5))
    assert list(generate_passage_splits(find_field_choices(group), group, 80)) == []
