"""Test the Jaccard join on form letters, which have no rare shingles, against a brute-force all-pairs comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from farelane.llm.jaccard import groups
from farelane.llm.jaccard.fields import Form, compute_section_keys
from farelane.llm.jaccard.sets import count_blocks
from tests.llm.crowds import (
    brute_force_components,
    track_group_expansions,
    compute_components,
)


def make_form_letter(choices, name="w"):
    """Return a letter with ten template words per choice, the fifth of which is replaced by the chosen value."""
    words = [f"{name}{position}" for position in range(10 * len(choices))]
    words[4::10] = [f"choice{choice}" for choice in choices]
    return " ".join(words)


def make_form_letters(rng, count, num_fields=20, name="w"):
    return [
        make_form_letter(rng.choices(range(6), k=num_fields), name)
        for _ in range(count)
    ]


def replace_words(rng, text, positions, vocab_size):
    words = text.split()
    for position in positions:
        words[position] = f"choice{rng.randrange(vocab_size)}"
    return " ".join(words)


@pytest.fixture
def openings(monkeypatch):
    return track_group_expansions(monkeypatch)


def test_group_expansions_scale_roughly_linearly_with_letter_count(
    spark, monkeypatch, openings
):
    monkeypatch.setattr(groups, "GROUP_TEXTS", 32)
    expansion_counts = []
    for count in (1500, 6000):
        assert (
            len(set(compute_components(spark, make_form_letters(Random(count), count))))
            == count
        )
        expansion_counts.append(sum(openings) - sum(expansion_counts))
    # Pairing all groups would produce 1,128 and 17,766 pairs, respectively.
    assert expansion_counts[1] < min(5 * expansion_counts[0], 2000)


def test_edited_letters_from_two_templates_and_outliers_match_brute_force(
    spark, monkeypatch, openings
):
    monkeypatch.setattr(groups, "GROUP_TEXTS", 24)
    rng = Random(1)
    texts = make_form_letters(rng, 1500) + make_form_letters(rng, 700, name="v")
    texts += [
        replace_words(rng, text, rng.sample(range(4, 200, 10), 4), 6)
        for text in rng.sample(texts, 500)
    ]
    texts += [
        replace_words(rng, text, rng.sample(range(200), 4), 8)
        for text in rng.sample(texts, 300)
    ]
    texts += [
        text.rsplit(" ", rng.randint(20, 35))[0] for text in rng.sample(texts, 10)
    ]
    texts += [
        f"{text} {' '.join(texts[0].split()[:40])}" for text in rng.sample(texts, 10)
    ]
    texts += [f"{texts[1]} {texts[2]}", f"{texts[2]} {texts[1]}"]
    expected = brute_force_components(texts)
    assert compute_components(spark, texts) == expected
    assert len(openings) > 1 and 2300 < len(set(expected)) < 2900


def test_near_duplicates_of_one_letter_do_not_prevent_splitting_the_rest(
    spark, monkeypatch, openings
):
    monkeypatch.setattr(groups, "GROUP_TEXTS", 8)
    rng = Random(2)
    texts = make_form_letters(rng, 1400)
    texts += [
        replace_words(rng, texts[0], rng.sample(range(200), 1), 10**6)
        for _ in range(600)
    ]
    assert compute_components(spark, texts) == brute_force_components(texts)
    # Pairing all groups would produce 31,375 pairs.
    assert sum(openings) < 4000


def test_letters_with_too_many_unique_words_are_never_paired(
    spark, monkeypatch, openings
):
    monkeypatch.setattr(groups, "GROUP_TEXTS", 20)
    rng = Random(3)
    template = make_form_letter([0] * 20)
    texts = [replace_words(rng, template, range(4, 50, 10), 10**9) for _ in range(1000)]
    assert compute_components(spark, texts) == list(range(1000))
    assert sum(openings) <= 50


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_similar_sets_matching_any_form_share_a_blocking_key(percent):
    rng = np.random.default_rng(percent)
    similar_pair_count = 0
    # Twelve fields, each with two choices of two shingles.
    form = Form(np.arange(48), np.full(24, 2), np.arange(0, 24, 2))
    for _ in range(30):
        choices = np.repeat(rng.random((60, 12)) < 0.15, 4, axis=1) == np.tile(
            [True, True, False, False], 12
        )
        shingle_matrix = np.hstack([choices, np.ones((60, 8), bool)]) ^ (
            rng.random((60, 56)) < rng.choice([0, 0.03])
        )
        sizes = shingle_matrix.sum(axis=1) + rng.integers(0, 2, 60)
        members = {"node": np.arange(60), "n_shingles": sizes, "copies": sizes}
        group = groups.Group.of(
            pa.table(
                {
                    **members,
                    "shared": [np.flatnonzero(row).tobytes() for row in shingle_matrix],
                }
            )
        )
        nearest_choices, required_sections = form.read(group, 4, percent)
        overlaps = shingle_matrix.astype(int) @ shingle_matrix.T
        for a, b in zip(
            *np.nonzero(
                np.triu(
                    100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps), 1
                )
            )
        ):
            assert (nearest_choices[a] != nearest_choices[b]).sum() < max(
                required_sections[a], required_sections[b]
            )
            similar_pair_count += 1
        keys = compute_section_keys(nearest_choices, 4)
        assert (
            (keys[:, None] == keys).any(axis=2)
            >= ((nearest_choices[:, None] != nearest_choices).sum(axis=2) < 4)
        ).all()
    assert similar_pair_count > 1000


def test_frequency_lookup_rows_grow_at_most_linearly_with_corpus_size():
    assert count_blocks(100 << 30) ** 2 <= 1.01 * 50 * count_blocks(2 << 30) ** 2
