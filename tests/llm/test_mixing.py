"""Tests for per-source targets, slot sampling and source mixing."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from farelane.llm.mixing import mix
from farelane.llm.mixing.mix import mix_sources
from farelane.llm.mixing.slots import sample_slots, permute
from farelane.llm.mixing.targets import compute_capped_targets
from farelane.llm.queries import rotating_weights, source_mix_usage
from tests.comparing import assert_same_rows
from tests.llm.corpus import query_corpus, with_passthrough_columns, write_corpus
from tests.odd_tables import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SOURCE_WEIGHTS = {"big": 1, "mid": 2, "small": 3}


@pytest.fixture(scope="module")
def rows():
    """Return document rows in which each word encodes its document ID and position."""
    rng = Random(1)
    sources = ["big"] * 300 + ["mid"] * 100 + ["small"] * 10 + ["unwanted"] * 5
    return [
        (
            doc_id,
            " ".join(f"{doc_id}:{position}" for position in range(rng.randint(1, 40))),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def planned(spark, rows):
    return mix_sources(
        make_df(spark, rows, DOCUMENT_SCHEMA),
        SOURCE_WEIGHTS,
        block_words=16,
        shard_blocks=10,
    )


def test_capped_targets_redistribute_excess():
    assert compute_capped_targets([600, 300, 100], [1, 1, 2], 1000, 3) == [
        350,
        350,
        300,
    ]
    assert compute_capped_targets([880, 110, 10], [1, 1, 2], 1000, 3) == [640, 330, 30]
    assert compute_capped_targets([10, 0, 5], [1, 1, 0], 1000, 2) == [20, 0, 0]
    with pytest.raises(ValueError, match="negative"):
        compute_capped_targets([1], [-1], 1, 1)


def test_source_mix_usage_matches_reference_implementation(spark, tmp_path):
    rng = Random(7)
    sources = [None, "é", "b", "B", "", "a", "tiny", "z"]
    texts = [
        (" x\t" * rng.randint(0, 60), source)
        for n, source in enumerate(sources)
        for _ in range(3 ** (n % 5))
    ]
    texts += [(None, "a"), ("", "wordless")]
    sizes = Counter()
    for text, source in texts:
        sizes[source] += len((text or "").split())
    weights = {
        source: 1 + n % 3
        for n, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    targets, capped = {}, set()
    while not targets or (
        over_cap := {source for source in sizes if targets[source] > 3 * sizes[source]}
    ):
        capped |= over_cap if targets else set()
        per_weight = Fraction(
            sizes.total() - 3 * sum(map(sizes.get, capped)),
            sum(map(weights.get, sizes.keys() - capped)),
        )
        targets = {
            source: (
                3 * sizes[source] if source in capped else per_weight * weights[source]
            )
            for source in sizes
        }
    assert 2 < len(capped) < len(sizes)

    documents = [
        (doc_id, text, None, source, None)
        for doc_id, (text, source) in enumerate(texts)
    ]
    usage = (
        source_mix_usage(spark, write_corpus(spark, tmp_path, documents=documents))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        (len((text or "").split()), sizes[source], float(targets[source]))
        for text, source in texts
    ]
    assert [(row.size, row.source_size, row.target) for row in usage] == expected
    sampled_words = Counter()
    for row, (_, source) in zip(usage, texts):
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[source] += row.taken
    assert sampled_words == {
        source: math.floor(target) for source, target in targets.items()
    }


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_key_dependent_permutation(count):
    keys = [np.full(count, key, np.uint64) for key in (1, 2)]
    permutations = [
        permute(np.arange(count), np.full(count, count), key).tolist() for key in keys
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(count))
    assert count < 16 or permutations[0] != permutations[1]


def test_shards_have_multinomial_variance_and_sum_to_targets(spark):
    slots = sample_slots(
        spark,
        [100_003, 9_001],
        [75_000, 25_000],
        block_tokens=10,
        shard_blocks=100,
        seed=0,
    ).toPandas()
    assert slots.groupby("stream").filled.sum().tolist() == [75_000, 25_000]
    assert (
        not slots.duplicated(["shard", "slot"]).any()
        and not slots.duplicated(["stream", "epoch", "block"]).any()
    )
    per_shard = slots.groupby("shard").stream
    assert per_shard.size().between(95, 100).all()
    assert per_shard.sum().std() == pytest.approx(math.sqrt(100 * 0.25 * 0.75), rel=0.3)


def test_each_source_meets_its_target_word_count(planned, rows):
    sizes = Counter()
    sampled_words = Counter()
    targets = {}
    for row in planned.usage().collect():
        source = rows[row.doc_id][2]
        assert (
            row.size == len(rows[row.doc_id][1].split())
            and 0 <= row.taken <= 3 * row.size
        )
        sizes[source] += row.size
        sampled_words[source] += row.taken
        targets[source] = row.target
    remaining = sizes.total() - 3 * sizes["small"]
    assert targets == pytest.approx(
        {
            "big": remaining / 3,
            "mid": 2 * remaining / 3,
            "small": 3 * sizes["small"],
            "unwanted": 0,
        }
    )
    assert dict(sampled_words) == {
        source: math.floor(target) for source, target in targets.items()
    }


def test_block_contents_match_reported_usage(planned, rows):
    blocks = planned.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    per_document = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert per_document == Counter(
        {row.doc_id: row.taken for row in planned.usage().collect()}
    )
    assert max(word_counts.values()) == 3
    assert sum(len(block.words) != 16 for block in blocks) <= 3 * len(SOURCE_WEIGHTS)
    for block in blocks:
        positions = [tuple(map(int, word.split(":"))) for word in block.words]
        assert {rows[doc_id][2] for doc_id, _ in positions} == {block.source}
        assert all(
            next_pos in ((doc_id, offset + 1), (next_pos[0], 0))
            for (doc_id, offset), next_pos in zip(positions, positions[1:])
        )


def test_whole_document_counts_match_reported_usage(planned, rows):
    row_counts = Counter(map(tuple, planned.whole_documents().collect()))
    assert set(row_counts) <= set(rows)
    for row in planned.usage().collect():
        assert (
            row.taken // row.size
            <= row_counts[rows[row.doc_id]]
            <= math.ceil(row.taken / row.size)
        )


def test_mix_is_independent_of_row_order_and_partitioning(spark, planned, rows):
    documents_df = make_df(spark, rows[::-1], DOCUMENT_SCHEMA).repartition(7)
    assert_same_rows(
        mix_sources(
            documents_df, SOURCE_WEIGHTS, block_words=16, shard_blocks=10
        ).blocks(),
        planned.blocks(),
    )


def test_heavily_duplicated_rows_are_counted_individually(spark, limit_groups):
    limit_groups(30)
    documents_df = make_df(
        spark, [(1, "a b", "hot")] * 200 + [(2, "c " * 200, "cold")], DOCUMENT_SCHEMA
    )
    mixed = mix_sources(documents_df, {"hot": 1, "cold": 2}, block_words=2)
    assert Counter(row.doc_id for row in mixed.whole_documents().collect()) == {
        1: 100,
        2: 2,
    }


def test_handles_edge_case_rows(spark):
    # Sorted by code point with nulls last, the sources get weights 1, 2, 3 and 1.
    rows = [
        (1, "a " * 600_000, "Z"),
        (2, None, "a"),
        (3, " \n", "a"),
        (None, "b\tc", "é"),
    ] + [(4, "d", None)] * 2
    documents_df = with_passthrough_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), "key", "size", "row"
    )
    mixed = mix_sources(documents_df, rotating_weights)
    expected = [
        (1, 600_000, 600_000, 599_992.0, 599_992),
        (2, 0, 0, 0.0, 0),
        (3, 0, 0, 0.0, 0),
        (None, 2, 2, 6.0, 6),
    ]
    assert_same_rows(mixed.usage(), expected + [(4, 1, 2, 6.0, 3)] * 2)
    result_df = mixed.whole_documents()
    assert result_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in result_df.collect()) == {1: 1, None: 3, 4: 6}


def test_accepts_empty_input_and_rejects_too_many_sources(spark, rows, monkeypatch):
    assert (
        mix_sources(make_df(spark, [], DOCUMENT_SCHEMA), SOURCE_WEIGHTS)
        .blocks()
        .collect()
        == []
    )
    monkeypatch.setattr(mix, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="more than 3 sources"):
        mix_sources(make_df(spark, rows, DOCUMENT_SCHEMA), SOURCE_WEIGHTS)


def test_sample_data_targets_sum_to_corpus_size(spark, sample_dir):
    sources = dict(query_corpus(sample_dir, "SELECT doc_id, source FROM documents"))
    by_source = defaultdict(list)
    usage = source_mix_usage(spark, sample_dir).collect()
    for row in usage:
        by_source[sources[row.doc_id]].append(row)
    assert sum(group[0].target for group in by_source.values()) == pytest.approx(
        sum(row.size for row in usage)
    )
    for group in by_source.values():
        assert sum(row.size for row in group) == group[0].source_size
        assert sum(row.taken for row in group) == math.floor(group[0].target)
