"""Test the Jaccard similarity join against hand-computed results and a SQL join on all shingles."""

from random import Random

import pytest

from farelane.llm.jaccard import groups, sets
from farelane.llm.jaccard.classes import drop_near_duplicates, similarity_classes
from farelane.llm.queries import (
    CLASSES_WITH_LINKS_SQL,
    NEAR_DUPLICATE_CLASSES_SQL,
    near_duplicate_classes,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_corpus,
    collect_by_doc_id,
    random_prose,
    make_documents_df,
    make_texts_df,
    with_passthrough_columns,
    write_corpus,
)


def number_sequence_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def apply_random_edits(rng, text, num_edits, vocab_size):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(vocab_size)}"
    return " ".join(words)


def test_similarity_threshold_is_inclusive(spark):
    # The first text of each pair has 20 shingles; the second shares 17 and 16 of them, respectively.
    texts = [
        number_sequence_text(0, 23),
        number_sequence_text(0, 20),
        number_sequence_text(100, 123),
        number_sequence_text(100, 119),
    ]
    components_df = similarity_classes(
        make_texts_df(spark, texts), shingle_words=4, percent=85, count_links=True
    )
    assert_same_rows(
        components_df, [(0, 20, 0, 1), (1, 17, 0, 1), (2, 20, 2, 0), (3, 16, 3, 0)]
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (5, "a\tB "),
        (6, "b a"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, "a b a b a b a"),
        (10, "twice"),
        (10, "twice"),
        (10, "other"),
        (None, "twice"),
        (None, "alone"),
    ]
    documents_df = with_passthrough_columns(
        make_documents_df(spark, rows), "digest", "key", "component_id"
    )
    expected = [
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (4, 1, 4, 1),
        (5, 1, 4, 1),
        (6, 1, 6, 0),
        (7, 1, 7, 0),
    ]
    expected += [(8, 1, 8, 0), (9, 2, 9, 0), *[(10, 1, 10, 2)] * 2, (10, 1, 10, 0)]
    expected += [(None, 1, 10, 2), (None, 1, None, 0)]
    assert_same_rows(similarity_classes(documents_df, count_links=True), expected)

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        set(rows) - {(5, "a\tB "), (None, "twice")},
    )


def test_empty_input_and_invalid_parameters(spark):
    assert similarity_classes(make_texts_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="percent"):
        similarity_classes(make_texts_df(spark, []), percent=0)


def test_long_chain_deduplicates_to_lowest_id(spark):
    doc_ids = Random(1).sample(range(5, 125), 120)
    documents_df = make_documents_df(
        spark,
        [
            (doc_id, number_sequence_text(8 * index, 8 * index + 100))
            for index, doc_id in enumerate(doc_ids)
        ],
    )
    assert collect_by_doc_id(drop_near_duplicates(documents_df), "doc_id") == [5]


def test_splitting_skewed_duplicates_and_components_preserves_result(
    spark, limit_groups
):
    limit_groups(4)
    chain = [number_sequence_text(8 * index, 8 * index + 100) for index in range(12)]
    near_duplicates = [
        f"{number_sequence_text(0, 99)} x{suffix}" for suffix in range(20)
    ]
    documents_df = make_texts_df(
        spark, [*chain, *near_duplicates, *["the same"] * 20, "alone"]
    ).repartition(3)
    expected = [(doc_id, 96, 0) for doc_id in range(32)] + [
        (doc_id, 1, 32) for doc_id in range(32, 52)
    ]
    assert_same_rows(similarity_classes(documents_df), [*expected, (52, 1, 52)])


def test_very_long_texts_are_not_truncated(spark):
    texts = [
        number_sequence_text(0, 300_000),
        number_sequence_text(9, 300_009),
        number_sequence_text(0, 200_000) + " " + number_sequence_text(500_000, 600_000),
    ]
    expected = [(0, 299_996, 0), (1, 299_996, 0), (2, 299_996, 2)]
    assert_same_rows(similarity_classes(make_texts_df(spark, texts)), expected)


def test_large_clusters_spanning_many_groups_and_blocks_match_sql(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(groups, "GROUP_TEXTS", 12)
    monkeypatch.setattr(sets, "BLOCK_BYTES", 10_000)
    rng = Random(2)
    original = random_prose(rng, 90)
    passage = random_prose(rng, 60)
    texts = [original] * 60 + [
        apply_random_edits(rng, original, rng.randint(1, 3), 2) for _ in range(150)
    ]
    texts += [f"{random_prose(rng, rng.randint(0, 9))} {passage}" for _ in range(80)]
    texts += [
        " ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(*row, None, None, None) for row in enumerate(texts)],
    )
    assert_same_rows(
        near_duplicate_classes(spark, corpus_dir),
        query_corpus(corpus_dir, NEAR_DUPLICATE_CLASSES_SQL),
    )
    link_counts_df = similarity_classes(
        make_texts_df(spark, texts), shingle_words=4, percent=85, count_links=True
    )
    assert_same_rows(link_counts_df, query_corpus(corpus_dir, CLASSES_WITH_LINKS_SQL))


def test_large_near_duplicate_cluster_avoids_pairing_all_groups(spark, monkeypatch):
    monkeypatch.setattr(groups, "GROUP_TEXTS", 10)
    candidate_pairs = groups.candidate_pairs
    pair_counts = []

    def spy_candidate_pairs(*args):
        pair_counts.append(candidate_pairs(*args).count())
        return candidate_pairs(*args)

    monkeypatch.setattr(groups, "candidate_pairs", spy_candidate_pairs)
    rng = Random(3)
    original = number_sequence_text(0, 200)
    texts = [apply_random_edits(rng, original, 2, 10**9) for _ in range(3000)]
    assert {
        row.component_id
        for row in similarity_classes(
            make_texts_df(spark, [*texts, original])
        ).collect()
    } == {0}
    # Pairing all 300 groups would produce 44,850 pairs.
    assert sum(pair_counts) < 2000


def test_cluster_centre_with_unique_shingles_stays_linked_to_another_centre(
    spark, monkeypatch
):
    monkeypatch.setattr(groups, "GROUP_SHINGLES", 50)
    # Of the first text's 100 shingles, 86 are shared with the second text, 4 others with the third, and 10 are unique.
    # Whether the first two fall into different clusters depends on their hashes, so generate many such triples.
    bounds = [(0, 103), (0, 89), (96, 150)]
    texts = [
        number_sequence_text(1000 * triple + start, 1000 * triple + stop)
        for triple in range(200)
        for start, stop in bounds
    ]
    documents_df = make_texts_df(spark, texts)
    expected = [doc_id - (doc_id % 3 == 1) for doc_id in range(len(texts))]
    assert (
        collect_by_doc_id(
            similarity_classes(documents_df, shingle_words=4, percent=85),
            "component_id",
        )
        == expected
    )
    assert collect_by_doc_id(
        drop_near_duplicates(documents_df, shingle_words=4, percent=85), "doc_id"
    ) == sorted(set(expected))


def test_sample_data_matches_sql(spark, sample_dir):
    assert_same_rows(
        near_duplicate_classes(spark, sample_dir),
        query_corpus(sample_dir, NEAR_DUPLICATE_CLASSES_SQL),
    )
