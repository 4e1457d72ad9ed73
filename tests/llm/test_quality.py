"""Tests for the quality classifier, evaluated by its accuracy on held-out documents."""

import zlib
from random import Random

import numpy as np
import pytest

from farelane.llm import batches
from farelane.llm.quality import score_quality, train_quality_model
from farelane.llm.queries import quality_scores
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_corpus,
    collect_by_doc_id,
    random_prose,
    make_texts_df,
    with_passthrough_columns,
    write_corpus,
)
from tests.odd_tables import make_df

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_labelled_texts(count, seed):
    """Generate synthetic texts and labels: clean prose (1) and all-caps or repeated-word junk (0)."""
    rng = Random(seed)
    transforms = [
        str,
        lambda text: text.upper().replace(" ", "!! "),
        str,
        lambda text: f"{text.split()[0]} " * 50,
    ]
    texts = [transforms[i % 4](random_prose(rng, 50)) for i in range(count)]
    return texts, [1 - i % 2 for i in range(count)]


def train_model(spark, texts, labels, **sample_limits):
    return train_quality_model(
        make_texts_df(spark, texts),
        make_df(spark, labels, LABEL_SCHEMA),
        steps=2000,
        **sample_limits,
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(120, seed=1)
    edge_case_labels = [(None, 1), (0, None), (0, 7), (0, 1), (999, 0)]
    return train_model(spark, texts, [*enumerate(labels), *edge_case_labels])


def test_classifies_unseen_texts(spark, model):
    texts, labels = make_labelled_texts(100, seed=2)
    scores = collect_by_doc_id(
        score_quality(make_texts_df(spark, texts), model), "score"
    )
    assert [int(score >= 0.5) for score in scores] == labels


def test_scores_very_long_text_without_truncation(spark, model):
    clean_text = random_prose(Random(3), 60_000)
    scores = collect_by_doc_id(
        score_quality(
            make_texts_df(spark, [clean_text, clean_text + " SPAM!!" * 600_000]), model
        ),
        "score",
    )
    assert scores[0] > 0.9 > 0.1 > scores[1]


def test_quality_scores_match_reference_regardless_of_slice_size(
    spark, tmp_path, monkeypatch
):
    texts, labels = make_labelled_texts(12, seed=5)
    texts += [*EDGE_CASE_TEXTS, "a b c d   e\n\n\n f", texts[0] + texts[1]]
    documents = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=documents, labels=list(enumerate(labels))
    )
    baseline = collect_by_doc_id(
        quality_scores(spark, corpus_dir), "held_out", "score", "predicted"
    )

    train_labels = [
        (doc_id, label)
        for doc_id, label in enumerate(labels)
        if zlib.crc32(str(doc_id).encode()) % 5
    ]
    model = train_quality_model(
        make_texts_df(spark, texts), make_df(spark, train_labels, LABEL_SCHEMA)
    )
    expected_scores = [plain.quality_score(text, *model) for text in texts]
    assert [score for _, score, _ in baseline] == pytest.approx(
        expected_scores, abs=1e-4
    )
    assert [predicted for *_, predicted in baseline] == [
        score >= 0.3 for score in expected_scores
    ]

    monkeypatch.setattr(batches, "SLICE_BYTES", 1)
    assert (
        collect_by_doc_id(
            quality_scores(spark, corpus_dir), "held_out", "score", "predicted"
        )
        == baseline
    )


def test_handles_edge_case_rows(spark, model):
    documents_df = with_passthrough_columns(
        make_texts_df(spark, EDGE_CASE_TEXTS * 2), "score", "quality"
    )
    scores = collect_by_doc_id(score_quality(documents_df, model), "score")
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1]
        and scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    )
    assert score_quality(documents_df.limit(0), model).collect() == []


def test_scores_default_to_one_half_without_labels(spark):
    assert collect_by_doc_id(
        score_quality(make_texts_df(spark, ["a", None]), train_model(spark, ["a"], [])),
        "score",
    ) == [0.5, 0.5]


@pytest.mark.parametrize("bound", [{"max_rows": 5}, {"max_bytes": 10}])
def test_training_sample_respects_size_limits(spark, bound):
    # Each text is a single two-byte word, so it trains one vector in addition to the one shared by all texts.
    texts = [f"{doc_id:02}" for doc_id in range(60)]
    vectors = train_model(
        spark, texts, [(doc_id, doc_id % 2) for doc_id in range(60)], **bound
    ).vectors
    assert vectors.any(axis=1).sum() == 5 + 1


def test_training_is_stable_on_short_texts_with_conflicting_labels(spark):
    texts = ["", "", "a", "a", "good", "bad"]
    noisy_model = train_model(
        spark, texts, [(doc_id, 1 - doc_id % 2) for doc_id in range(6)]
    )
    scores = collect_by_doc_id(
        score_quality(make_texts_df(spark, texts), noisy_model), "score"
    )
    assert scores == pytest.approx([0.5, 0.5, 0.5, 0.5, 1, 0], abs=0.2)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    texts, labels = make_labelled_texts(40, seed=4)
    documents = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    is_held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(40)]
    flipped_labels = [label ^ held_out for label, held_out in zip(labels, is_held_out)]
    corpus_dirs = [
        write_corpus(
            spark, tmp_path / name, documents=documents, labels=list(enumerate(values))
        )
        for name, values in {"true": labels, "flipped": flipped_labels}.items()
    ]
    original_rows, flipped_rows = (
        collect_by_doc_id(quality_scores(spark, corpus_dir), "held_out", "score")
        for corpus_dir in corpus_dirs
    )
    assert (
        original_rows == flipped_rows
        and [held_out for held_out, _ in original_rows] == is_held_out
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(query_corpus(sample_dir, "SELECT doc_id, quality FROM labels"))
    rows = quality_scores(spark, sample_dir).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label, min_accuracy in ((1, 0.98), (0, 0.8)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(np.equal(predictions, label)) >= min_accuracy
