"""Test language identification by its accuracy on held-out documents."""

import zlib
from random import Random

import numpy as np
import pytest

from farelane.llm import batches
from farelane.llm.language import identify_languages, train_language_model
from farelane.llm.queries import document_languages
from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    query_corpus,
    collect_by_doc_id,
    random_prose,
    make_texts_df,
    with_passthrough_columns,
    write_corpus,
)
from tests.odd_tables import make_df

LABELLED_TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def known(spark):
    rng = Random(1)
    rows = [
        (random_prose(rng, 80, lang), lang) for lang in SYLLABLES for _ in range(10)
    ]
    return make_df(
        spark,
        [*rows, (None, "xx"), ("123", "yy"), ("no language", None)],
        LABELLED_TEXT_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(known):
    return train_language_model(known)


def predict_languages(spark, texts, model):
    return collect_by_doc_id(
        identify_languages(make_texts_df(spark, texts), model), "lang_pred", "score"
    )


def test_identifies_short_unseen_texts_case_insensitively(spark, model):
    rng, languages = Random(2), list(SYLLABLES) * 25
    predictions = predict_languages(
        spark, [random_prose(rng, 6, lang).upper() for lang in languages], model
    )
    assert [lang for lang, _ in predictions] == languages
    assert all(0 < score < 1 for _, score in predictions)


def test_score_is_cosine_similarity_of_trigram_counts(spark):
    # The three inputs share all, four and none of the training text's eight trigrams, respectively.
    single_language_model = train_language_model(
        make_df(spark, [("abcd efgh", "en")], LABELLED_TEXT_SCHEMA)
    )
    scores = [
        score
        for _, score in predict_languages(
            spark, ["efgh, abcd!", "abcd wxyz", "dcba hgfe"], single_language_model
        )
    ]
    assert scores == pytest.approx([1, 0.5, 0], abs=0.07)


def test_model_is_independent_of_partitioning(known, model):
    retrained_model = train_language_model(known.repartition(5))
    assert retrained_model.languages == model.languages == sorted(SYLLABLES)
    assert np.array_equal(retrained_model.prototypes, model.prototypes)


def test_very_long_text_is_not_truncated(spark, model):
    rng = Random(3)
    ((lang, _),) = predict_languages(
        spark,
        [random_prose(rng, 60_000, "en") + random_prose(rng, 400_000, "de")],
        model,
    )
    assert lang == "de"


@pytest.mark.parametrize("slice_bytes", [7, 300, 1 << 30])
def test_query_matches_reference_for_any_slice_size(
    spark, tmp_path, monkeypatch, slice_bytes
):
    monkeypatch.setattr(batches, "SLICE_BYTES", slice_bytes)
    rng = Random(4)
    rows = [(random_prose(rng, 25, lang), lang) for lang in list(SYLLABLES) * 4] + [
        (text, "en") for text in EDGE_CASE_TEXTS
    ]
    rows += [
        (f"{random_prose(rng, 500, 'de')} {random_prose(rng, 450, 'en')}", None),
        ("1 2 3 4 5 6 7 8 9 ab 1 2 3 4", "fr"),
    ]
    documents = [(doc_id, *row, None, None) for doc_id, row in enumerate(rows)]
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(len(rows))
    ]
    training_rows = [row for row, held_out in zip(rows, is_held_out) if not held_out]
    predictions = plain.languages(training_rows, [text for text, _ in rows])
    expected = [
        (doc_id, is_held_out[doc_id], *prediction)
        for doc_id, prediction in enumerate(predictions)
    ]
    assert_same_rows(
        document_languages(spark, write_corpus(spark, tmp_path, documents=documents)),
        expected,
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, [None, "", " \n", "12 ... !? 😀"], model)
        == [("und", 0)] * 4
    )


def test_ties_empty_model_and_language_limit(spark, known):
    tied_model = train_language_model(
        make_df(spark, [("same", "b"), ("same", "a")], LABELLED_TEXT_SCHEMA)
    )
    assert predict_languages(spark, ["same"], tied_model)[0][0] == "a"
    assert predict_languages(spark, ["text"], train_language_model(known.limit(0))) == [
        ("und", 0)
    ]
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(known, max_languages=2)


def test_column_name_collisions_duplicates_and_empty_input(spark, model):
    documents_df = with_passthrough_columns(
        make_texts_df(spark, ["schung keit"] * 2), "score", "record"
    )
    first, second = identify_languages(documents_df, model).drop("doc_id").collect()
    assert first == second and (first.lang_pred, first.record) == ("de", "record")
    assert identify_languages(documents_df.limit(0), model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = dict(query_corpus(sample_dir, "SELECT doc_id, lang FROM documents"))
    rows = document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
