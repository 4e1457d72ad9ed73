"""End-to-end pipeline tests on a synthetic corpus, plus empty-input tests for every query."""

from collections import Counter
from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import STAGES, run
from farelane.llm import queries
from farelane.llm.bpe.vocabulary import get_tokenizer_path
from farelane.llm.tables import SCHEMAS, load_table
from farelane.storage.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import random_prose, with_passthrough_columns, write_corpus

CLEAN = range(60)
JUNK = range(100, 120)
COPIES = range(200, 210)
PASSTHROUGH_COLUMNS = ("score", "n_lines", "row", "key", "token_ids")
BOILERPLATE_NOTICE = "thering edon the whouly"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = Random(1)
    texts = {
        doc_id: random_prose(rng, 120) + f"\n{BOILERPLATE_NOTICE}" * (doc_id % 2)
        for doc_id in CLEAN
    }
    # Synthetic data: all-caps text as junk, plus duplicates with and without extra words.
    texts |= {
        doc_id: random_prose(rng, 120).upper().replace(" ", "!! ") for doc_id in JUNK
    }
    texts |= {doc_id: "ou " * (doc_id % 3) + texts[doc_id - 200] for doc_id in COPIES}
    rows = [
        (doc_id, text, "en", "b" if doc_id % 4 == 0 else "a", len(text))
        for doc_id, text in texts.items()
    ]
    rows += [rows[0], (300, None, None, None, None), (301, "", "en", "a", 0)]
    rows += [(None, random_prose(rng, 120), None, "b", None)]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in [*CLEAN[::2], *JUNK[::2]]]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
    )


@pytest.fixture(scope="module")
def results(spark, folder):
    """Return the input and each stage's output. The input has extra columns whose names collide with operator columns."""
    dfs = [
        with_passthrough_columns(
            load_table(spark, folder, "documents"), *PASSTHROUGH_COLUMNS
        )
    ]
    for _, stage in STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], folder)))
    return dfs


def ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_stages_preserve_schema_and_passthrough_values(results):
    for df in results[1:-1]:
        assert df.dtypes == results[0].dtypes
        assert_same_rows(
            df.select(*PASSTHROUGH_COLUMNS).distinct(), [PASSTHROUGH_COLUMNS]
        )


def test_quality_filter_removes_only_junk(results):
    assert ids(results[0]) - ids(results[1]) == Counter(JUNK)


def test_removes_boilerplate_line_from_every_document(results):
    expected = [
        (row.doc_id, (row.text or "").removesuffix(f"\n{BOILERPLATE_NOTICE}"))
        for row in results[1].collect()
    ]
    assert_same_rows(
        results[2].select("doc_id", "text", "n_chars"),
        [(*row, len(row[1])) for row in expected],
    )


def test_deduplication_keeps_one_document_per_group(results):
    assert ids(results[3]) == Counter([*CLEAN, 300, 301, None])


def test_mix_matches_source_weights(results):
    word_counts = Counter()
    for row in results[4].collect():
        word_counts[row.source] += len(row.text.split())
    assert word_counts == pytest.approx(
        {"a": 61 * 120 / 3, "b": 2 * 61 * 120 / 3}, rel=0.1
    )
    assert max(ids(results[4]).values()) == 3


def test_run_tokenizes_every_mixed_row(spark, folder, results):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    expected = [
        (row.doc_id, tokenizer.encode(row.text, add_special_tokens=False).ids)
        for row in results[4].collect()
    ]
    assert_same_rows(results[5].select("doc_id", "token_ids"), expected)
    assert_same_rows(run(spark, folder), results[5])


def test_quality_threshold_is_inclusive(spark, folder, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "train_quality_model", lambda *_: None)
    monkeypatch.setattr(
        corpus_pipeline,
        "score_quality",
        lambda df, _: df.withColumn("score", df.doc_id / 10),
    )
    documents_df = load_table(spark, folder, "documents").filter("doc_id IN (2, 3, 4)")
    assert ids(
        corpus_pipeline.keep_good_documents(spark, documents_df, folder)
    ) == Counter([3, 4])


def test_stages_do_not_truncate_very_long_texts(spark, tmp_path):
    rng = Random(2)
    prefix, body, other_body = (random_prose(rng, 50_000) for _ in range(3))
    # Synthetic data: all-caps text as junk. The long texts share a long prefix and differ only after it.
    junk = {
        doc_id: random_prose(rng, 120).upper().replace(" ", "!! ") for doc_id in JUNK
    }
    texts = {
        doc_id: f"{random_prose(rng, 120)}\n{BOILERPLATE_NOTICE}"
        for doc_id in range(20)
    } | junk
    texts |= {
        50: f"{prefix} {body}\n{BOILERPLATE_NOTICE}",
        51: f"{prefix} {body} ou",
        52: f"{prefix} {other_body}",
    }
    texts[53] = prefix + "".join(junk.values()) * 100
    rows = [(doc_id, text, "en", "a", len(text)) for doc_id, text in texts.items()]
    labels = [(doc_id, int(doc_id not in junk)) for doc_id in [*range(20), *junk]]
    result_df = run(
        spark, write_corpus(spark, tmp_path, documents=rows, labels=labels)
    ).filter("doc_id >= 20")

    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    expected_texts = {50: f"{prefix} {body}", 52: texts[52]}
    expected = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in expected_texts.items()
    ]
    assert_same_rows(result_df.select("doc_id", "token_ids"), expected)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.page_main_text,
        queries.token_round_trip,
        queries.quality_scores,
        queries.document_languages,
        queries.personal_data_spans,
        queries.nearest_embeddings,
        queries.boilerplate_lines,
        queries.near_duplicate_classes,
        queries.source_mix_usage,
        queries.whitened_components,
        queries.document_token_counts,
        queries.embedding_codes,
        run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
