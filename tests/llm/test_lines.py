"""Test line-level deduplication against hand-computed results and SQL."""

from random import Random

from farelane.llm.lines import drop_repeated_lines, build_keep_bitmaps
from farelane.llm.queries import BOILERPLATE_LINES_SQL, boilerplate_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_corpus,
    collect_by_doc_id,
    make_documents_df,
    make_texts_df,
    with_passthrough_columns,
    write_corpus,
)

TEXTS = ["one\nMenu\n\nmenu\nÉ", " MENU\t\ntwo\n\né\ntwo", "menu"]


def test_keeps_only_first_occurrence(spark):
    cleaned_df = drop_repeated_lines(make_texts_df(spark, TEXTS))
    assert_same_rows(
        cleaned_df,
        [(0, "one\nMenu\n\nÉ", 5, 1), (1, "two\n\né\ntwo", 5, 1), (2, "", 1, 1)],
    )


def test_bitmaps_run_length_encode_kept_lines(spark):
    runs_per_document = collect_by_doc_id(
        build_keep_bitmaps(make_texts_df(spark, TEXTS), keep_first=False), "keep_runs"
    )
    assert [[tuple(run) for run in runs] for runs in runs_per_document] == [
        [(0, 1), (2, 1), (4, 1)],
        [(1, 4)],
        [],
    ]


def test_respects_min_documents_and_min_chars(spark):
    documents_df = make_texts_df(spark, TEXTS)
    assert collect_by_doc_id(
        drop_repeated_lines(documents_df, min_documents=3, keep_first=False),
        "n_dropped",
    ) == [2, 1, 1]
    assert (
        collect_by_doc_id(
            drop_repeated_lines(documents_df, min_documents=4, keep_first=False), "text"
        )
        == TEXTS
    )
    assert (
        collect_by_doc_id(drop_repeated_lines(documents_df, min_chars=5), "text")
        == TEXTS
    )


def test_duplicate_rows_count_as_one_document_and_colliding_columns_are_preserved(
    spark,
):
    rows = [
        (1, "same"),
        (1, "same"),
        (2, "a\nb"),
        (2, "b\nc"),
        (None, None),
        (None, "c"),
    ]
    documents_df = with_passthrough_columns(
        make_documents_df(spark, rows), "key", "lines", "verdict", "n_lines"
    )
    cleaned_df = drop_repeated_lines(documents_df, keep_first=False)
    assert cleaned_df.columns == [*documents_df.columns, "n_dropped"]
    expected = [
        (1, "same", 1),
        (1, "same", 1),
        (2, "a", 2),
        (2, "", 2),
        (None, "", 1),
        (None, "", 1),
    ]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "lines"),
        [(*row, "lines") for row in expected],
    )
    assert drop_repeated_lines(documents_df.limit(0)).collect() == []


def test_handles_document_with_many_lines(spark):
    unique_lines = [str(index) for index in range(100_000)]
    cleaned_df = drop_repeated_lines(
        make_texts_df(spark, ["\nad\n".join(unique_lines), "ad"]), keep_first=False
    )
    assert collect_by_doc_id(cleaned_df, "text") == ["\n".join(unique_lines), ""]


def test_hot_key_and_edge_cases_match_sql_without_broadcast(
    spark, tmp_path, limit_groups
):
    rng = Random(1)
    lines = [
        "hot",
        " HOT\r",
        "",
        "\x0b",
        "\xa0hot",
        "Ä",
        "ä",
        "İ",
        "i̇",
        *map(str, range(70)),
    ]
    rows = [
        (doc_id, "\n".join(["hot", *rng.choices(lines, k=5)])) for doc_id in range(150)
    ]
    rows += [*rows[:3], *((None, text) for text in EDGE_CASE_TEXTS)]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    limit_groups(20)
    assert_same_rows(
        boilerplate_lines(spark, corpus_dir),
        query_corpus(corpus_dir, BOILERPLATE_LINES_SQL),
    )


def test_sample_data_matches_sql(spark, sample_dir):
    assert_same_rows(
        boilerplate_lines(spark, sample_dir),
        query_corpus(sample_dir, BOILERPLATE_LINES_SQL),
    )
