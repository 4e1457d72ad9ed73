"""Tests that compare cached token counts with the reference tokenizer libraries."""

import json
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from farelane.llm import token_counts
from farelane.llm.bpe.vocabulary import get_tokenizer_path
from farelane.llm.queries import COUNTING_TOKENIZER, document_token_counts
from farelane.llm.token_counts import count_tokens, load_token_counter
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_corpus,
    collect_by_doc_id,
    random_prose,
    make_texts_df,
    with_passthrough_columns,
    write_corpus,
)

SPECIAL_TEXTS = [
    "a<|endoftext|>b",
    "a<|ENDOFTEXT|>b",
    "<s> x </s>",
    "J̌",
    "ǰ",
    "a b",
    "A \n b",
    "a▁b",
]


def reference_token_counts(name, texts):
    texts, path = [text or "" for text in texts], get_tokenizer_path(name)
    if name.endswith(".model"):
        return [
            len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts)
        ]
    return [
        len(encoded.ids)
        for encoded in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def compute_token_counts(spark, texts, counter, cache_dir):
    return collect_by_doc_id(
        count_tokens(
            make_texts_df(spark, texts).repartition(3), counter, str(cache_dir)
        ),
        "n_tokens",
    )


@pytest.fixture(scope="module")
def counter():
    return load_token_counter(get_tokenizer_path(COUNTING_TOKENIZER))


@pytest.mark.parametrize(
    ("name", "entries"),
    [("byte_bpe_50k.json", 17), ("word_bpe_49k.json", 14), ("piece_bpe_32k.model", 16)],
)
def test_edge_case_and_long_text_counts_match_reference(spark, tmp_path, name, entries):
    # Of the 17 distinct texts, three are whitespace-only and three can normalize to "a b", depending on the tokenizer.
    texts = [
        *EDGE_CASE_TEXTS,
        *SPECIAL_TEXTS,
        random_prose(Random(1), 60_000, "de"),
    ] * 2
    assert compute_token_counts(
        spark, texts, load_token_counter(get_tokenizer_path(name)), tmp_path
    ) == reference_token_counts(name, texts)
    assert spark.read.parquet(str(tmp_path)).count() == entries


def test_chunking_text_preserves_token_counts(counter, monkeypatch):
    monkeypatch.setattr(token_counts, "PIECE_CHARS", 1)
    rng = Random(2)
    fragments = [*"  \n\n\t\r\x1c\x85\xa0᠎ '.1é中", "s", "ll", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    assert [counter.count(text) for text in texts] == reference_token_counts(
        COUNTING_TOKENIZER, texts
    )


@pytest.mark.parametrize("limit", [1, 1000])
def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, counter, limit_groups, limit
):
    def count_cache_entries():
        return spark.read.parquet(str(tmp_path)).count()

    limit_groups(limit)
    assert compute_token_counts(
        spark, ["one"] * 30 + ["one two", None, ""], counter, tmp_path
    ) == [1] * 30 + [2, 0, 0]
    assert count_cache_entries() == 3
    assert compute_token_counts(
        spark, ["one two three", "one", "a b c d", "one two three"], counter, tmp_path
    ) == [3, 1, 4, 3]
    assert count_cache_entries() == 5

    cache_files = sorted(tmp_path.rglob("*"))
    assert compute_token_counts(spark, ["one two", "a b c d"], counter, tmp_path) == [
        2,
        4,
    ]
    assert sorted(tmp_path.rglob("*")) == cache_files


def test_cache_hit_tolerates_duplicate_entries(spark, tmp_path, counter):
    compute_token_counts(spark, ["one"], counter, tmp_path / "true")
    # Use a fake count so that the result can only come from the cache, not the tokenizer.
    fake_cache_df = spark.read.parquet(str(tmp_path / "true")).selectExpr(
        "tokenizer", "digest", "99L AS n_tokens"
    )
    fake_cache_df.union(fake_cache_df).write.partitionBy("tokenizer").parquet(
        str(tmp_path / "forged")
    )
    assert compute_token_counts(
        spark, ["one", "two"], counter, tmp_path / "forged"
    ) == [99, 1]


def test_modified_tokenizer_is_cached_separately_without_truncation_or_padding(
    spark, tmp_path, counter
):
    modified_tokenizer = Tokenizer.from_file(get_tokenizer_path(COUNTING_TOKENIZER))
    modified_tokenizer.enable_truncation(2)
    modified_tokenizer.enable_padding(length=50)
    config = json.loads(modified_tokenizer.to_str())
    config["model"]["merges"] = []
    Path(tmp_path, COUNTING_TOKENIZER).write_text(json.dumps(config))
    no_merges_counter = load_token_counter(str(tmp_path / COUNTING_TOKENIZER))
    assert [
        compute_token_counts(spark, ["hello"], token_counter, tmp_path / "cache")
        for token_counter in (counter, no_merges_counter)
    ] == [[1], [5]]
    with pytest.raises(ValueError, match="must end in"):
        load_token_counter("ranks.tiktoken")


def test_handles_column_name_collisions_and_empty_input(
    spark, tmp_path, counter, limit_groups
):
    limit_groups(1)
    colliding_columns = ("digest", "row", "group_rows", "_chunk")
    documents_df = with_passthrough_columns(
        make_texts_df(spark, ["one", "one", "one two"]), "n_tokens", *colliding_columns
    )
    expected = [
        (*row, *colliding_columns, "odd.name", len(row[1].split()))
        for row in enumerate(["one", "one", "one two"])
    ]
    assert_same_rows(count_tokens(documents_df, counter, str(tmp_path)), expected)
    assert (
        count_tokens(documents_df.limit(0), counter, str(tmp_path / "unused")).collect()
        == []
    )


def test_flags_only_documents_over_512_tokens(spark, tmp_path):
    rows = [(1, " a" * 512), (1, " a" * 513), (None, None), (2, "é")]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    expected = [
        (1, 1024, 512, False),
        (1, 1026, 513, True),
        (None, 0, 0, False),
        (2, 2, 1, False),
    ]
    assert_same_rows(document_token_counts(spark, corpus_dir), expected)


def test_sample_data_matches_reference(spark, sample_dir):
    ids, texts = zip(*query_corpus(sample_dir, "SELECT doc_id, text FROM documents"))
    counts = reference_token_counts(COUNTING_TOKENIZER, texts)
    expected = [
        (doc_id, len(text.encode()), n, n > 512)
        for doc_id, text, n in zip(ids, texts, counts)
    ]
    assert_same_rows(document_token_counts(spark, sample_dir), expected)
