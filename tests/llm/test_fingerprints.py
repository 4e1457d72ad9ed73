"""Test phrase fingerprints against the exact Jaccard similarity of phrase sets."""

from random import Random

import pytest

from farelane.llm import fingerprints
from farelane.llm.fingerprints import (
    PhraseParser,
    PhraseTrie,
    compare_texts,
    fingerprint_documents,
    likeness,
    signature,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    random_prose,
    make_texts_df,
    with_passthrough_columns,
)
from tests.llm.plain import extract_phrases
from tests.odd_tables import make_df


def compute_similarities(spark, pairs, hashes):
    pairs_df = make_df(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id bigint, a string, b string",
    )
    signatures_df = pairs_df.withColumns(
        {column: signature(column, hashes) for column in "ab"}
    )
    return collect_by_doc_id(
        signatures_df.withColumn("likeness", likeness("a", "b", hashes)), "likeness"
    )


def test_each_phrase_is_the_shortest_unseen_prefix():
    assert (
        PhraseParser().parse("abababab")
        == extract_phrases("abababab")
        == ["a", "b", "ab", "aba"]
    )
    assert PhraseParser().parse("") == []


@pytest.mark.parametrize("string_chars", [0, 10**6])
def test_fingerprints_and_similarities_match_reference_with_either_dictionary(
    spark, monkeypatch, string_chars
):
    monkeypatch.setattr(fingerprints, "STRING_DICTIONARY_CHARS", string_chars)
    monkeypatch.setattr(fingerprints, "_PHRASES_AT_ONCE", 50)
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "\U0010ffff\x00" * 50,
        *(random_prose(rng, num_words) for num_words in (5, 40, 40, 900, 3000)),
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(zip(texts, texts[1:]))]
    pairs_df = with_passthrough_columns(
        make_df(spark, rows, "doc_id bigint, text string, other string"),
        "signatures",
        "near_other",
    )
    expected = [
        (
            plain.fingerprint(a),
            plain.fingerprint(b),
            plain.estimate_similarity(a, b),
            "signatures",
        )
        for _, a, b in rows
    ]
    result_df = compare_texts(pairs_df, ["other"])
    assert (
        collect_by_doc_id(
            result_df, "fingerprint", "other_fingerprint", "near_other", "signatures"
        )
        == expected
    )


def test_parses_five_million_characters_with_one_dictionary():
    text = random_prose(Random(4), 20_000) * 40
    assert len(text) > 5_000_000
    assert PhraseParser().sign(text, 128).tolist() == plain.signature(text)


def test_trie_uses_at_most_24_bytes_per_phrase():
    trie = PhraseTrie()
    assert all(
        trie.nbytes <= 24 * num_phrases
        for num_phrases, _ in enumerate(
            trie.parse(random_prose(Random(5), 5000)), start=2
        )
    )


def test_resumed_parse_matches_fresh_parse():
    rng, parser, text = Random(0), PhraseParser(), ""
    for _ in range(2000):
        text = text[: rng.randint(0, len(text))] + "".join(
            rng.choices("ab😀", k=rng.randint(0, 30))
        )
        assert (
            parser.sign(text, 1000).tolist() == PhraseParser().sign(text, 1000).tolist()
        )


def test_likeness_estimates_jaccard_similarity_of_phrase_sets(spark):
    rng = Random(1)
    text = random_prose(rng, 600)
    other = random_prose(rng, 600)
    pairs = [
        (text, text[:offset] + other[offset:]) for offset in (0, 1000, 2000, 3000)
    ] + [(text, random_prose(rng, 600, "ru"))]
    exact = [
        len({*extract_phrases(a)} & {*extract_phrases(b)})
        / len({*extract_phrases(a), *extract_phrases(b)})
        for a, b in pairs
    ]
    assert compute_similarities(spark, pairs, hashes=5000) == exact
    assert compute_similarities(spark, pairs, hashes=128) == pytest.approx(
        exact, abs=0.12
    )


def test_similarity_of_empty_texts(spark):
    assert compute_similarities(
        spark, [(None, ""), ("", "a"), ("a", "a")], hashes=128
    ) == [1, 0, 1]


def test_very_long_text_is_not_truncated(spark):
    prefix = "a" * (1 << 22)
    (similarity,) = compute_similarities(
        spark, [(prefix, prefix + random_prose(Random(2), 5000))], hashes=128
    )
    assert 0.1 < similarity < 0.6


def test_edge_case_rows(spark):
    documents_df = with_passthrough_columns(
        make_texts_df(spark, EDGE_CASE_TEXTS * 2), "signature", "fingerprint"
    )
    result_df = fingerprint_documents(documents_df)
    actual = collect_by_doc_id(result_df, "fingerprint")
    assert result_df.columns == documents_df.columns
    assert actual[:2] == ["", ""] and len(set(actual)) == len(EDGE_CASE_TEXTS) - 1
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
    assert fingerprint_documents(documents_df.limit(0)).collect() == []
