"""Tests for the streaming BPE encoder and decoder, using the tokenizers library as the reference."""

import hashlib
import json
import struct
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from farelane.llm.bpe.decoder import StreamDecoder, build_decoding_rules
from farelane.llm.bpe.documents import decode_documents, encode_documents
from farelane.llm.bpe.encoder import StreamEncoder
from farelane.llm.bpe.vocabulary import Vocabulary, get_tokenizer_path
from farelane.llm.queries import token_round_trip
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
from tests.odd_tables import make_df

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"

# Synthetic fragments that interact during normalisation, pre-tokenisation and merging.
FRAGMENTS = [
    *"a th e ' s 'll 're İ Σ ß 1 22 ! <|endoftext|> <|startoftext|> <| </w> 中 😀".split(),
    *" \n\xa0\x85\x1c\x00̣́한Ᲊ᷹\U00016ea0\U000323b0",
]


@pytest.fixture(scope="module", params=[WORDS, BYTES])
def tokenizers(request):
    return Vocabulary(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


def unpack_token_ids(chunks):
    return np.frombuffer(b"".join(chunks), "<u4").tolist()


def encode_in_chunks(encoder, text, chunk_size):
    return unpack_token_ids(
        [
            *(
                encoder.feed(text[offset : offset + chunk_size])
                for offset in range(0, len(text), chunk_size)
            ),
            encoder.finish(),
        ]
    )


def write_modified_model(tmp_path, **model):
    config = json.loads(Path(get_tokenizer_path(BYTES)).read_text(encoding="utf-8"))
    config |= {"added_tokens": [], "model": config["model"] | model}
    (tmp_path / "changed.json").write_text(json.dumps(config))
    return str(tmp_path / "changed.json")


def test_encode_and_decode_match_reference_for_any_chunk_size(tokenizers):
    vocabulary, reference = tokenizers
    encoder = StreamEncoder(vocabulary)
    decoder = StreamDecoder(build_decoding_rules(vocabulary))
    rng = Random(1)
    for _ in range(400):
        run_lengths = rng.choices([1, 2, 7, 500], [20, 4, 2, 1], k=rng.randint(0, 20))
        text = "".join(rng.choice(FRAGMENTS) * run_length for run_length in run_lengths)
        ids = reference.encode(text, add_special_tokens=False).ids
        assert (
            unpack_token_ids(encoder.encode(text))
            == encode_in_chunks(encoder, text, rng.choice([1, 3, 50]))
            == ids
        )
        decoded = (
            "".join(decoder.feed([token_id]) for token_id in ids) + decoder.finish()
        )
        assert decoded == reference.decode(ids, skip_special_tokens=False)


def test_encodes_very_long_word_in_constant_memory(tokenizers):
    vocabulary, reference = tokenizers
    encoder = StreamEncoder(vocabulary)
    word = random_prose(Random(2), 8000).replace(" ", "")
    chunks = []
    for offset in range(0, len(word), 100):
        chunks.append(encoder.feed(word[offset : offset + 100]))
        assert encoder.held < 3 * vocabulary.lookahead + 30
    assert (
        unpack_token_ids([*chunks, encoder.finish()])
        == reference.encode(word, add_special_tokens=False).ids
    )


def test_lookahead_covers_chained_merges(tmp_path):
    letters = "abcdefghij"
    merges = [[left, right] for left, right in zip(letters, letters[1:])][::-1]
    base_vocab = {
        token: token_id
        for token_id, token in Vocabulary(get_tokenizer_path(BYTES)).spellings.items()
        if len(token) == 1
    }
    ids = base_vocab | {
        left + right: 256 + rank for rank, (left, right) in enumerate(merges)
    }
    vocabulary = Vocabulary(write_modified_model(tmp_path, vocab=ids, merges=merges))

    # The tenth letter determines whether the first letter is merged.
    first_tokens = [
        vocabulary.transduce(letters[:length].encode(), is_complete=True)[0][0]
        for length in (9, 10)
    ]
    assert first_tokens == [ids["a"], ids["ab"]]
    assert vocabulary.lookahead == 10


@pytest.mark.parametrize(
    "change", [{"dropout": 0.1}, {"merges": [["th", "e"], ["t", "h"]]}]
)
def test_rejects_non_streamable_tokenizer_files(tmp_path, change):
    with pytest.raises(ValueError):
        Vocabulary(write_modified_model(tmp_path, **change))


def test_decoder_buffers_incomplete_utf8_sequence():
    vocabulary = Vocabulary(get_tokenizer_path(BYTES))
    *prefix_ids, last_id = unpack_token_ids(StreamEncoder(vocabulary).encode("😀"))
    decoder = StreamDecoder(build_decoding_rules(vocabulary))
    assert [
        decoder.feed(prefix_ids),
        decoder.feed([last_id]),
        decoder.feed(prefix_ids),
    ] == ["", "😀", ""]
    assert decoder.finish() == "�"


def test_round_trips_edge_case_and_very_long_texts(spark):
    vocabulary = Vocabulary(get_tokenizer_path(BYTES))
    texts = [*EDGE_CASE_TEXTS, random_prose(Random(3), 80_000, "ru"), "ab" * 20_000]
    documents_df = with_passthrough_columns(
        make_texts_df(spark, texts), "token_ids", "token_bytes", "decoded"
    )
    decoded_df = decode_documents(
        encode_documents(documents_df, vocabulary), vocabulary
    )
    assert decoded_df.columns == documents_df.columns
    assert collect_by_doc_id(decoded_df, "decoded") == [text or "" for text in texts]


def test_readable_decoding_skips_unknown_and_null_ids(spark):
    vocabulary = Vocabulary(get_tokenizer_path(WORDS))
    ids = unpack_token_ids(StreamEncoder(vocabulary).encode("Grüße,  WELT"))
    token_ids_df = make_df(
        spark,
        [(0, None), (1, []), (2, [None, *ids, 10**6, -5])],
        "doc_id bigint, token_ids array<int>",
    )
    assert collect_by_doc_id(
        decode_documents(token_ids_df, vocabulary, readable=True), "decoded"
    ) == ["", "", "grüße , welt"]


def test_digests_match_reference(spark, sample_dir, tmp_path):
    reference = Tokenizer.from_file(get_tokenizer_path(WORDS))
    rows = query_corpus(sample_dir, "SELECT doc_id, text FROM documents") + [
        (None, text) for text in EDGE_CASE_TEXTS * 2
    ]
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    data_dir = write_corpus(
        spark, tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    assert_same_rows(token_round_trip(spark, data_dir), expected)
