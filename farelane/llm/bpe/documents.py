"""Encode and decode DataFrames of documents without a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import Ragged, make_sliced_udf, share
from farelane.llm.bpe.decoder import DecodingRules, StreamDecoder, build_decoding_rules
from farelane.llm.bpe.encoder import StreamEncoder
from farelane.llm.bpe.vocabulary import Vocabulary
from farelane.llm.columns import text_or_empty, with_struct_fields

_CHUNK_TOKENS = 1 << 14
_NO_TOKEN = -1


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, and_decode: bool = False
) -> DataFrame:
    """Tokenize each row's ``text``, adding ``token_ids`` and a packed copy for data loaders, ``token_bytes``.

    Packed tokens are little-endian unsigned 32-bit integers. ``and_decode`` also adds the ``decoded`` column of
    ``decode_documents``, avoiding the memory cost of a second Python worker per task. Existing columns with these
    names are replaced.

    No tokens are inserted, truncated or padded; a special token's string in the text is encoded as that token. Null
    or empty text yields no tokens. Rows are processed independently, so duplicates are kept and empty input gives
    empty output.
    """
    broadcast = share(
        documents.sparkSession,
        (StreamEncoder(vocabulary), build_decoding_rules(vocabulary)),
    )

    def encode(texts: pa.Array) -> pa.Array:
        encoder, rules = broadcast.value
        rows = [
            np.frombuffer(b"".join(encoder.encode(text)), "<i4")
            for text in texts.to_pylist()
        ]
        tokens = Ragged.of_rows(rows, np.int32)
        results = {"token_ids": tokens.to_lists(), "token_bytes": tokens.to_binaries()}
        if and_decode:
            results["decoded"] = _decode_rows(rows, rules)
        return pa.StructArray.from_arrays(list(results.values()), list(results))

    result_schema = "token_ids array<int>, token_bytes binary" + (
        ", decoded string" if and_decode else ""
    )
    return with_struct_fields(
        documents, make_sliced_udf(encode, result_schema)(text_or_empty("text"))
    )


def decode_documents(
    documents: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Add or replace ``decoded`` with the text of each row's ``token_ids``; see ``build_decoding_rules``.

    A null or empty list decodes to an empty string, and null or unknown ids are skipped.
    """
    broadcast = share(
        documents.sparkSession, build_decoding_rules(vocabulary, readable)
    )

    def decode(token_lists: pa.Array) -> pa.Array:
        tokens = token_lists.flatten().fill_null(_NO_TOKEN).to_numpy()
        offsets = token_lists.offsets.to_numpy()
        return _decode_rows(
            np.split(tokens, offsets[1:-1] - offsets[0]), broadcast.value
        )

    token_ids = F.coalesce("token_ids", F.array().cast("array<int>"))
    return documents.withColumn("decoded", make_sliced_udf(decode, "string")(token_ids))


def _decode_rows(rows: list[np.ndarray], rules: DecodingRules) -> pa.Array:
    decoder, texts = StreamDecoder(rules), []
    for tokens in rows:
        chunks = (
            tokens[start : start + _CHUNK_TOKENS].tolist()
            for start in range(0, len(tokens), _CHUNK_TOKENS)
        )
        texts.append("".join([*map(decoder.feed, chunks), decoder.finish()]))
    return pa.array(texts, pa.string())
