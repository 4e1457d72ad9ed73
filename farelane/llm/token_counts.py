"""Token counting with a cache keyed by content digest, so the same tokenizer never encodes a text twice.

The cache is an append-only Parquet table, partitioned by tokenizer version:

    <cache>/tokenizer=<version digest>/part-*.parquet      content digest, number of tokens

Rows are independent of each other, so an interrupted run leaves a valid cache and duplicate rows are harmless.
"""

import hashlib
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import make_sliced_udf, share
from farelane.llm.columns import unique_column_name, text_or_empty
from farelane.operators.skew import fits_broadcast, join_materialized
from farelane.storage.outputs import read_table
from farelane.storage.scratch import materialize, storing_result

PIECE_CHARS = 1 << 16

# Maximum entries and word length for each worker's in-memory cache, which limit it to about 50 MB.
_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_CHARS = 40

_CACHE_SCHEMA = "digest binary, n_tokens bigint"
# A word ends where a space or line feed follows a non-whitespace character, and starts where the previous word ended.
_WORD_END = re.compile(r"(?<=\S)[ \n]")
_WORD = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")


class JsonTokenCounter:
    """Token counter for a JSON tokenizer file from the ``tokenizers`` library.

    Attributes:
        version: a digest of the tokenizer file and the library version.
        normalises: whether the tokenizer normalises text, in which case the normal form determines the tokens.
    """

    def __init__(self, content: bytes) -> None:
        config = json.loads(content)
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.version = _compute_version_hash(
            f"tokenizers {tokenizers.__version__}", content
        )
        self.normalises = config["normalizer"] is not None
        self._verbatim = [
            token["content"] for token in added_tokens if not token["normalized"]
        ]
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._counts = _TokenCountCache(self._tokenizer)
        # The byte-level pre-tokenizer never merges a word with its trailing whitespace.
        self._stops_at_word_ends = (
            not self.normalises
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["rstrip"] or re.search(r"\s", token["content"])
                for token in added_tokens
            )
        )

    def normal_form(self, text: str) -> str:
        """Return the normalised text as a cache key.

        Special tokens are matched before normalisation, so a text that contains one is keyed verbatim.
        """
        if any(token in text for token in self._verbatim):
            return f"verbatim:{text}"
        return f"normal:{self._tokenizer.normalizer.normalize_str(text)}"

    def count(self, text: str) -> int:
        """Count the tokens in a text, word by word when that gives the same result, to bound time and memory."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if not self._stops_at_word_ends:
            return self._counts[text]
        return sum(
            sum(map(self._counts.__getitem__, _WORD.findall(chunk)))
            for chunk in _pieces(text)
        )


class _TokenCountCache(dict):
    """Maps text to its token count, computed on a miss. Only short texts are cached, and the cache clears when full."""

    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        self._tokenizer = tokenizer

    def __missing__(self, text: str) -> int:
        count = len(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        )
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(text) <= _MAX_CACHED_CHARS:
            self[text] = count
        return count


class SentencePieceTokenCounter:
    """Token counter for a ``sentencepiece`` model, with the same attributes as ``JsonTokenCounter``."""

    normalises = True

    def __init__(self, content: bytes) -> None:
        self.version = _compute_version_hash(
            f"sentencepiece {sentencepiece.__version__}", content
        )
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def normal_form(self, text: str) -> str:
        """Return the text after the tokenizer's normalisation."""
        return self._processor.normalize(text)

    def count(self, text: str) -> int:
        """Count the tokens in a text."""
        return len(self._processor.encode(text))


TokenCounter = JsonTokenCounter | SentencePieceTokenCounter


def load_token_counter(path: str) -> TokenCounter:
    """Load a token counter from a ``.json`` or ``.model`` file. Raises ``ValueError`` for any other extension."""
    counter_classes = {".json": JsonTokenCounter, ".model": SentencePieceTokenCounter}
    if Path(path).suffix not in counter_classes:
        raise ValueError(
            f"a tokenizer file must end in one of {list(counter_classes)}: {path}"
        )
    return counter_classes[Path(path).suffix](Path(path).read_bytes())


def count_tokens(
    documents: DataFrame, counter: TokenCounter, cache_dir: str
) -> DataFrame:
    """Add or replace an ``n_tokens`` column for ``text``. Cache misses are encoded and appended to ``cache_dir``.

    No special tokens, truncation or padding are applied. Special-token strings in the text follow the library's
    default handling. Texts with the same normal form share one cache entry and are encoded only once.

    Null or empty text has zero tokens, and long texts are counted in full. Other columns do not affect the count,
    duplicate rows are preserved, and empty input gives empty output.
    """
    counter_bc = share(documents.sparkSession, counter)
    key_col = unique_column_name(documents, "digest")
    keyed_df = documents.drop("n_tokens").withColumn(
        key_col, _content_digest(counter_bc, counter.normalises)
    )
    texts = keyed_df.select(
        F.col(key_col).alias("digest"), text_or_empty("text").alias("text")
    )
    counts = _get_or_compute_counts(
        texts, counter_bc, f"{cache_dir}/tokenizer={counter.version}"
    )
    # Pack the input columns into a struct so their names cannot collide with the join's temporary columns.
    packed_df = keyed_df.select(
        F.col(key_col).alias("digest"), F.struct("*").dropFields(key_col).alias("row")
    )
    return join_materialized(packed_df, counts, ["digest"]).select("row.*", "n_tokens")


def _content_digest(counter: Broadcast, normalises: bool) -> Column:
    def hash_normal_forms(texts: pa.Array) -> pa.Array:
        normal_forms = map(counter.value.normal_form, texts.to_pylist())
        return pa.array(
            [hashlib.sha256(form.encode()).digest() for form in normal_forms],
            pa.binary(),
        )

    text = text_or_empty("text")
    return (
        make_sliced_udf(hash_normal_forms, "binary")(text)
        if normalises
        else F.unhex(F.sha2(text, 256))
    )


@storing_result
def _get_or_compute_counts(
    texts: DataFrame, counter: Broadcast, folder: str
) -> DataFrame:
    """Return one count per digest. The lookup shuffles only digests; texts are rescanned only on a cache miss."""
    spark = texts.sparkSession
    digests = materialize(texts.select("digest").distinct())
    misses = materialize(
        digests.join(read_table(spark, folder, _CACHE_SCHEMA), "digest", "left_anti")
    )

    def count_batch_tokens(batch: pa.Array) -> pa.Array:
        return pa.array(map(counter.value.count, batch.to_pylist()), pa.int64())

    if not misses.isEmpty():
        n_tokens = make_sliced_udf(count_batch_tokens, "bigint")(F.col("text")).alias(
            "n_tokens"
        )
        _deduplicate_uncached_texts(texts, misses).select(
            "digest", n_tokens
        ).write.mode("append").parquet(folder)
    return (
        read_table(spark, folder, _CACHE_SCHEMA)
        .join(digests, "digest", "left_semi")
        .dropDuplicates(["digest"])
    )


def _deduplicate_uncached_texts(texts: DataFrame, misses: DataFrame) -> DataFrame:
    """Return one text per uncached digest.

    Duplicates are combined map-side before the only shuffle, which avoids skew. If the misses are small enough to
    broadcast, only their texts are shuffled.
    """
    if fits_broadcast(misses):
        return texts.join(F.broadcast(misses), "digest", "left_semi").dropDuplicates(
            ["digest"]
        )
    return texts.dropDuplicates(["digest"]).join(misses.hint("merge"), "digest")


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while word_end := _WORD_END.search(text, start + PIECE_CHARS):
        yield text[start : word_end.start()]
        start = word_end.start()
    yield text[start:]


def _compute_version_hash(library: str, content: bytes) -> str:
    return hashlib.sha256(f"{library}\n".encode() + content).hexdigest()
