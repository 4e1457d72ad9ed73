"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram is encoded by rotating its three letter vectors
by position and multiplying them elementwise. A text vector is the bundle (sum) of its trigram vectors, and a
language prototype is the bundle of its texts. The prediction is the language with the highest cosine similarity.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import (
    Ragged,
    code_points,
    make_sliced_udf,
    share,
    slices,
    iter_text_chunks,
)
from farelane.llm.columns import text_or_empty, with_struct_fields
from farelane.llm.hashing import splitmix64

UNDETERMINED = "und"
DIMENSIONS = 2048

_TRIGRAM_BATCH_SIZE = 512
# A trigram is encoded as a three-digit integer in this base, with one code point per digit.
_NUM_CODE_POINTS = 0x110000


class LanguageModel(NamedTuple):
    """Language names in ascending order, with a unit-length prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


def train_language_model(
    documents: DataFrame, max_languages: int = 1000
) -> LanguageModel:
    """Train one prototype per ``lang`` from the full ``text`` of its rows, in a single pass.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Tasks emit
    one integer vector per language, so the model does not depend on the partitioning.

    Raises:
        ValueError: if there are more than ``max_languages`` languages. The limit bounds the model size.
    """
    labelled_df = documents.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), text_or_empty("text")
    )
    if labelled_df.select("lang").distinct().count() > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    bundles = labelled_df.mapInArrow(
        _bundle_by_language, "lang string, bundle array<bigint>"
    )
    exploded_df = bundles.select(
        "lang", F.posexplode("bundle").alias("dimension", "value")
    )
    sums = (
        exploded_df.groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    sums = sums.sort_by([("lang", "ascending"), ("dimension", "ascending")])
    prototypes = sums["value"].to_numpy().reshape(-1, DIMENSIONS).astype(float)
    return LanguageModel(
        sums["lang"][::DIMENSIONS].to_pylist(), _normalize_rows(prototypes)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the predicted language of ``text``, and ``score``, its cosine similarity (0 to 1).

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Ties
    go to the language that sorts first. Long texts are scored in full, just like short ones. Rows are scored
    independently, so duplicates are kept and empty input gives empty output. Existing output columns are replaced.
    """
    model_broadcast = share(documents.sparkSession, model)

    def predict_languages(texts: pa.Array) -> pa.Array:
        languages, prototypes = model_broadcast.value
        bundles = _bundle_texts(texts, np.eye(len(texts)))
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if languages:
            has_letters = bundles.any(axis=1)
            cosines = np.einsum(
                "td,ld->tl", _normalize_rows(bundles[has_letters]), prototypes
            )
            labels[has_letters] = np.array(languages, object)[cosines.argmax(axis=1)]
            scores[has_letters] = cosines.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    predict_udf = make_sliced_udf(predict_languages, "lang_pred string, score double")
    return with_struct_fields(documents, predict_udf(text_or_empty("text")))


def _bundle_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages, texts = batch.columns
        for rows in slices(texts):
            encoded = languages[rows].dictionary_encode()
            membership = np.eye(len(encoded.dictionary))[:, encoded.indices.to_numpy()]
            for language, bundle in zip(
                encoded.dictionary.to_pylist(), _bundle_texts(texts[rows], membership)
            ):
                totals[language] = totals.get(language, 0) + bundle.astype(np.int64)
    for language, bundle in totals.items():
        if bundle.any():
            yield pa.record_batch({"lang": [language], "bundle": [bundle]})


def _bundle_texts(texts: pa.Array, membership: np.ndarray) -> np.ndarray:
    """Return one bundle per row of ``membership``, an indicator matrix that selects the texts to sum."""
    trigrams, counts = reduce(
        _merge_trigram_counts,
        (_count_trigrams(code_points(chunk)) for chunk in iter_text_chunks(texts)),
    )
    # Square-root scaling stops a few frequent words from dominating. Integer weights keep the sums exact.
    weights = membership.astype(np.float32) @ np.rint(np.sqrt(counts, dtype=np.float32))
    alphabet, indexes = np.unique(
        np.unravel_index(trigrams, [_NUM_CODE_POINTS] * 3), return_inverse=True
    )
    letter_vectors = _build_letter_vectors(alphabet)
    letter_indexes = indexes.reshape(3, len(trigrams))
    rotated = [np.roll(letter_vectors, shift, axis=1) for shift in (2, 1, 0)]
    negative_weights = np.zeros((len(membership), DIMENSIONS))
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        batch_slice = slice(start, start + _TRIGRAM_BATCH_SIZE)
        first, second, third = (
            vectors[codes]
            for vectors, codes in zip(rotated, letter_indexes[:, batch_slice])
        )
        negative_weights += weights[:, batch_slice] @ np.unpackbits(
            first ^ second ^ third, axis=1
        ).astype(np.float32)
    return weights.sum(axis=1, keepdims=True, dtype=float) - 2 * negative_weights


def _merge_trigram_counts(
    *parts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the per-chunk trigram counts of one long text. Chunks split between words, so no trigram spans two."""
    trigrams, counts = map(np.hstack, zip(*parts))
    distinct, inverse = np.unique(trigrams, return_inverse=True)
    return distinct, np.bincount(inverse, counts[0], len(distinct))[None]


def _build_letter_vectors(alphabet: np.ndarray) -> np.ndarray:
    """Return a bit-packed vector per letter. A set bit represents -1, so XOR is elementwise multiplication."""
    num_words = DIMENSIONS // 64
    return (
        splitmix64(
            (alphabet[:, None] * num_words + np.arange(num_words)).astype(np.uint64)
        )
        .astype("<u8")
        .view(np.uint8)
    )


def _count_trigrams(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct lowercase trigrams and their counts per text.

    Each letter is the middle of one trigram. Code 0 represents non-letters and text boundaries.
    """
    distinct_codes = np.flatnonzero(np.bincount(texts.values, minlength=1))
    lowercase_lookup = np.zeros(distinct_codes.max(initial=0) + 1, np.int64)
    lowercase_lookup[distinct_codes] = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, distinct_codes)
    ]

    middle = lowercase_lookup[texts.values]
    before = np.concatenate([[0], middle])
    after = np.concatenate([middle, [0]])
    before[texts.bounds] = after[texts.bounds] = 0
    is_letter = middle > 0
    encoded = pa.array(
        ((before[:-1] * _NUM_CODE_POINTS + middle) * _NUM_CODE_POINTS + after[1:])[
            is_letter
        ]
    ).dictionary_encode()
    shape = (len(texts.bounds) - 1, len(encoded.dictionary))
    flat_indexes = texts.owners()[is_letter] * shape[1] + encoded.indices.to_numpy()
    return encoded.dictionary.to_numpy(), np.bincount(
        flat_indexes, minlength=shape[0] * shape[1]
    ).reshape(shape)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
