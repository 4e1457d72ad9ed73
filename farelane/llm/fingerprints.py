"""Text fingerprints for estimating compression-based similarity.

A text is parsed into Lempel-Ziv phrases, each the shortest prefix of the remaining text that is not yet in the
dictionary. The k smallest phrase hashes form its bottom-k MinHash signature, and two signatures estimate the
Jaccard similarity of the phrase sets (Raff and Nicholas, "Lempel-Ziv Jaccard Distance", 2017).
"""

from array import array
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import Ragged, make_sliced_udf
from farelane.llm.columns import unique_column_name, text_or_empty
from farelane.llm.hashing import splitmix64, sorted_distinct

SIGNATURE_HASHES = 128

# Texts up to this length store their phrases as strings, which is fastest. Longer texts use a trie, which takes
# a fifth of the memory. Both paths build a single dictionary per text and produce the same signature.
STRING_DICTIONARY_CHARS = 1 << 21

_PHRASES_AT_ONCE = 1 << 15
_CODE_POINT_BITS = 21


def fingerprint_documents(
    documents: DataFrame, hashes: int = SIGNATURE_HASHES
) -> DataFrame:
    """Add a ``signature`` column computed from the full ``text``, and its string form as ``fingerprint``.

    Identical texts have identical fingerprints, and a null or empty text has an empty fingerprint. Very long texts
    are parsed in full with a single dictionary. Rows are processed independently, so duplicates are preserved and
    empty input produces empty output. Existing columns with either name are replaced.
    """
    signature_df = documents.withColumn("signature", signature("text", hashes))
    return signature_df.withColumn(
        "fingerprint", format_fingerprint(F.col("signature"))
    )


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], hashes: int = SIGNATURE_HASHES
) -> DataFrame:
    """Add the ``fingerprint`` of the ``text`` column and its similarity to each column in ``other_cols``.

    Each compared column adds ``<name>_fingerprint`` and ``near_<name>``. Edge cases are handled as in
    ``fingerprint_documents``.
    """
    temp_col = unique_column_name(df, "signatures")
    text_sig = F.col(temp_col)[0]
    new_cols = {"fingerprint": format_fingerprint(text_sig)}
    for index, name in enumerate(other_cols, start=1):
        other_sig = F.col(temp_col)[index]
        new_cols |= {
            f"{name}_fingerprint": format_fingerprint(other_sig),
            f"near_{name}": likeness(text_sig, other_sig, hashes),
        }
    return (
        df.withColumn(temp_col, signatures(["text", *other_cols], hashes))
        .withColumns(new_cols)
        .drop(temp_col)
    )


def signature(text: Column | str, hashes: int = SIGNATURE_HASHES) -> Column:
    """Return up to ``hashes`` of the smallest 31-bit hashes of a text's phrases, in ascending order."""
    return signatures([text], hashes)[0]


def signatures(texts: Sequence[Column | str], hashes: int = SIGNATURE_HASHES) -> Column:
    """Return an array column with the ``signature`` of each text column.

    Texts repeated in nearby rows, and prefixes shared between texts, are parsed only once.
    """
    num_cols, cache = len(texts), {}

    def compute_signatures(batch: pa.Array) -> pa.Array:
        values = [
            text
            for row in zip(*(column.to_pylist() for column in batch.flatten()))
            for text in row
        ]
        parser = PhraseParser()
        # Sort so that texts with a common prefix are adjacent and the parser can reuse its state.
        sig_by_text = {
            text: cache[text] if text in cache else parser.sign(text, hashes)
            for text in sorted(set(values))
        }
        cache.clear()
        cache.update(sig_by_text)
        sig_lists = Ragged.of_rows(
            [sig_by_text[text] for text in values], np.int32
        ).to_lists()
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * num_cols, sig_lists
        )

    return make_sliced_udf(compute_signatures, "array<array<int>>")(
        F.struct(*map(text_or_empty, texts))
    )


def format_fingerprint(hashes: Column) -> Column:
    """Format a signature as a hyphen-separated string of hashes."""
    return F.array_join(hashes.cast("array<string>"), "-")


def likeness(
    first: Column | str, second: Column | str, hashes: int = SIGNATURE_HASHES
) -> Column:
    """Estimate Jaccard similarity from two bottom-k signatures, from 0 to 1. Two empty signatures score 1."""
    bottom_k = F.slice(F.sort_array(F.array_union(first, second)), 1, hashes)
    intersection = F.array_intersect(bottom_k, F.array_intersect(first, second))
    sample_size = F.least(F.size(F.array_union(first, second)), F.lit(hashes))
    return F.coalesce(F.try_divide(F.size(intersection), sample_size), F.lit(1.0))


class PhraseParser:
    """An incremental Lempel-Ziv parser that reuses the phrases of any prefix shared with the previous text."""

    def __init__(self) -> None:
        self._phrases: list[str] = []
        self._codes = np.empty(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)
        self._hashes = np.empty(0, np.int32)

    def sign(self, text: str, hashes: int) -> np.ndarray:
        """Compute the signature of the full text."""
        if len(text) > STRING_DICTIONARY_CHARS:
            return _compute_signature_with_trie(text, hashes)
        self.parse(text)
        return sorted_distinct(self._hashes)[:hashes].copy()

    def parse(self, text: str) -> list[str]:
        """Return the Lempel-Ziv phrases of a text in order of occurrence."""
        code_points = _to_code_points(text)
        prefix_len = np.append(
            code_points[: len(self._codes)] == self._codes[: len(code_points)], False
        ).argmin()
        num_reused = int(np.searchsorted(self._bounds, prefix_len, "right")) - 1

        dictionary = dict.fromkeys(self._phrases[:num_reused])
        phrase = ""
        for character in text[self._bounds[num_reused] :]:
            phrase += character
            if phrase not in dictionary:
                dictionary[phrase] = None
                phrase = ""
        self._phrases, self._codes = list(dictionary), code_points

        lengths = np.fromiter(
            map(len, self._phrases[num_reused:]), np.int64, len(dictionary) - num_reused
        )
        self._bounds = np.concatenate(
            [
                self._bounds[: num_reused + 1],
                self._bounds[num_reused] + np.cumsum(lengths),
            ]
        )
        new_hashes = _hash_phrases(
            code_points[self._bounds[num_reused] : self._bounds[-1]], lengths
        )
        self._hashes = np.concatenate([self._hashes[:num_reused], new_hashes])
        return self._phrases


class PhraseTrie:
    """A compact phrase dictionary that uses about 20 bytes per phrase, regardless of phrase length.

    Phrase IDs start at 1. Each phrase is stored as a single key that packs its parent phrase's ID and its last
    character. A hash table with linear probing stores the IDs. Lookups compare full keys, so hash collisions
    cannot cause false matches.
    """

    def __init__(self) -> None:
        self._keys = array("q", [-1])
        self._slots = array("I", [0])

    @property
    def nbytes(self) -> int:
        """Memory usage in bytes."""
        return sum(
            len(values) * values.itemsize for values in (self._keys, self._slots)
        )

    def parse(self, text: str) -> Iterator[int]:
        """Insert the phrases of a text and yield the end offset of each."""
        keys, phrase_id = self._keys, 0
        for end, code_point in enumerate(map(ord, text), start=1):
            key = phrase_id << _CODE_POINT_BITS | code_point
            slot = self._slot_of(key)
            if not (phrase_id := self._slots[slot]):
                self._slots[slot] = len(keys)
                keys.append(key)
                if 2 * len(keys) > len(self._slots):
                    self._grow()
                yield end

    def _slot_of(self, key: int) -> int:
        """Return the slot that holds a key's phrase ID, or the empty slot where it should be inserted."""
        keys, slots = self._keys, self._slots
        slot = (key * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF) * len(slots) >> 64
        while slots[slot] and keys[slots[slot]] != key:
            slot -= 1
        return slot

    def _grow(self) -> None:
        self._slots = array("I", [0]) * (4 * len(self._keys))
        for phrase_id in range(1, len(self._keys)):
            self._slots[self._slot_of(self._keys[phrase_id])] = phrase_id


def _compute_signature_with_trie(text: str, hashes: int) -> np.ndarray:
    bottom_k = np.empty(0, np.int32)
    start = 0
    phrase_ends = PhraseTrie().parse(text)
    while batch_ends := list(islice(phrase_ends, _PHRASES_AT_ONCE)):
        new_hashes = _hash_phrases(
            _to_code_points(text[start : batch_ends[-1]]),
            np.diff(batch_ends, prepend=start),
        )
        bottom_k = sorted_distinct(np.concatenate([bottom_k, new_hashes]))[
            :hashes
        ].copy()
        start = batch_ends[-1]
    return bottom_k


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_phrases(code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each phrase to 31 bits by summing the hashes of its (position, code point) pairs."""
    starts = np.cumsum(lengths) - lengths
    packed_pairs = (
        np.arange(len(code_points)) - np.repeat(starts, lengths)
    ) << 32 | code_points
    return (
        np.add.reduceat(splitmix64(packed_pairs.view(np.uint64)), starts)
        >> np.uint64(33)
    ).astype(np.int32)
