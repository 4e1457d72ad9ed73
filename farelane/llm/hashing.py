"""Vectorised 64-bit hash functions that are deterministic across machines."""

import numpy as np

from farelane.llm.batches import Ragged


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 output function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Equivalent to ``np.unique``, but several times faster for hashes."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def word_hashes(texts: Ragged) -> Ragged:
    """Split UTF-8 encoded texts on ASCII whitespace and hash each word."""
    data = texts.values
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.concatenate(
        [[True], is_whitespace[:-1] | is_whitespace[1:], [True]]
    )[: len(data) + 1]
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_whitespace)
    ends = np.flatnonzero(is_boundary[1:] & ~is_whitespace) + 1

    # Read each word in 8-byte chunks, and hash each chunk together with its distance from the end of the word.
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = np.cumsum(chunk_counts) - chunk_counts
    positions = np.repeat(starts - 8 * chunk_offsets, chunk_counts) + 8 * np.arange(
        chunk_counts.sum()
    )
    remaining_bytes = (np.repeat(ends, chunk_counts) - positions).astype(np.uint64)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    chunk_values = uint64_windows[positions] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    hashes = np.add.reduceat(
        splitmix64(splitmix64(chunk_values) + remaining_bytes), chunk_offsets
    )
    return Ragged(hashes, np.searchsorted(starts, texts.bounds))
