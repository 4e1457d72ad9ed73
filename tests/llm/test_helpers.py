"""Test the batch slicing, hashing, sampling and decision tree helpers."""

import numpy as np
import pyarrow as pa

from farelane.llm.batches import (
    SLICE_BYTES,
    SLICE_ROWS,
    code_points,
    slices,
    iter_text_chunks,
)
from farelane.llm.hashing import word_hashes
from farelane.llm.sampling import bounded_sample
from farelane.llm.trees import fit_boosted_trees, fit_tree


def test_slices_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["skipped", *[""] * 600, "x" * (SLICE_BYTES + 1), "y", "z"])[1:]
    batches = [texts[row_slice].to_pylist() for row_slice in slices(texts)]
    assert sum(batches, []) == texts.to_pylist()
    assert [len(batch) for batch in batches] == [
        SLICE_ROWS,
        SLICE_ROWS,
        600 - 2 * SLICE_ROWS,
        1,
        2,
    ]


def test_long_text_is_chunked_losslessly_at_word_boundaries():
    text = "größer " * SLICE_BYTES
    chunks = [
        "".join(map(chr, code_points(chunk).values))
        for chunk in iter_text_chunks(pa.array([text]))
    ]
    assert len(chunks) > 5 and "".join(chunks) == text
    assert {word for chunk in chunks for word in chunk.split()} == {"größer"}


def test_word_hashes_are_equal_iff_words_are_equal():
    texts = [
        "ab",
        "",
        "c ab\tabc\n",
        "a\x00 a",
        "12345678 123456789 12345678abcdefgh abcdefgh12345678",
        "é\xa0ab ab",
    ]
    (chunk,) = iter_text_chunks(pa.array(texts))
    hashes = word_hashes(chunk)
    words_per_text = [text.encode().split() for text in texts]
    assert np.diff(hashes.bounds).tolist() == [len(words) for words in words_per_text]
    pairs = set(zip(sum(words_per_text, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(5000, numPartitions=num_partitions), 40).collect()
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40
    assert bounded_sample(spark.range(5), 40).count() == 5


def test_heavily_duplicated_row_does_not_reduce_sample_size(spark):
    skewed_df = spark.range(20_000).selectExpr("least(id, 300) AS id")
    assert bounded_sample(skewed_df, 100).count() == 100


def test_trees_generalise_to_held_out_rows():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.3) & (features[:, 1] < 0.6) | (features[:, 2] > 0.9)
    tree = fit_tree(features[:2000], labels[:2000], depth=5, leaf_rows=2)
    boosted = fit_boosted_trees(
        features[:2000], labels[:2000], trees=30, depth=2, rate=0.5
    )
    assert ((tree.predict(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.97
    assert ((boosted.margins(features[2000:]) > 0) == labels[2000:]).mean() > 0.97
