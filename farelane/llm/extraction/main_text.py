"""Main text extraction for web pages, using a decision tree to classify each block as article text or boilerplate."""

from collections.abc import Iterable, Sequence
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelane.llm.batches import make_sliced_udf
from farelane.llm.columns import text_or_empty
from farelane.llm.extraction.blocks import split_blocks
from farelane.llm.extraction.examples import generate_example_pages
from farelane.llm.extraction.features import (
    MONOTONIC_CONSTRAINTS,
    extract_block_features,
)
from farelane.llm.sampling import bounded_sample
from farelane.llm.trees import Tree, fit_tree

_MAX_TREE_DEPTH = 16
_MIN_LEAF_BLOCKS = 4


def train_block_tree(labelled_df: DataFrame, max_pages: int = 2000) -> Tree:
    """Train a block classifier on a hash-based sample of at most ``max_pages`` rows of ``html`` and ``main_text``.

    A block is labelled positive if it matches a line of ``main_text``. Rows with a null in either column are ignored.

    Raises:
        ValueError: if the pages contain no text.
    """
    return _fit_block_tree(
        bounded_sample(
            labelled_df.select("html", "main_text").dropna(), max_pages
        ).collect()
    )


@cache
def default_block_tree() -> Tree:
    """Return the default block classifier, trained on the built-in synthetic pages."""
    return _fit_block_tree(generate_example_pages(), MONOTONIC_CONSTRAINTS)


def extract_main_text(pages_df: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from the full ``html``, without a shuffle.

    The article's blocks, including its title, are joined with newlines in document order. A null or empty
    page, or one without an article, yields an empty string. Rows are processed independently, so duplicates
    are preserved and empty input produces empty output.
    """
    tree = default_block_tree() if tree is None else tree

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        page_blocks = [split_blocks(html) for html in html_batch.to_pylist()]
        is_main = (
            tree.predict(
                np.concatenate(
                    [extract_block_features(blocks) for blocks in page_blocks]
                )
            )
            >= 0.5
        )
        main_blocks = map(
            compress,
            page_blocks,
            np.split(is_main, np.cumsum([len(blocks) for blocks in page_blocks])),
        )
        return pa.array(
            ["\n".join(block.text for block in blocks) for blocks in main_blocks],
            pa.string(),
        )

    return pages_df.withColumn(
        "text", make_sliced_udf(extract_batch, "string")(text_or_empty("html"))
    )


def _fit_block_tree(
    pages: Iterable[tuple[str, str]], constraints: Sequence[int] = ()
) -> Tree:
    features, labels = [], []
    for html, main_text in pages:
        blocks, main_lines = split_blocks(html), set(main_text.split("\n"))
        features.append(extract_block_features(blocks))
        labels += [block.text in main_lines for block in blocks]
    if not labels:
        raise ValueError("the labelled pages have no text to learn from")
    return fit_tree(
        np.concatenate(features),
        np.array(labels),
        _MAX_TREE_DEPTH,
        _MIN_LEAF_BLOCKS,
        constraints,
    )
