"""Build each distinct text's shingle set, pruned to the shingles that it may share with another text.

Texts are hash-partitioned into blocks. Each block requests the corpus-wide document frequency of its shingles,
sending five bytes per shingle and receiving one. A shingle that occurs in every document is thus
sent once per block and needs no special handling.

A text that shares too few of its shingles with the rest of the corpus has no links. Other texts use prefix
filtering: two linked texts must have a common shingle among the rarest few of each, their *probes*. For the
smaller text, that shingle is also within roughly the rarer half of its probes, its *keys*.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import Ragged, joined, slices, iter_text_chunks
from farelane.llm.hashing import splitmix64, sorted_distinct, word_hashes

BLOCK_BYTES = 4 << 20

_BLOCKS_PER_BUCKET = 2
# Every block sends a row to every bucket. Above this block count, block size grows with the square root of the corpus
# size, up to the maximum growth factor, so that the row count grows only linearly with the corpus.
_SMALL_BLOCKS = 512
_MAX_GROWTH_FACTOR = 8
# Document counts that one byte can encode: exact up to 74, then on a log scale with twelve steps per doubling.
_COUNT_BY_LEVEL = np.maximum(np.arange(256), 2 ** (np.arange(256) / 12)).astype(
    np.int64
)
_TEXT_SCHEMA = "digest binary, text string, first_id bigint, copies bigint"
_SHINGLE_SET_SCHEMA = (
    "node bigint, digest binary, first_id bigint, copies bigint, n_shingles bigint, "
    "family bigint, typicality bigint, shared binary, probes binary, keys binary"
)


def build_shingle_sets(
    texts: DataFrame, total_bytes: int, shingle_words: int, percent: int
) -> DataFrame:
    """Return one row per distinct text, from rows of ``doc_id``, ``digest`` and ``text``.

    ``node`` is a unique text id; ``first_id`` and ``copies`` are the minimum id and count of its rows. A text that
    may have links also gets its ``shared`` shingles, ``probes`` and ``keys`` as packed 64-bit hashes, and a
    ``family``: a MinHash value that similar texts are likely to share. Its ``typicality`` is high if it has
    the shingles common among similar texts and few others. All other texts have a null family.
    """
    num_blocks = max(
        count_blocks(total_bytes), texts.sparkSession.sparkContext.defaultParallelism
    )
    num_buckets = math.ceil(num_blocks / _BLOCKS_PER_BUCKET)

    def build_frequency_requests(key: tuple, block: pa.Table) -> pa.Table:
        hashes, counts = np.unique(
            _hash_shingles(_deduplicate_texts(block), shingle_words).values,
            return_counts=True,
        )
        # Only 32 bits are sent. Collisions inflate a shingle's frequency, which adds work but never loses a link.
        bucket_ids, starts = np.unique(
            (hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32), True
        )
        offsets = np.append(starts, len(hashes))
        return pa.table(
            {
                "bucket": bucket_ids.astype(np.int64),
                "block": pa.repeat(key[0], len(bucket_ids)),
                "tags": Ragged(hashes.astype(np.uint32), offsets).to_binaries(),
                "counts": Ragged(
                    np.searchsorted(_COUNT_BY_LEVEL[:-1], counts).astype(np.uint8),
                    offsets,
                ).to_binaries(),
            }
        )

    def build_block_sets(key: tuple, block: pa.Table, responses: pa.Table) -> pa.Table:
        distinct_texts = _deduplicate_texts(block)
        shingles = _hash_shingles(distinct_texts, shingle_words)
        block_levels = joined(responses.sort_by("bucket")["levels"], np.uint8)
        levels = Ragged(
            block_levels[np.unique(shingles.values, return_inverse=True)[1]],
            shingles.bounds,
        )
        reduced = (
            _reduce_shingle_set(shingles.row(index), levels.row(index), percent)
            for index in range(len(distinct_texts))
        )
        families, typicalities, shared, probes, keys = zip(*reduced)
        return pa.table(
            {
                "node": (key[0].as_py() << 32) + np.arange(len(distinct_texts)),
                **{
                    name: distinct_texts[name]
                    for name in ("digest", "first_id", "copies")
                },
                "n_shingles": np.diff(shingles.bounds),
                "family": pa.array(families, pa.int64()),
                "typicality": pa.array(typicalities, pa.int64()),
                "shared": pa.array(shared, pa.binary()),
                "probes": pa.array(probes, pa.binary()),
                "keys": pa.array(keys, pa.binary()),
            }
        )

    rows = texts.select(
        "digest",
        "text",
        F.col("doc_id").alias("first_id"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    preaggregated = rows.mapInArrow(_deduplicate_text_batches, _TEXT_SCHEMA)
    # Both passes over the blocks reuse the same exchange, so the texts are shuffled only once.
    by_block = preaggregated.withColumn(
        "block", F.pmod(F.xxhash64("digest"), F.lit(num_blocks))
    ).groupBy("block")
    requests = by_block.applyInArrow(
        build_frequency_requests,
        "bucket bigint, block bigint, tags binary, counts binary",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, "bucket bigint, block bigint, levels binary"
    )
    return by_block.cogroup(responses.groupBy("block")).applyInArrow(
        build_block_sets, _SHINGLE_SET_SCHEMA
    )


def count_blocks(total_bytes: int) -> int:
    """Return the number of blocks to partition a corpus into."""
    base_block_count = total_bytes / BLOCK_BYTES
    return math.ceil(
        base_block_count
        / min(max(math.sqrt(base_block_count / _SMALL_BLOCKS), 1), _MAX_GROWTH_FACTOR)
    )


def _deduplicate_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _deduplicate_texts(pa.table(batch)).to_batches(max_chunksize=1000)


def _deduplicate_texts(table: pa.Table) -> pa.Table:
    """Return one row per distinct text, sorted by digest so that the order is deterministic."""
    indexed = table.drop_columns("text").append_column(
        "row", pa.array(np.arange(len(table)))
    )
    aggregations = [("row", "min"), ("first_id", "min"), ("copies", "sum")]
    aggregated = (
        indexed.group_by("digest", use_threads=False)
        .aggregate(aggregations)
        .sort_by("digest")
    )
    return pa.table(
        {
            "digest": aggregated["digest"],
            "text": table["text"].take(aggregated["row_min"]),
            "first_id": aggregated["first_id_min"],
            "copies": aggregated["copies_sum"],
        }
    )


def _hash_shingles(table: pa.Table, length: int) -> Ragged:
    """Return each text's sorted, distinct hashes of ``length``-word shingles. A shorter text is a single shingle."""
    texts = table["text"].combine_chunks()
    shingle_sets = []
    for text_slice in slices(texts):
        chunks = [
            word_hashes(_to_ascii_lowercase(chunk))
            for chunk in iter_text_chunks(texts[text_slice])
        ]
        words = Ragged(
            np.concatenate([chunk.values for chunk in chunks]),
            sum(chunk.bounds for chunk in chunks),
        )
        words_remaining = words.bounds[1:][words.owners()] - np.arange(
            len(words.values)
        )
        hashes = words.values
        for offset in range(1, length):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + np.roll(
                words.values, -offset
            ) * (words_remaining > offset)
        hashes = splitmix64(hashes)
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            shingle_sets.append(
                sorted_distinct(hashes[start : min(end, max(end - length, start) + 1)])
            )
    return Ragged.of_rows(shingle_sets, np.uint64)


def _to_ascii_lowercase(texts: Ragged) -> Ragged:
    is_uppercase = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return texts._replace(values=texts.values | (is_uppercase.view(np.uint8) << 5))


def _compute_frequency_levels(questions: pa.Table) -> pa.Table:
    """Return each requested shingle's level: log2 of its document count, rounded up. Only unique shingles get 0."""
    _, tag_indices = np.unique(
        joined(questions["tags"], np.uint32), return_inverse=True
    )
    levels = np.ceil(
        np.log2(
            np.bincount(
                tag_indices, _COUNT_BY_LEVEL[joined(questions["counts"], np.uint8)]
            )
        )
    ).astype(np.uint8)
    offsets = np.cumsum([0, *map(len, questions["counts"].to_pylist())])
    return questions.select(["bucket", "block"]).append_column(
        "levels", Ragged(levels[tag_indices], offsets).to_binaries()
    )


def _reduce_shingle_set(
    shingles: np.ndarray, levels: np.ndarray, percent: int
) -> tuple:
    """Return a text's family, typicality, shared shingles, probes and keys, or nulls if it cannot have a link."""
    is_shared = levels > 0
    shared = shingles[is_shared].view(np.int64)
    levels = levels[is_shared]
    mismatch_budget = len(shared) - math.ceil(percent * len(shingles) / 100)
    if mismatch_budget < 0 or not len(shared):
        return None, None, None, None, None
    rarest_first = np.argsort(levels, kind="stable")
    median_level = levels[rarest_first[len(shared) // 2]]
    # Exclude frequent shingles from the MinHash, or unrelated texts with one boilerplate line would share a family.
    family = shared[levels <= median_level].min()
    typicality = 2 * np.count_nonzero(levels >= median_level - 1) - len(shingles)
    probes = shared[rarest_first[: mismatch_budget + 1]]
    keys = probes[
        : max(
            len(shared) - math.ceil(2 * percent * len(shingles) / (100 + percent)) + 1,
            0,
        )
    ]
    return (
        int(family),
        int(typicality),
        shared.tobytes(),
        probes.tobytes(),
        keys.tobytes(),
    )
