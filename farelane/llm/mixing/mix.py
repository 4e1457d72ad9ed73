"""Training data mixing: pack each source's documents into fixed-length blocks and assign the blocks to shards.

A source's documents are concatenated in hash order, and the resulting stream is split into blocks.
Planning joins slots to blocks by index and works only with sizes. Tokens or texts are shuffled once,
when the plan is applied.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.columns import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    hash_to_unit_interval,
)
from farelane.llm.mixing.slots import sample_slots
from farelane.llm.mixing.targets import compute_capped_targets
from farelane.operators.ordered import (
    Ordering,
    with_preceding_aggregates,
    cumulative_sum,
)
from farelane.operators.skew import salted_join
from farelane.session import get_max_group_rows
from farelane.storage.scratch import materialize, materialize_and_release

# A mapping from source to weight, or a function returning weights for all sources (code point order, null last).
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

MAX_SOURCES = 100_000

_SOURCE_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "stream": pa.int64(),
        "slices": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
    }
)


class MixPlan(NamedTuple):
    """The plan for a training mix.

    Attributes:
        documents: the input rows.
        packed: each input row's ``row`` id, ``key``, ``size`` and source statistics.
        pieces: the document spans that fill the slots: ``shard``, ``slot``, ``source``, ``row``, ``key``,
            ``size``, the offset in the block as ``place``, and ``start`` and ``length`` in the document.
    """

    documents: DataFrame
    packed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target`` and number of words ``taken``."""
        words_taken = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        output_columns = [
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        ]
        return self.packed.join(words_taken, "row", "left").select(*output_columns)

    def blocks(self) -> DataFrame:
        """Return the mix as one row per block, with ``shard``, ``slot``, ``source`` and ``words``."""
        texts = self.documents.select(
            _document_join_key().alias("key"), text_or_empty("text").alias("text")
        ).dropDuplicates(["key"])
        tokenized_df = texts.select(
            "key", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words")
        )
        span_words = F.slice(
            "words", (F.col("start") + 1).cast("int"), F.col("length").cast("int")
        )
        spans_df = _salted_join_contents(self.pieces, tokenized_df).withColumn(
            "words", span_words
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("place", "words")))
        return spans_df.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_spans["words"]).alias("words")
        )

    def whole_documents(self) -> DataFrame:
        """Return the mix as whole input rows, emitting a row each time its middle word is sampled."""
        middle_offset = F.floor(F.col("size") / 2) - F.col("start")
        middle_pieces = self.pieces.filter(
            (middle_offset >= 0) & (middle_offset < F.col("length"))
        )
        keyed_documents = self.documents.select(
            _document_join_key().alias("key"), F.struct("*").alias("document")
        ).dropDuplicates(["key"])
        return _salted_join_contents(middle_pieces, keyed_documents).select(
            "document.*"
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 512,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of rows with ``doc_id``, ``text`` and ``source``, sized at ``budget_share`` of their total words.

    Each source contributes its target from ``compute_capped_targets``, rounded down to whole words. No word is
    sampled more than ``ceil(max_epochs)`` times. The plan depends on the rows and the seed, not on partitioning.

    A null source is treated as a separate source, and sources missing from a ``weights`` mapping get weight 0.
    Null texts and texts without words have size 0 and are never sampled. Duplicate rows count each time; rows with
    the same id, source and text are interchangeable. Other columns are ignored, and empty input gives an empty mix.

    Raises:
        ValueError: if there are more than ``MAX_SOURCES`` sources. The limit bounds the data collected and broadcast.
    """
    spark = documents.sparkSession
    word_count = F.regexp_count(text_or_empty("text"), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )
    metadata_columns = {
        "row": F.monotonically_increasing_id(),
        "key": _document_join_key(),
        "source": _source_column(),
        "size": word_count,
    }
    metadata_df = materialize(
        documents.select(
            *(column.alias(name) for name, column in metadata_columns.items())
        )
    )

    names, counts, sizes = _collect_source_stats(metadata_df)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(
        sizes, source_weights, budget_share * sum(sizes), max_epochs
    )
    # Offsets are summed within slices and then across them; using sqrt(count) slices keeps both steps small.
    source_columns = [
        names,
        range(len(names)),
        [math.isqrt(count) for count in counts],
        sizes,
        map(float, targets),
    ]
    sources = spark.createDataFrame(
        pa.table([list(column) for column in source_columns], _SOURCE_SCHEMA)
    )

    packed = materialize_and_release(
        _assign_stream_offsets(metadata_df, sources, seed), metadata_df
    )
    slots = sample_slots(
        spark,
        sizes,
        [math.floor(target) for target in targets],
        block_words,
        shard_blocks,
        seed,
    )
    return MixPlan(documents, packed, _pieces(packed, slots, block_words))


def _salted_join_contents(pieces: DataFrame, contents: DataFrame) -> DataFrame:
    """Join pieces to ``contents`` (one row per key), salting to avoid skew from heavily duplicated documents."""
    return salted_join(
        pieces,
        contents,
        ["key"],
        "inner",
        get_max_group_rows(pieces.sparkSession),
        F.xxhash64("row"),
    )


def _source_column() -> Column:
    return F.col("source").cast("string")


def _document_join_key() -> Column:
    return document_key(F.isnull("source"), _source_column(), text_or_empty("text"))


def _collect_source_stats(
    metadata_df: DataFrame,
) -> tuple[list[str | None], list[int], list[int]]:
    totals = metadata_df.groupBy("source").agg(F.count("*"), F.sum("size"))
    stats = totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    if len(stats) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return tuple(column.to_pylist() for column in stats.columns)


def _assign_stream_offsets(
    metadata_df: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add each document's ``offset`` in its source's stream."""
    joined_df = metadata_df.join(
        F.broadcast(sources), metadata_df.source.eqNullSafe(sources.source)
    ).drop(sources.source)
    hashed_df = joined_df.withColumn("draw", hash_to_unit_interval(F.lit(seed), "key"))
    stream_ordering = Ordering(
        ["stream"], ["draw", "key", "row"], F.col("draw") * F.col("slices")
    )
    return with_preceding_aggregates(
        hashed_df, stream_ordering, offset=cumulative_sum(F.col("size"))
    ).drop("draw", "slices")


def _pieces(packed: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    offset = F.col("offset")
    end = F.col("offset") + F.col("size")
    overlapping_blocks = F.sequence(
        F.floor(offset / block_words), F.floor((end - 1) / block_words)
    )
    exploded_df = packed.filter(F.col("size") > 0).withColumn(
        "block", F.explode(overlapping_blocks)
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(offset, block_start)
    span_end = F.least(end, block_start + F.col("filled"))
    span_columns = {
        "place": span_start - block_start,
        "start": span_start - offset,
        "length": span_end - span_start,
    }
    # Force a sort-merge join: the optimizer estimates only one slot row per round and would broadcast the slots.
    joined_df = exploded_df.join(slots.hint("merge"), ["stream", "block"])
    pieces = joined_df.withColumns(span_columns).filter(F.col("length") > 0)
    return pieces.select("shard", "slot", "source", "row", "key", "size", *span_columns)
