"""Assign source blocks to the slots of each output shard. The assignment is computed without reading any data.

Shards are sampled in rounds. Each round is an independent unit of work with a fixed fraction of every
source's quota. A shard draws its per-source counts from a multinomial over the round's remaining quota,
so shards vary like random samples while the overall mix meets its token targets exactly.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farelane.llm.hashing import splitmix64

_SHARDS_PER_ROUND = 32
_FEISTEL_ROUNDS = 4
_SLOT_COLUMNS = ["shard", "slot", "stream", "epoch", "block", "filled"]


def sample_slots(
    spark: SparkSession,
    sizes: Sequence[int],
    targets: Sequence[int],
    block_tokens: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Return one row per slot: ``shard``, ``slot``, ``stream`` (source index), ``epoch``, ``block`` and ``filled``.

    Each epoch uses every block of a source once, in its own shuffled order. ``filled`` is the number of tokens
    used, which is less than ``block_tokens`` only at the end of a source's tokens or when its target is reached.
    """
    sizes, targets = np.array(sizes, np.int64).clip(min=1), np.array(targets, np.int64)
    block_counts = -(-sizes // block_tokens)
    quotas = targets // sizes * block_counts - (-(targets % sizes) // block_tokens)
    num_rounds = math.ceil(quotas.sum() / (_SHARDS_PER_ROUND * shard_blocks))
    shards_per_round = math.ceil(quotas.sum() / (max(num_rounds, 1) * shard_blocks))
    stream_keys = splitmix64(
        splitmix64(np.arange(len(sizes), dtype=np.uint64)) + np.uint64(seed)
    )

    def build_shard_batch(
        shard: int, streams: np.ndarray, draw_indexes: np.ndarray
    ) -> pa.RecordBatch:
        epochs, positions = np.divmod(draw_indexes, block_counts[streams])
        keys = splitmix64(stream_keys[streams] + epochs.astype(np.uint64))
        # A source's partial final block stays last in every epoch, so the token count before any slot is known.
        block_ids = permute(positions, sizes[streams] // block_tokens, keys)
        remaining = (
            np.minimum(sizes[streams], targets[streams] - epochs * sizes[streams])
            - positions * block_tokens
        )
        id_columns = [np.full(len(draw_indexes), shard), np.arange(len(draw_indexes))]
        return pa.record_batch(
            [*id_columns, streams, epochs, block_ids, remaining.clip(max=block_tokens)],
            _SLOT_COLUMNS,
        )

    def sample_rounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for round_id in (
            round_id for batch in batches for round_id in batch["id"].to_pylist()
        ):
            rng = np.random.default_rng([seed, round_id])
            offsets = quotas * round_id // num_rounds
            ends = quotas * (round_id + 1) // num_rounds
            for shard in range(shards_per_round):
                counts = _sample_capped_multinomial(
                    rng,
                    (ends - offsets).sum() // (shards_per_round - shard),
                    ends - offsets,
                )
                streams = np.repeat(np.arange(len(counts)), counts)
                draw_indexes = (
                    np.arange(len(streams))
                    + (offsets + counts - np.cumsum(counts))[streams]
                )
                order = rng.permutation(len(streams))
                yield build_shard_batch(
                    round_id * shards_per_round + shard,
                    streams[order],
                    draw_indexes[order],
                )
                offsets = offsets + counts

    return spark.range(num_rounds).mapInArrow(
        sample_rounds, ", ".join(f"{name} bigint" for name in _SLOT_COLUMNS)
    )


def permute(indexes: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``0..count - 1``. Higher indexes are unchanged.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result is in range.
    """
    permuted = indexes.astype(np.uint64)
    counts = counts.astype(np.uint64)
    half_bits = ((np.frexp(counts.astype(float))[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(permuted < counts)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        high = permuted[pending] >> bits
        low = permuted[pending] & mask
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64(key)
            high, low = low, high ^ (splitmix64(low + key) & mask)
        permuted[pending] = high << bits | low
        pending = pending[permuted[pending] >= counts[pending]]
    return permuted.astype(np.int64)


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample counts in proportion to ``available``, resampling any draws that exceed it."""
    counts = np.zeros(len(available), np.int64)
    while shortfall := num_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts
