"""A quality classifier over subword embeddings (Joulin et al., "Bag of Tricks", 2016).

Words, word bigrams and character n-grams are hashed into a table of learned embeddings. A document is
represented by the mean of its embeddings, and a softmax layer on top gives the probability of each label.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.batches import (
    Ragged,
    code_points,
    make_sliced_udf,
    share,
    iter_text_chunks,
)
from farelane.llm.columns import text_or_empty, hash_to_unit_interval
from farelane.llm.hashing import splitmix64, word_hashes
from farelane.llm.sampling import bounded_sample
from farelane.llm.trees import sigmoid
from farelane.storage.scratch import materialize, scratch_scope

BUCKET_BITS = 20
EMBEDDING_DIM = 8
CHAR_NGRAM_SIZES = (3, 4)

# Every document includes a prior embedding with this pseudo-count. It scores empty texts and smooths short ones.
_PRIOR_BUCKET = 1 << BUCKET_BITS
_PRIOR_COUNT = 60

# Upweight words and word bigrams so that they contribute about as much as the character n-grams.
_WORD_WEIGHT = 6

# Each embedding is a tiny fraction of the mean, so it needs a much higher learning rate than the softmax layer.
# That does not hold for texts with few features, so the effective learning rate of the mean is capped.
_VECTOR_LEARNING_RATE = 300.0
_AVERAGE_LEARNING_RATE = 30.0
_OUTPUT_LEARNING_RATE = 0.01
_ERROR_TOLERANCE = 1e-3

# Margins are summed in fixed point at this resolution, so a text's score does not depend on the rest of its batch.
_MARGIN_STEP = 2.0**-12


class QualityModel(NamedTuple):
    """One embedding per hash bucket, plus the softmax weights and biases for labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 32 << 20,
    steps: int = 16_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a model by stochastic gradient descent on a bounded sample of labelled documents.

    ``labels`` has columns ``doc_id`` and ``quality``. The hash-based sample holds at most ``max_rows`` untruncated
    texts totalling at most ``max_bytes``. ``doc_id`` is only the join key; all features come from the text.

    Labels other than 0 and 1, null ids and labels without a matching document are ignored. Null text is treated
    as empty. Examples are deduplicated on (text, label), so a text with both labels counts once for each. With no
    training examples, the model scores every text 0.5.
    """
    sample = _collect_labelled_sample(documents, labels, max_rows, max_bytes)
    texts = sample["text"].combine_chunks()
    examples = [
        _compute_bucket_weights(texts[row : row + 1]) for row in range(len(texts))
    ]
    return _run_gradient_descent(
        examples, sample["quality"].to_pylist(), steps, np.random.default_rng(seed)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace a ``score`` column with the probability that ``text`` has label 1.

    Null text is scored as empty, and long texts are not truncated. Identical texts get identical scores,
    duplicate rows are preserved, and empty input gives empty output.
    """
    # The logit is linear in the mean embedding, so broadcast only each bucket's margin towards label 1.
    bucket_margins = model.vectors @ (model.output[1] - model.output[0])
    margins_bc = share(
        documents.sparkSession, np.rint(bucket_margins / _MARGIN_STEP).astype(np.int32)
    )
    bias = float(model.bias[1] - model.bias[0])

    def compute_quality_scores(texts: pa.Array) -> pa.Array:
        totals = np.full(
            len(texts), _PRIOR_COUNT * int(margins_bc.value[_PRIOR_BUCKET])
        )
        counts = np.full(len(texts), _PRIOR_COUNT)
        for weight, buckets, starts, ends in _extract_features(texts):
            prefix_sums = np.concatenate(
                [[0], np.cumsum(margins_bc.value[buckets], dtype=np.int64)]
            )
            totals += weight * (prefix_sums[ends] - prefix_sums[starts])
            counts += weight * (ends - starts)
        return pa.array(sigmoid(_MARGIN_STEP * totals / counts + bias))

    return documents.withColumn(
        "score",
        make_sliced_udf(compute_quality_scores, "double")(text_or_empty("text")),
    )


@scratch_scope()
def _collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int")
    )
    matched_labels = materialize(
        valid_labels.distinct().join(documents.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = F.broadcast(bounded_sample(matched_labels, max_rows))
    texts = documents.select("doc_id", text_or_empty("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = materialize(
        texts.select("text", "quality")
        .distinct()
        .withColumn("draw", hash_to_unit_interval("text", "quality"))
    )

    sizes = examples.select("draw", F.octet_length("text").alias("bytes")).filter(
        F.col("bytes") <= max_bytes
    )
    cumulative = (
        sizes.orderBy("draw")
        .limit(max_rows)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy("draw")))
    )
    within_budget = F.broadcast(cumulative.filter(F.col("bytes") <= max_bytes))
    return examples.join(within_budget, "draw", "left_semi").toArrow().sort_by("draw")


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the weight, hash buckets, and per-text start and end offsets for each feature type."""
    for (words, offsets), n_carried in _iter_overlapping_chunks(
        map(word_hashes, iter_text_chunks(texts)), 1
    ):
        # Hashing the difference maps all repeated words ("the the") to one bucket, which generalises to unseen words.
        for n, ngrams in enumerate(
            [words, splitmix64(words[1:] - words[:-1])], start=1
        ):
            buckets = (ngrams >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)
            yield _WORD_WEIGHT, buckets, *_ngram_ranges(offsets, n, n_carried)

    for (characters, offsets), n_carried in _iter_overlapping_chunks(
        map(code_points, iter_text_chunks(texts)), max(CHAR_NGRAM_SIZES) - 1
    ):
        ngrams = np.ones(len(characters) + 1, np.uint32)
        for n in range(1, max(CHAR_NGRAM_SIZES) + 1):
            ngrams = (ngrams[:-1] ^ characters[n - 1 :]) * np.uint32(0x9E3779B1)
            if n in CHAR_NGRAM_SIZES:
                yield 1, (ngrams >> np.uint32(32 - BUCKET_BITS)).astype(
                    np.intp
                ), *_ngram_ranges(offsets, n, n_carried)


def _iter_overlapping_chunks(
    chunks: Iterator[Ragged], overlap: int
) -> Iterator[tuple[Ragged, int]]:
    """Yield each chunk of a long text prefixed with the preceding ``overlap`` values, and the prefix length."""
    current = next(chunks)
    yield current, 0
    for chunk in chunks:
        prefix = current.values[-overlap:]
        current = Ragged.of_rows([np.concatenate([prefix, chunk.values])], prefix.dtype)
        yield current, len(prefix)


def _ngram_ranges(
    offsets: np.ndarray, n: int, n_carried: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each text's n-grams, excluding those entirely in the carried-over prefix."""
    ends = np.maximum(offsets[1:] - n + 1, 0)
    return np.minimum(np.maximum(offsets[:-1], n_carried - n + 1), ends), ends


def _compute_bucket_weights(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets of a single text and their weights in its mean embedding."""
    features = [
        (weight, buckets[start:end])
        for weight, buckets, (start,), (end,) in _extract_features(text)
    ]
    features.append((_PRIOR_COUNT, [_PRIOR_BUCKET]))
    buckets, inverse = np.unique(
        np.concatenate([ids for _, ids in features]), return_inverse=True
    )
    counts = np.bincount(
        inverse, np.concatenate([np.full(len(ids), weight) for weight, ids in features])
    )
    return buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _run_gradient_descent(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    steps: int,
    rng: np.random.Generator,
) -> QualityModel:
    vectors = np.zeros((_PRIOR_BUCKET + 1, EMBEDDING_DIM), np.float32)
    output = rng.normal(0, EMBEDDING_DIM**-0.5, (2, EMBEDDING_DIM)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    epochs = math.ceil(steps / len(examples)) if examples else 0
    order = [index for _ in range(epochs) for index in rng.permutation(len(examples))]
    for step, index in enumerate(order):
        buckets, weights = examples[index]
        embeddings = vectors.take(buckets, axis=0)
        average = weights @ embeddings
        logits = output @ average + bias
        exp_logits = np.exp(logits - logits.max())
        error = -exp_logits / exp_logits.sum()
        error[labels[index]] += 1
        if error[labels[index]] < _ERROR_TOLERANCE:
            continue
        error *= 1 - step / len(order)
        rate = _VECTOR_LEARNING_RATE / (
            1 + _VECTOR_LEARNING_RATE * (weights @ weights) / _AVERAGE_LEARNING_RATE
        )
        vectors[buckets] = embeddings + np.outer(weights, rate * (error @ output))
        output += (
            _OUTPUT_LEARNING_RATE / (1 + average @ average) * np.outer(error, average)
        )
        bias += _OUTPUT_LEARNING_RATE * error
    return QualityModel(vectors, output, bias)
