"""A boosted tree classifier for candidate PII spans, calibrated on held-out texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from farelane.llm.pii.candidates import (
    PII_TYPES,
    Span,
    normalize_typography,
    find_candidate_spans,
)
from farelane.llm.pii.examples import generate_example_texts
from farelane.llm.pii.features import extract_span_features
from farelane.llm.sampling import bounded_sample
from farelane.llm.trees import BoostedTrees, fit_boosted_trees, sigmoid

LabelledText = tuple[str, Sequence[Span]]


class PiiModel(NamedTuple):
    """Boosted trees with their Platt scaling slope and intercept, and a probability threshold for each PII type."""

    trees: BoostedTrees
    scaling: np.ndarray
    thresholds: dict[str, float]

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each span is PII, given one row of features per span."""
        return sigmoid(self.scaling[0] * self.trees.margins(features) + self.scaling[1])


def train_pii_model(
    labelled_df: DataFrame, precision: float = 0.97, max_rows: int = 20_000
) -> PiiModel:
    """Fit a model on at most ``max_rows`` rows of ``text`` and ``spans`` (kind, start, end), sampled by hash.

    Two thirds of the texts train the trees. The rest calibrate the probabilities and set each type's threshold
    to the lowest value that meets ``precision``, with a minimum of 0.5. Rows with a null are ignored.

    Raises:
        ValueError: if the training or calibration split has no candidate spans.
    """
    sample = bounded_sample(
        labelled_df.select("text", "spans").dropna(), max_rows
    ).collect()
    return _fit_and_calibrate(
        [
            (text, [Span(s["kind"], s["start"], s["end"]) for s in spans])
            for text, spans in sample
        ],
        precision,
    )


def default_pii_model(precision: float = 0.97) -> PiiModel:
    """Fit a model on the built-in synthetic training data."""
    return _fit_and_calibrate(generate_example_texts(), precision)


def _fit_and_calibrate(texts: list[LabelledText], precision: float) -> PiiModel:
    features, labels, _ = _build_candidate_dataset(texts[1::3] + texts[2::3])
    trees = fit_boosted_trees(features, labels, trees=60, depth=5, rate=0.3)

    features, labels, kinds = _build_candidate_dataset(texts[::3])
    model = PiiModel(trees, _fit_platt_scaling(trees.margins(features), labels), {})
    probs = model.chances(features)
    thresholds = {
        kind: _find_precision_threshold(
            probs[kinds == kind], labels[kinds == kind], precision
        )
        for kind in PII_TYPES
    }
    return model._replace(thresholds=thresholds)


def _build_candidate_dataset(
    texts: list[LabelledText],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    normalized = [
        (normalize_typography(text), true_spans) for text, true_spans in texts
    ]
    candidates = [
        (text, span, run, span in true_spans)
        for text, true_spans in normalized
        for span, run in find_candidate_spans(text)
    ]
    rows = [
        (extract_span_features(text, span, run), is_pii, span.kind)
        for text, span, run, is_pii in candidates
    ]
    if not rows:
        raise ValueError(
            "the labelled texts hold too few numbers and addresses to learn from"
        )
    features, labels, kinds = zip(*rows)
    return np.array(features, float), np.array(labels, float), np.array(kinds)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression of the labels on the margins, using damped Newton steps from zero."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(2)
        weights += np.linalg.solve(hessian, inputs.T @ (labels - probs) - weights) / 2
    return weights


def _find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        selected = labels[probs >= threshold]
        if len(selected) and selected.mean() >= precision:
            return float(threshold)
    return np.inf
