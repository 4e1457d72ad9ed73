"""Detect and redact PII in DataFrames of documents, without a shuffle."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import make_sliced_udf
from farelane.llm.columns import text_or_empty, with_struct_fields
from farelane.llm.pii.candidates import (
    PII_TYPES,
    TRIGGER_PATTERN,
    Span,
    find_strict_spans,
    normalize_typography,
    find_candidate_spans,
)
from farelane.llm.pii.features import extract_span_features
from farelane.llm.pii.model import PiiModel, default_pii_model

_RESULT_SCHEMA = "spans array<struct<kind: string, start: int, end: int, chance: double, certain: boolean>>, redacted string"
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "chance": pa.float64(),
    "certain": pa.bool_(),
}
_ARROW_RESULT_TYPE = pa.struct(
    {"spans": pa.list_(pa.struct(_SPAN_FIELDS)), "redacted": pa.string()}
)
_SPAN_BATCH_SIZE = 20_000


def redact_pii(documents: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Add the PII ``spans`` found in each row's full ``text``, and a ``redacted`` copy of the text.

    Spans are ordered by type (email, ip, card, phone) and start, with offsets in code points. Strict format matches
    are marked ``certain`` and always kept. A candidate span is added if its probability (``chance``) meets its type's
    threshold and it overlaps neither a strict match nor a more probable span. Ties go to the longer span, then the
    earlier one. An email candidate is also added if strict matches cover only part of it, as happens with an accent
    or an apostrophe. In ``redacted``, each group of overlapping spans is replaced by a tag such as ``[EMAIL]``.
    Candidate detection handles no-break spaces and hyphens, full-width characters, and bracketed or spelled-out dots.

    Null text is treated as empty and has no spans. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. Existing ``spans`` and ``redacted`` columns are overwritten.
    """
    model = default_pii_model() if model is None else model

    def find_and_redact(texts: pa.Array) -> pa.Array:
        row_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, TRIGGER_PATTERN)
        )
        candidate_texts = dict(
            zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())
        )
        accepted = {row: [] for row in candidate_texts}
        for row, span, prob in _detect_spans(
            {row: normalize_typography(text) for row, text in candidate_texts.items()},
            model,
        ):
            accepted[row].append((span, prob))
        results = [([], None)] * len(texts)
        for row, text in candidate_texts.items():
            if spans := _resolve_overlaps(text, accepted[row]):
                results[row] = (spans, _redact(text, spans))
        return pa.array(results, _ARROW_RESULT_TYPE)

    result_df = with_struct_fields(
        documents,
        make_sliced_udf(find_and_redact, _RESULT_SCHEMA)(text_or_empty("text")),
    )
    # Most texts have no PII. The UDF returns null for those to avoid serializing them back from Python.
    return result_df.withColumn(
        "redacted", F.coalesce("redacted", text_or_empty("text"))
    )


def _detect_spans(
    texts: dict[int, str], model: PiiModel
) -> Iterator[tuple[int, Span, float]]:
    candidates = (
        (row, span, run)
        for row, text in texts.items()
        for span, run in find_candidate_spans(text)
    )
    while batch := list(islice(candidates, _SPAN_BATCH_SIZE)):
        probs = model.chances(
            np.array(
                [
                    extract_span_features(texts[row], span, run)
                    for row, span, run in batch
                ],
                float,
            )
        )
        for (row, span, _), prob in zip(batch, probs.tolist()):
            if prob >= model.thresholds[span.kind]:
                yield row, span, prob


def _resolve_overlaps(text: str, accepted: list[tuple[Span, float]]) -> list[tuple]:
    ranked = sorted(
        accepted,
        key=lambda item: (-item[1], item[0].start - item[0].end, item[0].start),
    )
    candidates = [(*span, 1.0, True) for span in find_strict_spans(text)] + [
        (*span, prob, False) for span, prob in ranked
    ]
    selected, (covered, model_covered) = [], np.zeros((2, len(text)), bool)
    for kind, start, end, prob, is_strict in candidates:
        extends_email = (
            kind == "email"
            and not covered[start:end].all()
            and not model_covered[start:end].any()
        )
        if is_strict or extends_email or not covered[start:end].any():
            covered[start:end], model_covered[start:end] = True, not is_strict
            selected.append((kind, start, end, prob, is_strict))
    return sorted(selected, key=lambda span: (PII_TYPES.index(span[0]), span[1]))


def _redact(text: str, spans: list[tuple]) -> str:
    segments, pos = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= pos:
            segments += [text[pos:start], f"[{kind.upper()}]"]
        pos = max(pos, end)
    return "".join([*segments, text[pos:]])
