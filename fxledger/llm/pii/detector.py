"""Detect and redact PII: all base spans, plus the candidates whose classifier score meets the threshold."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from fxledger.llm.pii.base import BASE_PREFILTER, BASE_KINDS, Span, find_base_spans
from fxledger.llm.pii.boosting import (
    Forest,
    fit_calibration,
    fit_forest,
    find_threshold_for_precision,
)
from fxledger.llm.pii.candidates import (
    CANDIDATE_PREFILTER,
    CANDIDATE_KINDS,
    build_feature_matrix,
    generate_candidates,
    extract_span_features,
)
from fxledger.llm.support.arrays import sigmoid
from fxledger.llm.support.documents import TEXT_EXPR, bounded_sample
from fxledger.llm.support.tasks import Batches, map_batches, make_text_udf
from fxledger.storage.scratch import materialize, scratch_scope

# A candidate is labelled positive if its overlap with a ground-truth span is at least this fraction of the longer span.
MIN_SPAN_OVERLAP = 0.8

# One in every N examples is held out from training and used for calibration.
CALIBRATION_SHARE = 4

_SCORING_BATCH_SIZE = 4_096
_KIND_ORDER = {kind: rank for rank, kind in enumerate((*BASE_KINDS, *CANDIDATE_KINDS))}
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)
_CANDIDATE_SCHEMA = pa.schema(
    {
        "example": pa.int64(),
        "kind": pa.string(),
        "right": pa.bool_(),
        "features": pa.binary(),
    }
)


@dataclass(frozen=True)
class PiiModel:
    forest: Forest
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        slope, intercept = self.calibration
        return sigmoid(slope * self.forest.logits(features) + intercept)

    def find(self, texts: pa.Array) -> list[list[tuple[str, int, int, float]]]:
        """Return the PII spans of each text as ``(kind, start, end, score)`` tuples."""
        matching_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, f"{BASE_PREFILTER}|{CANDIDATE_PREFILTER}")
        )
        candidates = list(generate_candidates(texts.take(matching_indices)))
        features = (
            extract_span_features(text, span)
            for text, spans in candidates
            for span in spans
        )
        matrices = (
            build_feature_matrix(list(rows))
            for rows in batched(features, _SCORING_BATCH_SIZE)
        )
        scores = (
            score
            for matrix in matrices
            for score in self.probabilities(matrix).tolist()
        )
        findings = [[] for _ in range(len(texts))]
        for row, (text, spans) in zip(matching_indices.to_pylist(), candidates):
            scored = [(span, next(scores)) for span in spans]
            findings[row] = _resolve_overlaps(
                text,
                [(span, p) for span, p in scored if p >= self.thresholds[span.kind]],
            )
        return findings


def train_pii_model(
    examples: DataFrame,
    precision: float = 0.97,
    min_probability: float = 0.5,
    max_candidates: int = 50_000,
) -> PiiModel:
    """Train a model on texts with ground-truth ``spans`` (structs of ``start`` and ``end``; null means no spans).

    Candidate generation and feature extraction run in Spark, and at most ``max_candidates`` rows are collected to the
    driver. Each kind gets the lowest threshold of at least ``min_probability`` that achieves ``precision`` on held-out
    examples. A kind with no held-out examples is never selected, so a model trained on empty input finds only base spans.
    """
    annotated = examples.selectExpr(
        f"{TEXT_EXPR} AS text", "spans", "xxhash64(text) AS example"
    )
    with scratch_scope():
        schema = "example bigint, kind string, right boolean, features binary"
        candidates = materialize(map_batches(annotated, _label_candidates, schema))
        sample = bounded_sample(
            candidates, max_candidates, "example", "features"
        ).toArrow()
    features = build_feature_matrix(
        [np.frombuffer(row, np.float32) for row in sample["features"].to_pylist()]
    )
    labels, kinds = (
        sample["right"].to_numpy().astype(np.float64),
        sample["kind"].to_numpy(),
    )
    held_out = sample["example"].to_numpy() % CALIBRATION_SHARE == 0

    forest = fit_forest(features[~held_out], labels[~held_out])
    features, labels, kinds = features[held_out], labels[held_out], kinds[held_out]
    calibration = fit_calibration(forest.logits(features), labels)
    probabilities = PiiModel(forest, calibration, {}).probabilities(features)
    thresholds = {
        kind: find_threshold_for_precision(
            probabilities[kinds == kind],
            labels[kinds == kind],
            precision,
            min_probability,
        )
        for kind in CANDIDATE_KINDS
    }
    return PiiModel(forest, calibration, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``pii_spans``: the ``kind``, ``start``, ``end`` and ``score`` of each finding, ordered by start, then kind.

    Base spans have a score of 1 and may overlap each other; spans added by the model never overlap any other span. The
    result for each row depends only on its text, and a null or empty text has no spans.
    """
    schema = "array<struct<kind: string, start: int, end: int, score: double>>"
    find_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(model.find(texts), _FINDINGS_TYPE),
        schema,
    )
    return docs.withColumn("pii_spans", find_udf(expr(TEXT_EXPR)))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace the :func:`find_pii` spans in ``text`` with placeholders such as ``[EMAIL]``. A null text stays null."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact, texts.to_pylist(), model.find(texts)),
            pa.string(),
            size=len(texts),
        )

    redacted = make_text_udf(docs.sparkSession, redact_batch, "string")(expr(TEXT_EXPR))
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def _resolve_overlaps(
    text: str, accepted: Iterable[tuple[Span, float]]
) -> list[tuple[str, int, int, float]]:
    """Keep all base spans, then greedily add non-overlapping candidates by highest score, breaking ties by longest span."""
    selected = [(span, 1.0) for span in find_base_spans(text)]
    covered = np.zeros(len(text), bool)
    for span, _ in selected:
        covered[span.start : span.end] = True
    for span, score in sorted(
        accepted, key=lambda pair: (-pair[1], pair[0].start - pair[0].end)
    ):
        if not covered[span.start : span.end].any():
            covered[span.start : span.end] = True
            selected.append((span, score))
    return sorted(
        ((*span, score) for span, score in selected),
        key=lambda finding: (finding[1], _KIND_ORDER[finding[0]]),
    )


def _redact(text: str, findings: list[tuple[str, int, int, float]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _label_candidates(batches: Batches) -> Batches:
    for batch in batches:
        rows = []
        annotations = zip(batch["example"].to_pylist(), batch["spans"].to_pylist())
        for (text, candidates), (example_id, annotated_spans) in zip(
            generate_candidates(batch["text"]), annotations
        ):
            true_spans = [
                Span("", span["start"], span["end"]) for span in annotated_spans or []
            ]
            for span in candidates:
                is_positive = any(
                    _spans_match(span, true_span) for true_span in true_spans
                )
                features = np.array(
                    extract_span_features(text, span), np.float32
                ).tobytes()
                rows.append(
                    {
                        "example": example_id,
                        "kind": span.kind,
                        "right": is_positive,
                        "features": features,
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, _CANDIDATE_SCHEMA)


def _spans_match(left: Span, right: Span) -> bool:
    return left.overlap(right) >= MIN_SPAN_OVERLAP * max(
        left.end - left.start, right.end - right.start
    )
