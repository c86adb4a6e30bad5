"""PII detection and redaction using regex candidate generation and gradient-boosted trees.

Strict-format matches are always treated as PII. High-recall patterns generate additional, possibly overlapping spans,
which boosted trees score on format and context against a calibrated threshold per PII kind. Detection and redaction
run as a single SQL projection: no Python runs on the executors, and no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import boosting
from touchline.llm.frames import valid_utf8_text, row_struct
from touchline.llm.pii_candidates import (
    FEATURES,
    PII_KINDS,
    candidate_spans_sql,
    strict_spans_sql,
    span_features_sql,
)
from touchline.llm.spans import let_sql, replace_spans_sql, with_previous_max_end_sql

_KIND_NAME = f"array{PII_KINDS}[span.kind]"
# One in this many labelled texts is held out from training for calibration.
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees and, for each of `PII_KINDS`, the margin (sum of leaf values) that a candidate must exceed."""

    trees: Sequence[boosting.SplitNode | float]
    thresholds: Sequence[float]


def fit_detector(
    labelled: DataFrame,
    min_probability: float = 0.5,
    max_spans: int = 50_000,
    num_trees: int = 30,
    max_depth: int = 5,
) -> PiiDetector:
    """Train on `text` and its ground-truth `spans` (`kind`, `start`, `end`), e.g. from `generate_synthetic_examples`.

    Samples at most `max_spans` candidates and collects only the counts per distinct feature vector. A candidate is
    accepted if its calibrated probability exceeds `min_probability`; lower it to increase recall.
    If the training data has no candidates, the detector rejects every candidate.
    """
    label_sql = f"exists(truth, t -> t.kind = {_KIND_NAME} AND t.start = span.start AND t.`end` = span.`end`)"
    counts = sorted(
        labelled.select(valid_utf8_text().alias("text"), F.col("spans").alias("truth"))
        .selectExpr(
            "xxhash64(text) AS draw",
            "truth",
            f"explode({candidate_spans_sql()}) AS span",
        )
        .selectExpr(
            "draw", f"{span_features_sql()} AS features", f"{label_sql} AS is_true"
        )
        .orderBy("draw", "features", "is_true")
        .limit(max_spans)
        .groupBy("features", F.expr(f"pmod(draw, {_CALIBRATION_STRIDE}) = 0"))
        .agg(F.count_if("is_true"), F.count("*"))
        .collect()
    )
    if not counts:
        return PiiDetector([0.0], [math.inf] * len(PII_KINDS))
    features, held_out, positives, totals = map(np.array, zip(*counts))
    ensemble = boosting.fit_trees(
        features[~held_out],
        positives[~held_out],
        totals[~held_out],
        num_trees,
        max_depth,
    )

    margins = boosting.predict_margins(ensemble, features)
    kinds = features[:, list(FEATURES).index("kind")]
    min_log_odds = math.log(min_probability / (1 - min_probability))
    thresholds = []
    for kind in range(len(PII_KINDS)):
        mask = held_out & (kinds == kind)
        slope, intercept = boosting.fit_calibration(
            margins[mask], positives[mask], totals[mask]
        )
        thresholds.append((min_log_odds - intercept) / slope if slope > 0 else math.inf)
    return PiiDetector(ensemble, thresholds)


def with_pii_spans(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add `spans`, the PII detected anywhere in `text`, as an array of (`kind`, `start`, `end`, `is_certain`).

    Offsets are zero-based code point positions and `end` is exclusive. Spans are sorted by start, then `PII_KINDS` order.
    `is_certain` marks email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers; these
    are always kept, even if they overlap. An accepted candidate is included unless another span contains it.

    Null or empty text yields no spans. Detection depends only on `text`, so duplicate rows get the same result and
    other columns are unconstrained. An existing `spans` column is overwritten. Empty input returns an empty DataFrame.
    """
    return _with_spans(documents, detector, "spans").select("row.*", "spans")


def redact_pii(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each group of overlapping PII spans in `text` with a placeholder such as `[EMAIL]`, preserving nulls."""
    redacted = F.expr(replace_spans_sql("spans", "'[' || upper(span.kind) || ']'"))
    annotated = _with_spans(documents, detector)
    return annotated.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")


def _with_spans(
    documents: DataFrame, detector: PiiDetector, *replaced_columns: str
) -> DataFrame:
    thresholds = ", ".join(
        f"double('{threshold}')" for threshold in detector.thresholds
    )
    margin = let_sql(
        "features", span_features_sql(), boosting.margin_sql(detector.trees, "features")
    )
    accepted = f"filter({candidate_spans_sql()}, span -> {margin} > array({thresholds})[span.kind])"

    def sort_keys_sql(spans: str, is_candidate: bool) -> str:
        fields = f"span.start, -span.`end` AS length_rank, {is_candidate} AS is_added, span.kind, span.`end`"
        return f"transform({spans}, span -> struct({fields}))"

    combined = f"sort_array(concat({sort_keys_sql(strict_spans_sql(), False)}, {sort_keys_sql(accepted, True)}))"
    filtered = f"filter({with_previous_max_end_sql('proposed')}, placed -> NOT placed.span.is_added OR placed.span.`end` > placed.reach)"
    ordered = f"sort_array(transform({filtered}.span, span -> struct(span.start, span.kind, span.`end`, span.is_added)))"
    output_struct = f"struct({_KIND_NAME} AS kind, span.start, span.`end`, NOT span.is_added AS is_certain)"
    spans = let_sql(
        "proposed", combined, f"transform({ordered}, span -> {output_struct})"
    )
    texts = documents.select(
        row_struct(documents, *replaced_columns), valid_utf8_text().alias("text")
    )
    # Wrap the expression in a generator so it is evaluated once per row, however many columns and filters use it.
    return texts.selectExpr("row", "text", f"explode(array({spans})) AS spans")
