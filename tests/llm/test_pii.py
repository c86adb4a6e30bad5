"""All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    generate_text,
    load_sample_texts,
    table,
    with_conflicting_columns,
)
from tests.support import get_executed_plan
from touchline.llm import boosting, queries
from touchline.llm.pii import PiiDetector, fit_detector, redact_pii, with_pii_spans
from touchline.llm.pii_examples import LABELLED_TEXT_SCHEMA, generate_synthetic_examples

STRICT_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def detector(spark) -> PiiDetector:
    return fit_detector(generate_synthetic_examples(spark))


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return (
            14 <= len(digits) <= 19
            and (sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])) % 10
            == 0
        )
    return kind == "email" or 10 <= len(digits) <= 15


def find_strict_spans(text: str | None) -> list[tuple[str, int, int]]:
    candidates = (
        (kind, match)
        for kind, pattern in STRICT_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in candidates
            if is_valid(kind, match[0])
        ),
        key=lambda s: s[1],
    )


def test_personal_data_matches_reference_regexes_without_python_udfs_or_shuffles(
    spark, medium_dir
):
    texts = load_sample_texts(medium_dir)
    result_df = queries.personal_data(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))
    assert len(rows := result_df.collect()) == len(texts)
    for row in rows:
        spans = find_strict_spans(texts[row.doc_id])
        expected = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in STRICT_PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in STRICT_PATTERNS
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected


def test_strict_spans_match_reference_on_fuzzed_text(spark, detector):
    fragments = [*"@.+- ()\n🙂é01", "a", "a@b.c", "10.0.0.1", "256", "0255"]
    fragments += ["9" * 25, "4111 1111 1111 1111", "+1 555 010 0199"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(4000)]
    for row in with_pii_spans(documents(spark, enumerate(texts)), detector).collect():
        assert [span[:3] for span in row.spans if span.is_certain] == find_strict_spans(
            row.text
        ), row.text


def test_detector_precision_and_recall_on_holdout_set(spark, detector):
    holdout_df = generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    num_labelled = num_recalled = num_predicted = num_correct = 0
    for row in with_pii_spans(holdout_df, detector).collect():
        num_labelled += len(row.truth)
        num_recalled += sum(
            any(
                span.start <= label.start and label.end <= span.end
                for span in row.spans
            )
            for label in row.truth
        )
        for span in (span for span in row.spans if not span.is_certain):
            num_predicted += 1
            num_correct += any(
                span.start < label.end and label.start < span.end for label in row.truth
            )
    assert (
        num_recalled > 0.95 * num_labelled
        and num_correct > 0.95 * num_predicted > 0.5 * num_labelled
    )


def test_redaction_uses_context_and_merges_overlapping_spans(spark, detector):
    cases = {
        "🙂 ann@example.org, 192.0.2.7.": "🙂 [EMAIL], [IP].",
        "Write to ann [at] example [dot] org today": "Write to [EMAIL] today",
        "Call 5550100199 now": "Call [PHONE] now",
        "Order 5550100199 has shipped": "Order 5550100199 has shipped",
        "SSN: 900-12-3456": "SSN: [NATIONAL_ID]",
        "root@192.0.2.7 logged in": "[EMAIL] logged in",
        "On 2024-03-15 at 12:30:05 it was 3.141592": "On 2024-03-15 at 12:30:05 it was 3.141592",
    }
    redacted_df = redact_pii(documents(spark, enumerate(cases)), detector)
    assert [row.text for row in sorted(redacted_df.collect())] == list(cases.values())


def test_edge_case_rows(spark, detector):
    filler = generate_text(100_000, 0)
    cases = [
        (None, None),
        ("", ""),
        ("a@b.cd", "[EMAIL]"),
        ("a@b.cd", "[EMAIL]"),
        (f"{filler} a@b.cd", f"{filler} [EMAIL]"),
        ("é a@b.cd " * 5000, "é [EMAIL] " * 5000),
        *(
            (text, text)
            for text in ("x" * 300_000 + " @", "7" * 300_000, "+1" + "(" * 300_000)
        ),
    ]
    docs_df = documents(
        spark, [(n % 3 or None, text) for n, (text, _) in enumerate(cases)]
    )
    docs_df = with_conflicting_columns(
        docs_df, "spans", "digits", "features", "proposed"
    )
    redacted_df = redact_pii(docs_df, detector)
    assert redacted_df.columns == docs_df.columns
    assert [(row.text, row.spans) for row in redacted_df.collect()] == [
        (text, "extra") for _, text in cases
    ]
    assert [len(row.spans) for row in with_pii_spans(docs_df, detector).collect()] == [
        0,
        0,
        1,
        1,
        1,
        5000,
        0,
        0,
        0,
    ]
    assert redact_pii(documents(spark, []), detector).isEmpty()


def test_untrained_detector_redacts_only_strict_formats(spark):
    untrained_detector = fit_detector(
        table(spark, [(None, None)], LABELLED_TEXT_SCHEMA)
    )
    redacted_df = redact_pii(
        documents(spark, [(1, "Call 5550100199 or a@b.cd")]), untrained_detector
    )
    assert redacted_df.first().text == "Call 5550100199 or [EMAIL]"


def test_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(0).integers(0, 6, (400, 3))
    labels = (features[:, 0] > 1) != (features[:, 1] > 3)
    trees = boosting.fit_trees(
        features, labels.astype(int), np.ones(400), trees=10, depth=3
    )
    margins = boosting.predict_margins(trees, features)
    assert ((margins > 0) == labels).all()
    margins_df = table(spark, zip(features.tolist()), "x array<int>").selectExpr(
        boosting.margin_sql(trees, "x")
    )
    np.testing.assert_allclose([row[0] for row in margins_df.collect()], margins)


def test_calibration_recovers_slope_and_intercept():
    scores = np.linspace(-6, 6, 25)
    totals = np.full(25, 10_000)
    coefficients = boosting.fit_calibration(
        scores, totals / (1 + np.exp(1 - 0.5 * scores)), totals
    )
    np.testing.assert_allclose(coefficients, (0.5, -1), atol=0.01)
