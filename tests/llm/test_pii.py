"""Tests for PII detection and redaction. All addresses, numbers, passwords and keys here are synthetic."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fxledger.llm.pii import find_pii, planted_examples, redact_pii, train_pii_model
from fxledger.llm.pii.boosting import (
    fit_calibration,
    fit_forest,
    find_threshold_for_precision,
)
from fxledger.llm.support.arrays import sigmoid
from tests.llm import brute_force
from tests.llm.corpus import generate_text
from tests.support.rows import to_sorted_tuples

PII_FRAGMENTS = [
    *"a@.-+ (1é٣",
    "a@b.c",
    "1.2.3",
    "255",
    "256",
    "007",
    "4111111111111111",
    "0000 0000",
    "+1 (23) 456",
]


@pytest.fixture(scope="module")
def model(documents):
    rng = random.Random(1)
    return train_pii_model(
        planted_examples(documents([generate_text(rng, 40) for _ in range(200)]))
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(model, text):
    (spans,) = model.find(pa.array([text]))
    assert [
        span[:3] for span in spans if span[0] in brute_force.BASE_PII_PATTERNS
    ] == brute_force.find_base_pii_spans(text)


def test_redaction_depends_on_format_and_context(documents, model):
    expected_by_input = {
        "😀 write to jo@example.org, or +1 (202) 555-0143.": "😀 write to [EMAIL], or [PHONE].",
        "so call 2025550143 about invoice 7025550143 now": "so call [NUMBER] about invoice 7025550143 now",
        "they are on (202) 555-0143 since 2019-04-12": "they are on [NUMBER] since 2019-04-12",
        "reach jo.doe [at] example [dot] org today": "reach [MAILBOX] today",
        "with password=f8cb0ab732d29a21 and password: none": "with password=[SECRET] and password: none",
        "see commit 0641917ea4e9feb9cda83477b57ac2654884f485": "see commit 0641917ea4e9feb9cda83477b57ac2654884f485",
        "pay to DE89 3704 0044 0532 0130 00 at 12:30:45": "pay to [ACCOUNT] at 12:30:45",
        "4111111111111111@10.0.0.1": "[EMAIL]",
        "the key findings: the secret is patience": "the key findings: the secret is patience",
        "": "",
        None: None,
    }
    actual = to_sorted_tuples(
        redact_pii(documents(list(expected_by_input)), model), "doc_id", "text"
    )
    assert [text for _, text in actual] == list(expected_by_input.values())


def test_detects_synthetic_pii_in_unseen_text(documents, model):
    rng = random.Random(2)
    examples_df = planted_examples(
        documents([generate_text(rng, 40, "de") for _ in range(100)]), 2_000
    )
    true_spans, predicted_spans = set(), set()
    for row_index, row in enumerate(find_pii(examples_df, model).collect()):
        true_spans |= {(row_index, span.start, span.end) for span in row.spans}
        predicted_spans |= {(row_index, span.start, span.end) for span in row.pii_spans}
    assert len(true_spans & predicted_spans) > 0.95 * max(
        len(true_spans), len(predicted_spans)
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "+1(", "f:", "a at ", "key=", "A1"]
)
def test_adversarial_input_runs_in_linear_time(model, unit):
    start_time = time.process_time()
    model.find(
        pa.array(
            [unit * 40_000 + " x@y.z 1.2.3.4 key=abcd a at b.cd 1:2:3 AB12 1234567890"]
        )
    )
    assert time.process_time() - start_time < 10


def test_untrained_model_finds_base_spans_in_edge_case_rows(awkward):
    result_df = find_pii(awkward, train_pii_model(planted_examples(awkward.limit(0))))
    assert result_df.columns == awkward.columns
    for row in result_df.select("text", "pii_spans").collect():
        assert [span[:3] for span in row.pii_spans] == brute_force.find_base_pii_spans(
            row.text
        )


def test_calibrated_boosted_trees_recover_noisy_xor_probabilities():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(9_000, 3))
    true_probs = np.where((features[:, 0] > 0.5) ^ (features[:, 2] > -0.5), 0.9, 0.1)
    labels = (rng.random(len(features)) < true_probs).astype(float)
    logits = fit_forest(features[:6_000], labels[:6_000]).logits(features[6_000:])
    slope, intercept = fit_calibration(logits, labels[6_000:])
    assert (
        np.abs(sigmoid(slope * logits + intercept) - true_probs[6_000:]).mean() < 0.06
    )


def test_selects_lowest_threshold_meeting_target_precision():
    probabilities = np.array([0.2, 0.6, 0.7, 0.7, 0.9])
    labels = np.array([1, 0, 0, 1, 1])
    assert [
        find_threshold_for_precision(probabilities, labels, precision, 0.5)
        for precision in (0.5, 0.6, 1)
    ] == [0.5, 0.7, 0.9]
    assert find_threshold_for_precision(probabilities, labels * 0, 0.5, 0.5) == np.inf
