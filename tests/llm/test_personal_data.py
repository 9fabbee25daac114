"""Tests for PII detection: base spans against reference regexes, the label model and the classifier.

All names, addresses, keys and numbers in these tests are synthetic.
"""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listweave.llm.base_spans import find_base_spans
from listweave.llm.personal_data import (
    SpanModel,
    estimate_reliabilities,
    find_personal_data,
    train_span_model,
    redact_personal_data,
    spans_in,
)
from listweave.llm.queries import personal_data_spans
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_ordered,
    generate_text,
    read_sample_rows,
)

PII_CASES = {
    "Please call (555) 010-4477 today": ("phone", "(555) 010-4477"),
    "Write to jane [at] example [dot] com soon": (
        "email",
        "jane [at] example [dot] com",
    ),
    "Her SSN is 123-45-6789.": ("national_id", "123-45-6789"),
    "IBAN: DE89 3704 0044 0532 0130 00": ("iban", "DE89 3704 0044 0532 0130 00"),
    'token = "0123456789abcdef0123456789abcdef"': (
        "secret",
        "0123456789abcdef0123456789abcdef",
    ),
    "He was born on 03/04/1971 here": ("birth_date", "03/04/1971"),
    "She lives at 12 Willow Street now": ("address", "12 Willow Street"),
    "Dear Jane Doe, thank you": ("name", "Jane Doe"),
    "Dear Jane, thank you": ("name", "Jane"),
    "from client 2001:db8::8a2e:7334 at noon": ("ip", "2001:db8::8a2e:7334"),
}
NON_PII_TEXTS = [
    "commit 0123456789abcdef0123456789abcdef01234567 fixed it",
    "The meeting is on 03/04/2024 at 12:30:45.",
    "The Free Software Foundation met near Quiet Waters.",
    "Your order 4111111111111112 and invoice 555-010-4477 are ready.",
    generate_text(300),
]


def _is_luhn_valid(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


def _find_expected_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and _is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return {
        kind: [
            m.span()
            for m in re.finditer(regex, text)
            if is_valid(m[0], re.sub("[^0-9]", "", m[0]))
        ]
        for kind, (regex, is_valid) in detectors.items()
    }


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(
        corpus(spark, [*PII_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS])
    )


@settings(max_examples=3000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"@.+- (a0é", "b.c", "a@b.c", "1.2", "256", "4111 1111", "42"])
    )
)
def test_base_spans_match_reference_regexes(parts):
    assert find_base_spans("".join(parts)) == _find_expected_spans("".join(parts))


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(" ".join(PII_CASES).split()) | st.text(max_size=3)))
def test_spans_are_within_text_bounds(model, words):
    text = " ".join(words)
    assert all(
        0 <= start < end <= len(text) for _, start, end, _ in spans_in(text, model)
    )


def test_scans_long_repetitive_text_in_linear_time(model):
    for fragment in ("a", "1", "1.", "a@", "+1", "Aa", "Aa ", "a-", "1:", "[at]"):
        assert ("email", 0, 6, True) in spans_in(
            "a@b.co " + fragment * 100_000 + " 1", model
        )


def test_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.8, 0.6])
    true_labels = rng.choice([-1, 1], size=(30_000, 1))
    votes = np.where(rng.random((30_000, 3)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    estimated, _ = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(reliabilities, abs=0.03)


@pytest.mark.parametrize("text", PII_CASES)
def test_classifier_detects_pii_missed_by_base_patterns(model, text):
    actual = [
        (kind, text[start:end], is_base)
        for kind, start, end, is_base in spans_in(text, model)
    ]
    assert actual == [(*PII_CASES[text], False)]


def test_non_pii_and_edge_case_texts_are_not_flagged_or_redacted(spark, model):
    texts = [*NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    assert collect_ordered(
        find_personal_data(corpus(spark, texts), model), "spans"
    ) == [[]] * len(texts)
    assert (
        collect_ordered(redact_personal_data(corpus(spark, texts), model), "text")
        == texts
    )


def test_base_spans_are_returned_regardless_of_model():
    assert spans_in("😀 version 1.2.3.4", SpanModel({}, {})) == [("ip", 10, 17, True)]


def test_redaction_covers_overlapping_and_adjacent_spans(spark):
    texts = ["a 1.2.3.4@example.com b", "10.0.0.12 4111111111111111 +1 (017) 555-7713."]
    texts.append("token = 068c4111111111111111d35406d6b34bf01abe")
    documents_df = corpus(spark, texts)
    redacted_df = redact_personal_data(documents_df, train_span_model(documents_df))
    assert collect_ordered(redacted_df, "text") == [
        "a [EMAIL] b",
        "[IP] [CARD] [PHONE].",
        "token = [SECRET]",
    ]


def test_report_counts_and_digest_match_reference_regexes(spark, sample_tables):
    actual = sorted(personal_data_spans(spark, sample_tables).collect())
    for row, document in zip(
        actual, read_sample_rows(sample_tables, "documents"), strict=True
    ):
        spans = _find_expected_spans(document["text"] or "")
        serialized_spans = [
            f"{kind}:{start}:{end}" for kind in spans for start, end in spans[kind]
        ]
        digest = hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert row[1:6] == (*map(len, spans.values()), digest)
        assert set(serialized_spans) <= set(row.spans.split(","))
