"""Tests for PII detection and masking. All names, addresses, numbers and keys are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from jobloom.llm.jobs import personal_data_spans, read_table
from jobloom.llm.pii.detect import detect_pii, mask_pii
from jobloom.llm.pii.model import SpanClassifier, estimate_reliabilities
from jobloom.llm.pii.spans import BASE_ENTITY_TYPES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    get_executed_plan,
    prose,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text):
    return [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(df):
    return [
        [tuple(span.values()) for span in row["spans"]] for row in collect_by_doc_id(df)
    ]


def collect_texts(df):
    return [row["text"] for row in collect_by_doc_id(df)]


def test_base_spans_match_reference_rules(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.co",
        "@",
        ".",
        "+",
        "-",
        "_",
        " ",
        "(",
        "x",
        "😀",
        "1",
        "255",
        "256",
        "007",
        "1.2",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(1500)]
    detected = collect_spans(detect_pii(documents(spark, texts)))
    assert [
        [span for span in spans if span[0] in BASE_ENTITY_TYPES] for spans in detected
    ] == list(map(brute_force, texts))


def test_classifier_detects_additional_pii_without_false_positives(spark):
    expected_by_text = {
        "Ask John Smith about it.": "Ask <NAME> about it.",
        "We met Dr. Okonkwo there.": "We met Dr. <NAME> there.",
        'api_key = "9f8a7b6c5d4e3f2a1b0c9d8e7f"': 'api_key = "<SECRET>"',
        "Write to kim [at] example [dot] org today.": "Write to <MASKED_EMAIL> today.",
        "Pay to DE89 3704 0044 0532 0130 00 now.": "Pay to <IBAN> now.",
        "SSN: 219-09-9999": "SSN: <NATIONAL_ID>",
        "She was born on 1984-02-29.": "She was born on <BIRTH_DATE>.",
        "Call me at (212) 555-0199.": "Call me at <LOCAL_PHONE>.",
        "Passport number 90817263.": "Passport number <ACCOUNT>.",
        "It is at 12 Elm Street, I think.": "It is at <ADDRESS>, I think.",
        "Call +1 (212) 555-0199.": "Call <PHONE>.",
        "Both +1 (212) 555-0199 4111111111111111 here.": "Both +1 <LOCAL_PHONE> <ACCOUNT> here.",
    }
    non_pii = [
        "Under the General Public License, as in New York.",
        "See commit 9f8a7b6c5d4e3f2a1b0c9d8e7f, published 2020-01-31.",
        "Order number 90817263 and 000-12-3456.",
        "We counted 4111111111111112 grains and 2718281 stones.",
        *(prose(seed, 200) for seed in range(20)),
    ]
    assert collect_texts(mask_pii(documents(spark, [*expected_by_text, *non_pii]))) == [
        *expected_by_text.values(),
        *non_pii,
    ]


def test_estimates_reliabilities_from_votes_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < reliabilities, labels, -labels) * (
        rng.random((20_000, 4)) < 0.7
    )
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(reliabilities, abs=0.02)


def test_classifier_learns_context_not_covered_by_labeling_functions(spark):
    train_texts = ["The plaintiff Maria Schmidt spoke."] * 50 + [
        "We toured Green Park again."
    ] * 50
    held_out = documents(
        spark, ["The plaintiff Xolani Mbeki spoke.", "We toured Xolani Falls again."]
    )
    assert collect_spans(detect_pii(held_out)) == [[], []]
    classifier = SpanClassifier.fit(documents(spark, train_texts))
    assert collect_spans(detect_pii(held_out, classifier)) == [[("name", 14, 26)], []]


def test_overlapping_spans_are_fully_masked(spark):
    texts = ["😀 10.0.0.1@example.org﻿ é", "+1 555 010 0199 1.2.3.4@x.org end"]
    assert collect_texts(mask_pii(documents(spark, texts))) == [
        "😀 <EMAIL>﻿ é",
        "<PHONE><EMAIL> end",
    ]


def test_handles_edge_case_and_very_long_texts(spark):
    unchanged = [
        *EDGE_CASE_TEXTS,
        "7" * 200_000,
        "1 " * 100_000,
        "a-" * 100_000 + "@",
        "1." * 3 + "9" * 50,
    ]
    masked = mask_pii(
        documents(spark, [*unchanged, "é a@b.co " * 20_000, "a@b" + ".c" * 50_000])
    )
    assert collect_texts(masked) == [*unchanged, "é <EMAIL> " * 20_000, "<EMAIL>"]


def test_empty_table(spark):
    assert detect_pii(documents(spark, [])).collect() == []


def test_detects_pii_in_sample_data_without_udfs_or_shuffle(spark, sample_dir):
    result = personal_data_spans(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result))
    for row, doc in zip(
        collect_by_doc_id(result),
        collect_by_doc_id(read_table(spark, sample_dir, "documents")),
        strict=True,
    ):
        base_spans = brute_force(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in base_spans)
        assert row["base_sha256"] == sha256(serialized.encode()).hexdigest() and row[
            "spans"
        ].startswith(serialized)
        assert all(
            row[f"n_{entity_type}"]
            == [span[0] for span in base_spans].count(entity_type)
            for entity_type in REFERENCE_RULES
        )
        assert ("secret" in row["spans"]) == bool(re.search('token = "', doc["text"]))
        cards = [
            match.span()
            for match in re.finditer(r"\b[0-9]+\b", doc["text"])
            if is_card(match[0])
        ]
        missed_cards = [
            card
            for card in cards
            if not any(
                start <= card[0] and card[1] <= end for _, start, end in base_spans
            )
        ]
        extra_spans = [
            span
            for span in row["spans"].split(",")[len(base_spans) :]
            if span and not span.startswith("secret")
        ]
        assert extra_spans == [f"account:{start}:{end}" for start, end in missed_cards]
