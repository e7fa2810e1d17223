"""Tests for PII detection. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from starload.llm.personal_data import (
    SEED_PATTERNS,
    BootstrapConfig,
    find_personal_data,
)
from starload.llm.spans import summarise_spans
from tests.llm.corpora import make_documents_df, make_texts_by_id, generate_text
from tests.support import to_multiset


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_summary(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), kind_index, f"{kind}:{match.start()}:{match.end()}")
        for kind_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PII_FORMATS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    counts = [
        sum(kind_index == target_index for _, kind_index, _ in spans)
        for target_index in range(4)
    ]
    return *counts, sha256(",".join(label for *_, label in spans).encode()).hexdigest()


def detect_pii_values(spark, texts, config=BootstrapConfig()) -> set[tuple]:
    spans = find_personal_data(make_documents_df(spark, texts), config).collect()
    return {(span.kind, texts[span.doc_id][span.start : span.end]) for span in spans}


def test_seed_patterns_match_regex_reference(spark):
    rng = random.Random(2)
    fragments = [
        *(
            "a@b.example",
            "_c@d.e",
            "10.0.0.255",
            "1.2.3.256",
            "0001.2.3.4",
            "+1 (202) 555-0143",
        ),
        *(
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "😀",
            "é",
            " ",
            " ",
            ".",
            "-",
            "7",
            "\n",
        ),
    ]
    texts = make_texts_by_id(
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(150)
    )
    docs = make_documents_df(spark, texts)
    spans = find_personal_data(docs, BootstrapConfig(passes=0))
    summary = summarise_spans(docs, spans, list(SEED_PATTERNS)).drop("spans", "n_added")
    assert to_multiset(summary) == to_multiset(
        (doc_id, *reference_pii_summary(text)) for doc_id, text in texts.items()
    )


def test_detects_pii_after_very_long_character_runs(spark):
    text = f"{'x' * 300_000} {'1 ' * 100_000}1x {'1.' * 50_000}x last@post.example"
    assert ("email", "last@post.example") in detect_pii_values(
        spark, {1: text}, BootstrapConfig(passes=0)
    )


@pytest.fixture(scope="module")
def phone_book() -> dict:
    local_numbers = [f"0171/55501{number:02d}" for number in range(8)]
    lines = [
        *(f"call me on +1 202 555 01{number:02d}" for number in range(50)),
        *(f"call me on {number}" for number in local_numbers),
        *(f"mobile: {number}" for number in local_numbers),
        "mobile: 0160/5550199",
        "mobile: 0160/5550199 and again",
        # This number is detectable only by its format, not its context.
        "overheard 0152/5550177 somewhere",
        *(f"invoice number 20240{number}" for number in range(9)),
        # A single seed value is not enough support for a context, however often it is duplicated.
        *["invoice number +1 202 555 0100"] * 40,
    ]
    return make_texts_by_id(
        f"{generate_text(n, 6)} {line}\n{generate_text(-n, 3)}"
        for n, line in enumerate(lines)
    )


def test_bootstrapping_learns_new_formats_and_patterns_from_seed_contexts(
    any_spark, phone_book
):
    likely_matches = {
        match
        for match in detect_pii_values(any_spark, phone_book)
        if match[0] != "phone"
    }
    expected_numbers = [
        *(f"0171/55501{number:02d}" for number in range(8)),
        "0160/5550199",
        "0152/5550177",
    ]
    assert likely_matches == {("likely_phone", number) for number in expected_numbers}


def test_single_pass_matches_only_seed_contexts(spark, phone_book):
    matches = detect_pii_values(spark, phone_book, BootstrapConfig(passes=1))
    assert ("likely_phone", "0171/5550100") in matches
    assert ("likely_phone", "0160/5550199") not in matches


def test_empty_input_returns_no_spans(spark):
    assert detect_pii_values(spark, {}) == set()
