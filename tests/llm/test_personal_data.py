"""All addresses, numbers and credentials in these tests are synthetic or published examples."""

import random
import re

import pytest

from clinlake.llm.personal_data import find_personal_data, mask_personal_data
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, table


def is_luhn_valid(digits: str) -> bool:
    values = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(sum(divmod(value, 10)) for value in values) % 10 == 0


def extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 12 <= len(extract_digits(s)) <= 19
        and is_luhn_valid(extract_digits(s)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts: list[str | None]) -> list[list]:
    results = find_personal_data(table(spark, enumerate(texts))).collect()
    return [row.spans for row in sorted(results)]


def test_base_spans_match_reference_regexes_in_any_context(spark):
    rng = random.Random(8)
    fragments = [
        *"0123456789..@@+- (a",
        "😀",
        "é",
        "255",
        "256",
        "007",
        ".1.",
        "a@b.c",
        "+1 555 010",
    ]
    fragments += ["4111 1111 1111 1111", "10.0.0.1", " version ", "\n"]
    texts = ["".join(rng.choices(fragments, k=n % 60)) for n in range(1_500)]
    texts += [text for _, text in EDGE_CASE_ROWS]
    for text, spans in zip(texts, detect_spans(spark, texts), strict=True):
        base_spans = [
            (span.kind, span.start, span.end)
            for span in spans
            if span.kind in REFERENCE_RULES
        ]
        assert base_spans == reference_spans(text), text


CASES = {
    "pay DE89 3704 0044 0532 0130 00 NOW": [("iban", "DE89 3704 0044 0532 0130 00")],
    "pay GB82WEST12345698765432.": [("iban", "GB82WEST12345698765432")],
    "pay GB83WEST12345698765432.": [],
    "card 4111-1111-1111-1111": [("card", "4111-1111-1111-1111")],
    "card 4111-1111-1111-1112": [],
    "NHS no. 943 476 5919": [("nhs_number", "943 476 5919")],
    "NHS no. 943 476 5918": [],
    "the sum was 943 476 5919": [],
    "NPI: 1234567893": [("provider_number", "1234567893")],
    "NPI: 1234567890": [],
    "(202) 555-0143 is my phone": [("local_phone", "(202) 555-0143")],
    "(202) 555-0143": [],
    "it reads 123-45-6789": [("ssn", "123-45-6789")],
    "serial 123-45-6789": [],
    "SSN 000-45-6789": [],
    "from 2001:db8::8a2e:370:7334 at 12:30:45": [("ipv6", "2001:db8::8a2e:370:7334")],
    'api_token = "0123456789abcdef01234567"': [("secret", "0123456789abcdef01234567")],
    "commit 0123456789abcdef01234567": [],
}


def test_validates_matches_with_checksums_and_context(spark):
    actual = {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in zip(CASES, detect_spans(spark, list(CASES)))
    }
    assert actual == CASES


def test_detects_ipv6_without_digits_adjacent_to_colons(spark):
    addresses = ["fd3a:bc1f::a1", "FD3A::B1", "fdab:a:b:c:d:e:f:abcd"]
    actual = [
        [(s.kind, s.start, s.end) for s in spans]
        for spans in detect_spans(spark, addresses)
    ]
    assert actual == [[("ipv6", 0, len(address))] for address in addresses]
    masked_df = mask_personal_data(table(spark, enumerate(addresses)))
    assert_same_rows(masked_df, enumerate(["[IPV6]"] * len(addresses)))


def test_only_words_in_context_window_affect_score(spark):
    texts = [
        "server 10.0.0.1",
        "10.0.0.1",
        "version 10.0.0.1",
        f"server {'x ' * 40}10.0.0.1",
    ]
    assert [spans[0].score for spans in detect_spans(spark, texts)] == [
        1.0,
        0.75,
        0.55,
        0.75,
    ]


def test_masking_merges_overlapping_spans(spark):
    expected_by_text = {
        "😀 a@example.org, 10.0.0.1!": "😀 [EMAIL], [IP]!",
        "to root@10.0.0.1 and +1 555 010 0199": "to [EMAIL] and [PHONE]",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    masked_df = mask_personal_data(table(spark, enumerate(expected_by_text)))
    assert_same_rows(masked_df, enumerate(expected_by_text.values()))


@pytest.mark.parametrize("unit", ["1", "1 ", "a", "a.", "1.", "+1 ", "f:", "@a."])
def test_long_repetitive_input_avoids_overflow_and_quadratic_runtime(spark, unit):
    (spans,) = detect_spans(spark, [unit * 100_000 + "; x@example.org"])
    assert (spans[-1].kind, spans[-1].start) == ("email", len(unit) * 100_000 + 2)


def test_masks_all_spans_in_text_with_many_matches(spark):
    (row,) = mask_personal_data(
        table(spark, [(1, "é😀 10.0.0.1\n\r" * 30_000)])
    ).collect()
    assert row.text == "é😀 [IP]\n\r" * 30_000
