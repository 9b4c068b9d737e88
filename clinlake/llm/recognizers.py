"""PII recognizers: the pattern, validator and score for each kind of personal data.

Patterns use possessive quantifiers and match only at the start of a character run. They find the
same spans as their backtracking equivalents, in linear time and without recursion, however long a
run of digits or letters is.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinlake.llm.checksums import (
    extract_digits,
    passes_luhn,
    passes_mod_11,
    passes_mod_97,
)


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of personal data.

    `pattern` finds leftmost, non-overlapping candidate spans; those that fail `is_valid` are
    dropped. `score` is the base score, boosted by nearby `context` words. `needs` is a cheap
    prefilter regex that matches any text containing a span; texts that don't match are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    is_valid: Callable[[Column], Column] = lambda _: F.lit(True)
    needs: str = "[0-9]"


def _is_card(span: Column) -> Column:
    return F.when(
        F.length(extract_digits(span)).between(12, 19),
        passes_luhn(extract_digits(span)),
    )


def _is_ipv4(span: Column) -> Column:
    octet_pattern = "^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})$"
    return F.forall(F.split(span, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_ipv6(span: Column) -> Column:
    n_groups = F.regexp_count(span, F.lit("[^:]+"))
    n_double_colons = F.regexp_count(span, F.lit(":(?=:)"))
    return ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & n_groups.between(2, 7)
    )


# Country codes by international bank account number (IBAN) length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

_PHONE_CONTEXT_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "fax", "call")

# These score high enough to meet the default threshold even with negative context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.75,
        ("ip", "host", "server", "client", "address"),
        _is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        0.8,
        ("card", "credit", "debit", "visa", "mastercard", "amex"),
        _is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _PHONE_CONTEXT_WORDS,
        lambda span: F.length(extract_digits(span)).between(9, 15),
    ),
)

# Recognizers with a base score below the threshold require a nearby context word.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN_PATTERN})\b",
        0.85,
        ("iban", "account", "bank", "transfer"),
        lambda span: passes_mod_97(F.replace(span, F.lit(" "))),
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){1,7}+(?!\w|:\w)",
        0.6,
        ("ip", "ipv6", "host", "server", "client", "address"),
        _is_ipv6,
        needs="[0-9A-Fa-f]::?[0-9A-Fa-f]",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.55,
        ("ssn", "social security", "taxpayer"),
        lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.35,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "nhs_number",
        r"(?<![\w-])[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}(?![\w-])",
        0.35,
        ("nhs", "patient"),
        lambda span: passes_mod_11(extract_digits(span)),
    ),
    Recognizer(
        "provider_number",
        r"(?<![\w-])[12][0-9]{9}(?![\w-])",
        0.35,
        ("npi", "provider", "prescriber"),
        # The check digit of a national provider identifier covers this issuer prefix.
        lambda span: passes_luhn(F.concat(F.lit("80840"), span)),
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        0.25,
        ("token", "secret", "password", "passwd", "key", "apikey", "bearer"),
        lambda span: span.rlike("[0-9]") & span.rlike("[A-Za-z]"),
    ),
    Recognizer(
        "access_key",
        r"\b(?:AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36})\b",
        0.8,
        ("token", "key", "access"),
        needs="AKIA|gh[pousr]_",
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS

# A span near one of these words is less likely to be personal data.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "isbn",
    "serial",
    "order",
    "invoice",
    "part",
    "commit",
    "checksum",
)
