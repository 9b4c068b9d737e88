"""Check digit validators implemented as native column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Validate a payment card's Luhn checksum, which doubles every second digit from the right."""

    def get_luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    return (
        _array_sum(F.transform(F.split(F.reverse(digits), ""), get_luhn_value)) % 10
        == 0
    )


def passes_mod_11(digits: Column) -> Column:
    """Check that the digits, weighted 1, 2, 3, ... from the right, sum to a multiple of 11."""
    weighted = F.transform(
        F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (i + 1)
    )
    return _array_sum(weighted) % 11 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN's mod-97 checksum (ISO 7064). The input must not contain spaces."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(values, F.lit(0), update_remainder) == 1


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)
