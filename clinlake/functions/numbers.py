"""Column expressions for parsing numeric strings."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts Java literals such as "5d" or "0x1p3", so validate the format first.
_DECIMAL_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def number(text: str) -> Column:
    """Parse a decimal, NaN or Infinity as a double, ignoring outer spaces; null if invalid."""
    is_number = F.rlike(text, F.lit(rf"^ *({_DECIMAL_PATTERN}|NaN|[+-]?Infinity) *\z"))
    return F.when(is_number, F.col(text)).try_cast("double")


def parse_digits(text: str) -> Column:
    """Parse a string of 1 to 18 digits as a long; null for any other input."""
    return F.when(F.rlike(text, F.lit(r"^\d{1,18}\z")), F.col(text)).try_cast("long")


def is_finite(value: str) -> Column:
    """Return false for NaN and infinite values, which would corrupt aggregates."""
    return F.abs(value) <= sys.float_info.max
