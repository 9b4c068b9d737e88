"""Code and name normalization, reference parsing, and hashing for change detection."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_code(text: str) -> Column:
    return F.lower(F.trim(text))


def full_name(given: str, family: str) -> Column:
    """Join the given and family names with a space; empty string if both are missing."""
    return F.trim(F.concat_ws(" ", given, family))


def normalize_name(name: str) -> Column:
    """Normalize a name for matching by lowercasing it and removing spaces."""
    return F.replace(F.lower(name), F.lit(" "))


def strip_reference_prefix(reference: str, resource_name: str) -> Column:
    """Strip the prefix from a relative reference such as `Patient/7`. Other forms are unchanged."""
    return F.regexp_replace(reference, f"^{resource_name}/", "")


def extract_relative_id(reference: str, resource_name: str) -> Column:
    """Like `strip_reference_prefix`, but return null if the resource prefix is missing."""
    return F.when(
        F.col(reference).startswith(f"{resource_name}/"),
        strip_reference_prefix(reference, resource_name),
    )


def extract_reference_id(reference: str, resource_name: str) -> Column:
    """Extract the resource ID from a relative, absolute or versioned reference; null if absent."""
    return F.nullif(
        F.regexp_extract(reference, f"(?:^|/){resource_name}/([^/]*)", 1), F.lit("")
    )


def extract_endpoint(url: str) -> Column:
    """Strip the query string from a URL, leaving the endpoint for one resource on one server."""
    return F.substring_index(url, "?", 1)


def record_hash(columns: Sequence[str]) -> Column:
    """Compute the SHA-256 of the columns joined by `||`. Nulls are kept as empty strings."""
    coalesced_cols = (F.expr(f"coalesce({name}, '')") for name in columns)
    return F.sha2(F.concat_ws("||", *coalesced_cols), 256)
