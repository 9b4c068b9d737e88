"""Pagination checks: page completeness and next-link integrity for each fetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.numbers import parse_digits
from clinlake.operators.graphs import shortest_path_lengths
from clinlake.operators.payloads import extract_fields
from clinlake.operators.skew import lookup_join
from clinlake.plans.pages import get_fetch_key_columns, with_page_metadata
from clinlake.sources.scratch import materialize

_FIRST_PAGE = "first page"


def audit_fetches(pages: DataFrame) -> DataFrame:
    """Count each fetch's unreadable pages, missing pages and broken links, and flag completeness.

    Each page emits one row keyed by its own number and URL, and one keyed by the next number and
    its next-link URL. Grouping on that key finds links with no matching page in a single pass over
    the response bodies.
    """
    stack_expr = """stack(2,
        page_number, request_url, 1, 0, int(NOT readable), int(next_url IS NULL), entry_count,
        page_number + 1, next_url, 0, 1, 0, 0, 0L
    ) AS (number, url, pages, links, unreadable_pages, pages_without_next, entries)"""
    fetch_key_columns = get_fetch_key_columns(pages)
    count_columns = ("pages", "unreadable_pages", "pages_without_next", "entries")
    sums = [F.sum(name).alias(name) for name in count_columns]
    fetch_stats = (
        with_page_metadata(pages)
        .selectExpr(*fetch_key_columns, stack_expr)
        .filter("pages = 1 OR url IS NOT NULL")
        .groupBy(*fetch_key_columns, "number", "url")
        .agg(*sums, F.expr("IF(sum(pages) = 0, sum(links), 0) AS broken_links"))
        .withColumn("taken", F.expr("IF(pages > 0 AND number >= 1, number, NULL)"))
        .groupBy(*fetch_key_columns)
        .agg(
            *sums,
            F.sum("broken_links").alias("broken_links"),
            F.expr("coalesce(max(taken), 0) - count(DISTINCT taken) AS missing_pages"),
        )
    )
    error_count_expr = "unreadable_pages + missing_pages + broken_links"
    return fetch_stats.selectExpr(
        *fetch_key_columns,
        "pages",
        "unreadable_pages",
        "missing_pages",
        "pages_without_next",
        "broken_links",
        "entries",
        f"{error_count_expr} = 0 AND pages_without_next = 1 AS complete",
    )


def find_total_mismatches(pages: DataFrame) -> DataFrame:
    """Find fetches whose landed entry count differs from the `total` reported by the server.

    This catches problems that link checks miss, such as a page returned without its entries.
    """
    paths = {"total": "total", "entry_ids": "entry[*].resource.id"}
    return (
        extract_fields(pages, "body", paths)
        .groupBy(*get_fetch_key_columns(pages))
        .agg(
            F.max(parse_digits("total")).alias("announced"),
            F.expr("coalesce(sum(array_size(entry_ids)), 0) AS landed"),
        )
        .withColumn("difference", F.expr("landed - announced"))
        .filter("difference != 0")
    )


def compute_page_depths(pages: DataFrame) -> DataFrame:
    """Return each page's minimum next-link hops from its fetch's first page, null if unreachable."""

    def build_node_id(url_column: str) -> str:
        """Build a SQL expression concatenating the fetch key and URL; null if the URL is null."""
        *key_columns, start_time_column = get_fetch_key_columns(pages)
        return f"concat_ws(' ', {', '.join(key_columns)}, unix_micros({start_time_column}), '') || {url_column}"

    page_links = with_page_metadata(pages).selectExpr(
        "file_path",
        "next_url",
        f"IF(page_number = 1, '{_FIRST_PAGE}', {build_node_id('request_url')}) AS here",
        f"{build_node_id('next_url')} AS next",
    )
    page_links = materialize(page_links, "page_links")
    edges = page_links.filter("next IS NOT NULL").selectExpr(
        "here AS parent", "next AS node"
    )
    path_lengths = shortest_path_lengths(edges, _FIRST_PAGE).select(
        "node AS here", "steps"
    )
    return lookup_join(page_links, path_lengths, ["here"]).selectExpr(
        "file_path", "next_url", "steps AS hops", "steps IS NOT NULL AS reachable"
    )
