"""Download paginated responses from the source servers, fetching endpoints in parallel tasks.

This is the only job that requires the package to be installed on the executors.
"""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from urllib.parse import urljoin, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from clinlake.schemas import to_ddl

TIMEOUT_SECONDS = 60


def http_get(url: str) -> str:
    request = Request(url, headers={"Accept": "application/json"})
    with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
        return response.read().decode("utf-8-sig")


@dataclass(frozen=True)
class Client:
    """HTTP client with pagination and retries. Pass a custom `get` to add authentication."""

    get: Callable[[str], str] = http_get
    attempts: int = 3
    wait_seconds: float = 5

    def pages(self, first_url: str) -> Iterator[tuple[str, str]]:
        """Follow next links and yield each page's URL and body, visiting each URL once.

        If a request fails after all retries, pagination stops with a page containing the error as
        plain text. Ingestion cannot parse that page, so it logs the fetch as failed and loads none
        of its pages.
        """
        url, visited = first_url, set()
        while url and url not in visited:
            visited.add(url)
            try:
                if urlsplit(url)[:2] != urlsplit(first_url)[:2]:
                    raise ValueError("the next link leads away from the server")
                body = self._get_with_retries(url)
                next_url = _parse_next_url(url, body)
            except (OSError, HTTPException, ValueError) as error:
                body, next_url = f"{type(error).__name__}: {error}", None
            yield url, body
            url = next_url

    def _get_with_retries(self, url: str) -> str:
        for _ in range(self.attempts - 1):
            try:
                return self.get(url)
            except (OSError, HTTPException):
                time.sleep(self.wait_seconds)
        return self.get(url)


def download_pages(requests: DataFrame, client: Client) -> DataFrame:
    """Download all pages for each `request_url` and return one row per page.

    All input columns must be strings. Adds `body`, `page_number` and cumulative `fetch_seconds`.
    Tasks stream pages one at a time, so a fetch can have any number of pages. Materialize the
    result before using it, because every action repeats the download.
    """

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for request in (row for batch in batches for row in batch.to_pylist()):
            start = time.monotonic()
            for page_number, (url, body) in enumerate(
                client.pages(request["request_url"]), start=1
            ):
                page = {
                    **request,
                    "request_url": url,
                    "body": body,
                    "page_number": page_number,
                }
                page["fetch_seconds"] = time.monotonic() - start
                yield pa.RecordBatch.from_pylist([page])

    new_columns = {"body": "string", "page_number": "bigint", "fetch_seconds": "double"}
    return requests.mapInArrow(
        download_partition, to_ddl({**dict(requests.dtypes), **new_columns})
    )


def _parse_next_url(url: str, body: str) -> str | None:
    try:
        links = json.loads(body)["link"]
        return next(
            urljoin(url, link["url"])
            for link in links
            if link.get("relation") == "next"
        )
    except (ValueError, LookupError, TypeError, AttributeError, StopIteration):
        return None
