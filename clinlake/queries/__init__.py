"""Named queries: each takes a SparkSession and a lakehouse root path, and returns a DataFrame.

They run the library's jobs and analyses; keyword arguments override default dates and thresholds.
Queries never modify the input lakehouse: those that write use a scratch copy.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from clinlake.queries import (
    bronze,
    clinical,
    daily,
    estimates,
    gold,
    history,
    identity,
    landing,
    privacy,
    runs,
    silver,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    daily,
    landing,
    bronze,
    runs,
    silver,
    history,
    gold,
    clinical,
    identity,
    privacy,
    estimates,
)


def get_queries_by_name() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if getattr(member, "__module__", None) == module.__name__
        and not name.startswith("_")
    }


def expected_result_sql(query_name: str) -> str | None:
    """Return the DuckDB reference SQL used to verify a query's result, or None if there is none.

    The SQL expects a view named after each table and a session time zone of UTC.
    """
    sql_file = files(__name__) / "sql" / f"{query_name}.sql"
    return (
        with_typed_tables(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def with_typed_tables(sql: str) -> str:
    """Prepend the parsed and typed table definitions to a DuckDB statement that reads them."""
    typed_tables_sql = (files(__name__) / "sql" / "typed_tables.sql").read_text("utf-8")
    return f"{typed_tables_sql}\nSELECT * FROM (\n{sql})"
