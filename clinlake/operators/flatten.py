"""Flatten JSON documents into relational tables, using a schema inferred from all documents.

Object fields become columns and every array becomes a child table. Where some documents hold an
array and others a single value, the single value is treated as a one-element array.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StructType, VariantType

from clinlake.schemas import quoted
from clinlake.sources.scratch import materialize

# A JSON path as a tuple of member names, with None as the array wildcard ([*]).
Path = tuple[str | None, ...]


@dataclass
class SchemaNode:
    """The schema at one path: an array of `element`, or a `plain` scalar type and/or `members`."""

    plain: str | None = None
    members: dict[str, SchemaNode] = field(default_factory=dict)
    element: SchemaNode | None = None


@dataclass(frozen=True)
class FlatTable:
    """A flattened table. `rows` has the `keys` (parent keys first) and a column for each path."""

    name: str
    parent: str | None
    keys: Sequence[str]
    paths: dict[str, Path]
    rows: DataFrame


def infer_variant_schema(documents: DataFrame, column: str) -> SchemaNode:
    """Infer the schema of a variant column.

    Spark merges the schemas of all documents, but falls back to VARIANT where types conflict. Those
    paths are inferred again, with arrays, objects and scalars handled separately.
    """
    root = SchemaNode()
    unresolved: list[tuple[Path, SchemaNode]] = [((), root)]
    while unresolved:
        batch, unresolved = unresolved, []
        values_sql = ", ".join(_values_at_path_expr(column, path) for path, _ in batch)
        schemas_df = (
            documents.selectExpr(f"posexplode(array({values_sql})) AS (place, found)")
            .selectExpr("place", "explode(found) AS value")
            .groupBy("place", F.expr(_variant_kind_expr("value")).alias("kind"))
            .agg(F.schema_of_variant_agg("value"))
        )
        schemas = {(i, kind): schema for i, kind, schema in schemas_df.collect()}
        for i, (path, node) in enumerate(batch):
            if (i, "list") in schemas:
                node.element = SchemaNode()
                unresolved.append(((*path, None), node.element))
                continue
            scalar_schema = schemas.get((i, "plain"), "VOID").replace(
                "VARIANT", "STRING"
            )
            for schema in (scalar_schema, schemas.get((i, "object"), "VOID")):
                unresolved += _populate_schema_node(
                    node, _parse_variant_schema(schema), path
                )
    return root


def flatten_to_tables(
    documents: DataFrame,
    column: str,
    schema: SchemaNode,
    name: str,
    keys: Sequence[str],
) -> list[FlatTable]:
    """Return a root table, which keeps the documents' other columns, and a child table per array.

    Root arrays are first materialized as separate columns, so a child table reads only its own.
    """
    table_names = {name}

    def build_tables(df, schema, name, parent, keys, base_path) -> Iterator[FlatTable]:
        other_columns = [c for c in df.columns if c != column]
        used_names = {column, *other_columns}
        paths = {}
        scalar_exprs = []
        arrays = []
        for path, node in _walk_schema(schema):
            expr = _member_access_expr(column, path)
            if node.element:
                arrays.append((path, expr, node.element))
            elif node.plain:
                alias = _claim_unique_name(path or ["value"], used_names)
                paths[alias] = (*base_path, *path)
                if node.members:
                    expr = f"IF({_variant_kind_expr(expr)} = 'plain', {expr}, NULL)"
                scalar_exprs.append(
                    f"try_cast({expr} AS {node.plain}) AS {quoted(alias)}"
                )
        yield FlatTable(
            name,
            parent,
            keys,
            paths,
            df.selectExpr(*map(quoted, other_columns), *scalar_exprs),
        )

        array_exprs = (f"{expr} AS _list_{i}" for i, (_, expr, _) in enumerate(arrays))
        df = df.selectExpr(*map(quoted, keys), *array_exprs)
        if arrays and parent is None:
            df = materialize(df, "lists")
        for i, (path, _, element) in enumerate(arrays):
            index_column = _claim_unique_name([*path[-1:], "index"], set(keys))
            explode_expr = f"posexplode({_as_array_expr(f'_list_{i}')}) AS ({quoted(index_column)}, {column})"
            exploded = df.selectExpr(*map(quoted, keys), explode_expr)
            child = _claim_unique_name([name, *(path or ["item"])], table_names)
            yield from build_tables(
                exploded,
                element,
                child,
                name,
                [*keys, index_column],
                (*base_path, *path, None),
            )

    return list(build_tables(documents, schema, name, None, keys, ()))


def format_json_path(path: Path) -> str:
    return "$" + "".join(
        "[*]" if segment is None else f".{segment}" for segment in path
    )


def _populate_schema_node(
    node: SchemaNode, data_type: DataType, path: Path
) -> Iterator[tuple[Path, SchemaNode]]:
    """Populate `node` from a merged data type, yielding the paths and nodes still unresolved."""
    if isinstance(data_type, VariantType):
        yield path, node
    elif isinstance(data_type, ArrayType):
        node.element = SchemaNode()
        yield from _populate_schema_node(
            node.element, data_type.elementType, (*path, None)
        )
    elif isinstance(data_type, StructType):
        for member in data_type.fields:
            child = node.members.setdefault(member.name, SchemaNode())
            yield from _populate_schema_node(
                child, member.dataType, (*path, member.name)
            )
    elif not isinstance(data_type, NullType):
        node.plain = data_type.simpleString()


def _parse_variant_schema(schema: str) -> DataType:
    """Parse a variant schema as DDL, replacing OBJECT with STRUCT outside quoted names."""
    ddl = re.sub(r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", schema)
    return DataType.fromDDL(ddl)


def _walk_schema(
    node: SchemaNode, path: Path = ()
) -> Iterator[tuple[Path, SchemaNode]]:
    yield path, node
    for name, member in node.members.items():
        yield from _walk_schema(member, (*path, name))


def _claim_unique_name(parts: Sequence[str], used_names: set[str]) -> str:
    """Generate a unique snake_case identifier and add it to `used_names`."""
    words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", "_".join(parts)).lower()
    base_name = re.sub(r"[^a-z0-9]+", "_", words).strip("_") or "field"
    candidates = (
        base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
    )
    used_names.add(name := next(name for name in candidates if name not in used_names))
    return name


def _member_access_expr(expr: str, members: Sequence[str]) -> str:
    for name in members:
        if re.fullmatch(r"\w+", name):
            expr = f"try_variant_get({expr}, '$.{name}')"
        else:
            # Variant paths can't escape special characters, so use a map lookup with a hex literal.
            key_literal = f"string(X'{name.encode().hex()}')"
            expr = f"try_cast({expr} AS map<string, variant>)[{key_literal}]"
    return expr


def _values_at_path_expr(column: str, path: Path) -> str:
    expr = f"array({column})"
    for segment in path:
        if segment is None:
            expr = f"flatten(transform({expr}, v -> {_as_array_expr('v')}))"
        else:
            expr = f"transform({expr}, v -> {_member_access_expr('v', [segment])})"
    return expr


def _as_array_expr(expr: str) -> str:
    wrapped = f"IF({expr} IS NULL OR is_variant_null({expr}), array(), array({expr}))"
    return f"coalesce(try_cast({expr} AS array<variant>), {wrapped})"


def _variant_kind_expr(expr: str) -> str:
    return f"""CASE WHEN try_cast({expr} AS array<variant>) IS NOT NULL THEN 'list'
        WHEN try_cast({expr} AS map<string, variant>) IS NOT NULL THEN 'object' ELSE 'plain' END"""
