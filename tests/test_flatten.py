"""Verify that flattening is lossless: every payload value appears in the output tables."""

import json
from collections import Counter
from collections.abc import Iterator
from decimal import Decimal
from hashlib import sha256

from clinlake.operators.flatten import infer_variant_schema, flatten_to_tables
from clinlake.plans.flat import flatten_bronze
from clinlake.resources import RESOURCES
from tests import plain
from tests.compare import collect_records, rows
from tests.made_up import make_df


def normalize_value(value) -> str:
    """Return a canonical string for comparison, since mixed-type columns are stored as strings."""
    try:
        return json.dumps(
            value if isinstance(value, bool) else float(Decimal(str(value)))
        )
    except ArithmeticError:
        return value


def iter_leaves(value, path: str = "$") -> Iterator[tuple[str, str]]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield from iter_leaves(child, f"{path}.{name}")
    elif isinstance(value, list):
        for element in value:
            yield from iter_leaves(element, path)
    elif value is not None:
        yield path, normalize_value(value)


def test_preserves_all_payload_values(dirty_lake, dirty_tables):
    expected, unparsed = Counter(), Counter()
    for resource in RESOURCES:
        for raw_json in {
            row["resource_json"] for row in dirty_tables[resource.bronze_table]
        }:
            payload, payload_hash = (
                plain.parse_json_object(raw_json),
                sha256(raw_json.encode()).hexdigest(),
            )
            expected.update((payload_hash, *leaf) for leaf in iter_leaves(payload))
            unparsed.update([raw_json] if payload is None else [])

    actual = Counter()
    data_dictionary = collect_records(flatten_bronze(dirty_lake))
    for (table,), columns in plain.group_rows(data_dictionary, "table_name").items():
        value_columns = (column for column in columns if column["json_path"])
        paths = {
            column["column_name"]: column["json_path"].replace("[*]", "")
            for column in value_columns
        }
        records = collect_records(dirty_lake.read(table))
        keys = {
            tuple(row[c["column_name"]] for c in columns if c["is_key"])
            for row in records
        }
        assert len(keys) == len(records) == columns[0]["row_count"]
        for row in records:
            non_null_columns = (name for name in paths if row[name] is not None)
            actual.update(
                (row["payload_sha256"], paths[n], normalize_value(row[n]))
                for n in non_null_columns
            )
            unparsed.subtract(
                [] if row.get("unparsed_json") is None else [row["unparsed_json"]]
            )
    assert actual == expected
    assert not any(unparsed.values())


def test_preserves_nested_array_order_and_sanitizes_column_names(spark):
    json_rows = [
        (
            1,
            '{"name": [{"given": ["B", "A"]}, {"given": "C"}], "a.b": 1, "aB": 2, "A b": 3}',
        ),
        (2, '{"name": {"given": ["D"]}}'),
    ]
    raw_df = make_df(spark, json_rows, "id bigint, text string")
    documents_df = raw_df.selectExpr("id", "parse_json(text) AS doc")
    tables = flatten_to_tables(
        documents_df, "doc", infer_variant_schema(documents_df, "doc"), "person", ["id"]
    )

    person, name, given = tables
    assert (name.parent, given.parent) == ("person", "person_name")
    assert given.keys == ["id", "name_index", "given_index"]
    assert rows(given.rows) == [
        (1, 0, 0, "B"),
        (1, 0, 1, "A"),
        (1, 1, 0, "C"),
        (2, 0, 0, "D"),
    ]
    assert person.rows.columns == ["id", "a_b", "a_b_2", "a_b_3"]
    assert set(rows(person.rows)[0][1:]) == {1, 2, 3}
