import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clinlake.operators.payloads import (
    parse_as_map,
    extract_fields,
    extract_json_fields,
    remove_array_elements,
)
from tests import plain
from tests.compare import assert_same_rows, collect_records
from tests.made_up import make_df

PATHS = {
    "top": "a",
    "nested": "b.a",
    "listed": "c[0].a",
    "deep": "c[1].b[0]",
    "all": "c[*].a",
}

documents = st.recursive(
    st.sampled_from(
        [None, True, 7, 1.5, "", "x", 'é "quoted"', '["7"]', "{}", "1.5", "\\"]
    ),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("abc"), children),
    max_leaves=12,
)


def expected_fields(text: str) -> tuple:
    document = plain.parse_json_object(text)
    scalar_values = (
        plain.text_at(document, path) for path in PATHS.values() if "*" not in path
    )
    elements = plain.value_at(document, "c")
    wildcard_values = (
        [plain.text_at(e, "a") for e in elements]
        if isinstance(elements, list)
        else None
    )
    return text, document is not None, *scalar_values, wildcard_values


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.fixed_dictionaries(dict.fromkeys("abc", documents)), min_size=40, max_size=40
    )
)
def test_extract_fields_matches_python_reference(spark, values):
    payloads = [json.dumps(value) for value in values]
    result_df = extract_fields(
        make_df(spark, zip(payloads), "text string"), "text", PATHS
    )
    assert_same_rows(result_df, map(expected_fields, payloads))


def test_parsing_returns_null_unless_input_is_single_json_object(spark):
    # Synthetic, intentionally invalid payloads.
    payloads = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        "{'a': 1}",
        '[{"a": 1}]',
        "null",
        "5",
        "",
    ]
    payloads += [
        '{"a": 1},"x":1',
        '{"a": 1},"closed":true} junk',
        '{"a": 1}},"x":{"document":{}',
    ]
    payloads += ['{"a": 01.5}', "{1.5: 1}", '{"a": 1.}']
    df = make_df(spark, zip(payloads), "text string")
    assert_same_rows(extract_fields(df, "text", PATHS), map(expected_fields, payloads))
    assert_same_rows(
        parse_as_map(df, "text", "members"), [(text, None) for text in payloads]
    )
    assert_same_rows(
        extract_json_fields(df, "text", {"a": "a"}),
        [(text, False, None) for text in payloads],
    )


def test_extracts_numbers_as_json_text(spark):
    df = make_df(
        spark, [('{"a": 12, "b": {"a": 12.0}, "c": [{"a": 1.50}]}',)], "text string"
    )
    (row,) = collect_records(extract_fields(df, "text", PATHS))
    assert (row["top"], row["nested"], row["listed"]) == ("12", "12.0", "1.5")


def test_extract_fields_nulls_non_scalars_and_preserves_json_like_strings(spark):
    values = [["7"], {"a": 1}, '["7"]', '{"a":1}']
    df = make_df(
        spark, [(json.dumps({"a": value}),) for value in values], "text string"
    )
    result_df = extract_fields(df, "text", PATHS).select("top")
    assert_same_rows(result_df, zip([None, None, *values[2:]]))


EXACT_VALUES = [
    '{"value": 12345678901234567.89, "huge": 1e400, "list": [-0.0, 1.50, 123456789012345678901]}',
    '{"note": "1.50, \\" 2.0]", "inner": {"a": "x"}}',
    *('"123"', '"{}"', "1.10", "[2.50]", "true"),
]


def exactly(text: str) -> str:
    return repr(json.loads(text, parse_float=Decimal))


def test_extract_json_fields_preserves_types_and_precision(spark):
    elements = ", ".join(f'{{"a": {value}}}' for value in EXACT_VALUES)
    payloads = [f'{{"c": [{elements}]}}', f'{{"c": [{elements}, "misshapen"]}}']
    result_df = extract_json_fields(
        make_df(spark, zip(payloads), "text string"), "text", {"all": "c[*].a"}
    )
    for row in collect_records(result_df):
        assert list(map(exactly, filter(None, row["all"]))) == list(
            map(exactly, EXACT_VALUES)
        )


def test_remove_array_elements_preserves_remaining_content(spark):
    def build_payload(elements: list[str]) -> str:
        other_fields = (
            '"total": 2.50, "type": "7", "none": null, "a \\"b\\"": {"c": ["x"]}'
        )
        return f'{{{other_fields}, "c": [{", ".join(elements)}]}}'

    elements = ["null", *EXACT_VALUES]
    df = make_df(spark, [(build_payload(["0", *elements, "{}"]),)], "text string")
    (filtered_json,) = df.select(
        remove_array_elements("text", "c", "array(0, 9)")
    ).first()
    assert exactly(filtered_json) == exactly(build_payload(elements))


def test_extracts_field_after_very_long_value(spark):
    text = json.dumps({"text": "x" * 300_000, "b": ["misshapen"], "a": "last"})
    (row,) = collect_records(
        extract_fields(make_df(spark, [(text,)], "text string"), "text", PATHS)
    )
    assert row["top"] == "last"
