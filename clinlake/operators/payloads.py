"""Extract multiple fields from a JSON string with a single parse.

`get_json_object` reparses the whole string for every path, so the paths are compiled into one
`from_json` schema instead. The rare rows that don't match that schema fall back to per-path
extraction, so that one field with an unexpected type never nulls out the others.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.schemas import quoted

# Randomly generated so that it does not collide with input data.
_SENTINEL = f"seal{uuid4().hex[:16]}"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'misfit')"
)
_PATH_SEGMENT_PATTERN = re.compile(r"\[[\d*]+\]|\w+")
_DOCUMENT_SQL = f"parsed.{_SENTINEL}['document']"
_IS_VALID_SQL = (
    f"parsed.misfit IS NULL AND map_keys(parsed.{_SENTINEL}) <=> array('document', '{_SENTINEL}')"
    f" AND {_DOCUMENT_SQL} IS NOT NULL"
)

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'

# Captures the text before the next unquoted number with a fraction or exponent, then that number.
_NEXT_DECIMAL_PATTERN = (
    rf'\G((?:[^"\d-]++|"{_STRING_CONTENT_PATTERN}"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)

# Takes SQL for a parsed value and for whether it was a JSON string; returns SQL for the output.
_PostProcessor = Callable[[str, str], str]


def extract_fields(df: DataFrame, json_col: str, paths: Mapping[str, str]) -> DataFrame:
    """Add one column per path, and `is_object`: whether `json_col` is a single valid JSON object.

    Paths look like `name[0].family`. Values, including numbers and booleans, are returned as
    strings. A path with one `[*]`, like `link[*].url`, returns an array with one value per source
    element. Missing paths, non-scalar values and invalid JSON return null.
    """

    def scalar_or_null(value: str, is_string: str) -> str:
        return f"IF(ascii({value}) IN (91, 123) AND NOT {is_string}, NULL, {value})"

    return _read(df, json_col, json_col, paths, scalar_or_null)


def extract_json_fields(
    df: DataFrame, json_col: str, paths: Mapping[str, str]
) -> DataFrame:
    """Like `extract_fields`, but return values of any type as JSON, preserving numeric precision.

    Spark would convert decimals to doubles, so they are parsed as sentinel-prefixed strings.
    """
    leaf_names = "|".join(
        _PATH_SEGMENT_PATTERN.findall(path)[-1] for path in paths.values()
    )
    flagged_df = df.selectExpr(
        "*",
        rf"""explode(array({json_col} RLIKE r'"(?:{leaf_names})"\s*:\s*"')) AS _has_strings""",
    )

    def as_json(value: str, is_string: str) -> str:
        return f"IF(_has_strings AND {is_string}, to_json({value}::variant), {_decode_decimals(value)})"

    return _read(flagged_df, json_col, _encode_decimals(json_col), paths, as_json).drop(
        "_has_strings"
    )


def remove_array_elements(json_col: str, array_field: str, indices: str) -> Column:
    """Remove the elements at `indices` from `array_field` of a valid JSON object.

    All strings are temporarily tagged, as they are otherwise indistinguishable from other parsed
    values.
    """
    tag = _SENTINEL.upper()

    def as_json(value: str) -> str:
        requoted = f"to_json({value}::variant)"
        return (
            f"IF(startswith({value}, '{tag}'), {requoted}, coalesce({value}, 'null'))"
        )

    tagged = (
        f"""regexp_replace({json_col}, r'"({_STRING_CONTENT_PATTERN})"', '"{tag}$1"')"""
    )
    filtered = f"filter(from_json(m.value, 'array<string>'), (e, at) -> !array_contains({indices}, at))"
    array_json = (
        f"concat('[', array_join(transform({filtered}, e -> {as_json('e')}), ','), ']')"
    )
    value = f"IF(m.key = '{tag}{array_field}', {array_json}, {as_json('m.value')})"
    entries = (
        f"map_entries(from_json({_encode_decimals(tagged)}, 'map<string, string>'))"
    )
    object_body = f"array_join(transform({entries}, m -> concat({as_json('m.key')}, ':', {value})), ',')"
    return F.expr(
        f"concat('{{', replace({_decode_decimals(object_body)}, '{tag}'), '}}')"
    )


def parse_as_map(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Add the top-level fields as a string map; null unless `json_col` is a single JSON object."""
    map_sql = _strict_parse_sql(
        json_col, "map<string, string>", f"IF({_IS_VALID_SQL}, {_DOCUMENT_SQL}, NULL)"
    )
    return df.selectExpr("*", f"explode({map_sql}) AS {output_col}")


def is_json_object(json_col: str) -> str:
    """Return a SQL predicate that checks whether a column holds exactly one valid JSON object."""
    return f"{_strict_parse_sql(json_col, 'struct<>', _IS_VALID_SQL)}[0]"


def _read(
    df: DataFrame,
    json_col: str,
    source_sql: str,
    paths: Mapping[str, str],
    postprocess: _PostProcessor,
) -> DataFrame:
    """Extract `paths` from `source_sql`, which is `json_col` or a preprocessed form of it."""
    split_paths = [_PATH_SEGMENT_PATTERN.findall(path) for path in paths.values()]

    def struct_sql(*values: str) -> str:
        aliased = (
            f"{value} AS {name}" for value, name in zip(values, ["is_object", *paths])
        )
        return f"struct({', '.join(aliased)})"

    def is_string_sql(path: str) -> str:
        return f"schema_of_variant(try_variant_get(try_parse_json({json_col}), {path})) <=> 'STRING'"

    def postprocess_field(name: str, path: str) -> str:
        array_path, wildcard, element_path = path.partition("[*]")
        if not wildcard:
            return postprocess(f"found.{name}", is_string_sql(f"'$.{path}'"))
        element = postprocess(
            "element",
            is_string_sql(f"concat('$.{array_path}[', place, ']{element_path}')"),
        )
        return f"transform(found.{name}, (element, place) -> {element})"

    parsed_struct = struct_sql(
        "true", *(_parsed_path_sql(_DOCUMENT_SQL, segments) for segments in split_paths)
    )
    fallback_struct = struct_sql(
        "true", *(_text_path_sql(source_sql, path) for path in paths.values())
    )
    invalid_struct = struct_sql("false", *("NULL" for _ in paths))
    fields = f"IF({_IS_VALID_SQL}, {parsed_struct}, IF({is_json_object(json_col)}, {fallback_struct}, {invalid_struct}))"
    output_struct = struct_sql(
        "found.is_object", *(postprocess_field(*item) for item in paths.items())
    )
    extract_sql = f"inline(transform({_strict_parse_sql(source_sql, _schema_from_paths(split_paths), fields)}, found -> {output_struct}))"
    passthrough_cols = (
        quoted(name) for name in df.columns if name not in ("is_object", *paths)
    )
    return df.selectExpr(*passthrough_cols, extract_sql)


def _encode_decimals(json_sql: str) -> str:
    return f"""regexp_replace({json_sql}, r'{_NEXT_DECIMAL_PATTERN}', '$1"{_SENTINEL}$2"')"""


def _decode_decimals(json_sql: str) -> str:
    return f"""regexp_replace({json_sql}, '"?{_SENTINEL}([-+.0-9eE]+)"?', '$1')"""


def _strict_parse_sql(json_sql: str, schema: str, result_sql: str) -> str:
    """Return SQL for a one-element array of `result_sql`, with `parsed` bound to the parsed JSON.

    Spark ignores trailing content after the first JSON value. To detect it, the input is wrapped in
    an envelope that parses to just the document and a sentinel key only if the input is one value.
    Unpacking the array with a generator keeps Catalyst from repeating the parse in later filters.
    """
    envelope = f"""concat('{{"{_SENTINEL}":{{"document":', {json_sql}, ',"{_SENTINEL}":null}}}}')"""
    parse_sql = f"from_json({envelope}, '{_SENTINEL} map<string, {schema}>, misfit string', {_STRICT_JSON_OPTIONS})"
    return f"transform(array({parse_sql}), parsed -> {result_sql})"


def _schema_from_paths(paths: Iterable[list[str]]) -> str:
    """Build the minimal DDL schema that covers all paths, each given as a list of segments."""
    paths = [segments for segments in paths if segments]
    if not paths:
        return "string"
    if paths[0][0].startswith("["):
        return f"array<{_schema_from_paths(segments[1:] for segments in paths)}>"
    fields = (
        f"`{name}`: {_schema_from_paths(segments[1:] for segments in paths if segments[0] == name)}"
        for name in dict.fromkeys(segments[0] for segments in paths)
    )
    return f"struct<{', '.join(fields)}>"


def _parsed_path_sql(value: str, segments: list[str]) -> str:
    """Return SQL that extracts the path given by `segments` from a parsed value."""
    for index, segment in enumerate(segments):
        if segment == "[*]":
            return f"transform({value}, element -> {_parsed_path_sql('element', segments[index + 1 :])})"
        value = (
            f"get({value}, {segment[1:-1]})"
            if segment.startswith("[")
            else f"{value}.`{segment}`"
        )
    return value


def _text_path_sql(json_sql: str, path: str) -> str:
    """Return SQL that extracts one path from an unparsed JSON string."""
    array_path, wildcard, element_path = path.partition("[*]")
    if wildcard:
        parent_path, _, name = array_path.rpartition(".")
        parent_sql = _text_path_sql(json_sql, parent_path) if parent_path else json_sql
        array_expr = f"from_json({parent_sql}, '`{name}` array<string>').`{name}`"
        element_sql = (
            _text_path_sql("element", element_path.lstrip("."))
            if element_path
            else "element"
        )
        return f"transform({array_expr}, element -> {element_sql})"
    if path.endswith("]"):
        # get_json_object would return the string 'null' for a null array element.
        array_expr, _, index = path[:-1].rpartition("[")
        return f"get({_text_path_sql(json_sql, array_expr + '[*]')}, {index})"
    return f"get_json_object({json_sql}, '$.{path}')"
