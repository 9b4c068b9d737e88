from datetime import date
from hashlib import sha256
from math import inf, nan

from pyspark.sql import functions as F

from clinlake.functions.numbers import number
from clinlake.functions.text import (
    normalize_code,
    full_name,
    strip_reference_prefix,
    record_hash,
    extract_relative_id,
)
from clinlake.functions.times import (
    age_in_years,
    instant,
    minutes_between,
    utc_date,
    utc_hour,
    written_date,
)
from tests.compare import assert_same_rows
from tests.made_up import make_df, utc


def assert_maps(spark, column, expected: dict) -> None:
    input_df = make_df(spark, [(text,) for text in expected], "text string")
    assert_same_rows(input_df.select("text", column.alias("result")), expected.items())


def test_instant_applies_offset_and_defaults_to_utc(spark):
    expected = {
        "2024-01-01T23:30:00-05:00": utc(2024, 1, 2, 4, 30),
        "2024-01-01T23:30:00.25Z": utc(2024, 1, 1, 23, 30, 0, 250_000),
        "2024-01-01T23:30+0530": utc(2024, 1, 1, 18),
        "2024-03-10T02:30:00": utc(2024, 3, 10, 2, 30),
        "2024-03-10 02:30": utc(2024, 3, 10, 2, 30),
        "2024-01-01T10Z": utc(2024, 1, 1, 10),
        "2024-01-01T10-05": utc(2024, 1, 1, 15),
        "2024-01-01T10:00:00,5Z": utc(2024, 1, 1, 10, 0, 0, 500_000),
        "2024-02-29": utc(2024, 2, 29),
        "2024-05": utc(2024, 5, 1),
        "1900": utc(1900, 1, 1),
    }
    assert_maps(spark, instant("text"), expected)


def test_invalid_iso_timestamps_parse_to_null(spark):
    invalid = [
        None,
        "",
        "now",
        "10:30",
        "2024-1-5",
        "2023-02-30",
        "17/04/2024",
        "2024-13",
        "2024\n",
    ]
    assert_maps(
        spark, instant("text"), dict.fromkeys([*invalid, "2024-01-01T25:00:00Z"])
    )
    assert_maps(
        spark, written_date("text"), dict.fromkeys([*invalid, "2024-01-01 junk"])
    )


def test_written_date_ignores_offset_and_utc_date_applies_it(spark):
    text = "2024-01-01T23:30:00-05:00"
    assert_maps(
        spark, written_date("text"), {text: date(2024, 1, 1), "1980": date(1980, 1, 1)}
    )
    assert_maps(spark, utc_date(instant("text")), {text: date(2024, 1, 2)})


def test_pre_epoch_timestamps_round_down_to_day_and_hour(spark):
    text = "1969-12-31T23:59:59.5Z"
    assert_maps(spark, utc_date(instant("text")), {text: date(1969, 12, 31)})
    assert_maps(spark, utc_hour(instant("text")), {text: utc(1969, 12, 31, 23)})


def test_durations_use_whole_seconds_and_may_be_negative(spark):
    minutes = minutes_between(
        F.lit(utc(2024, 1, 1, 10, 0, 0, 900_000)), instant("text")
    )
    assert_maps(
        spark, minutes, {"2024-01-01T10:00:30.1Z": 0.5, "2024-01-01T09:00": -60.0}
    )


def test_age_counts_completed_years(spark):
    age = age_in_years(written_date("text"), F.lit(date(2025, 2, 28)))
    expected = {
        "2000-02-28": 25,
        "2000-02-29": 25,
        "2000-03-01": 24,
        "2031-05-15": -7,
        "": None,
    }
    assert_maps(spark, age, expected)


def test_number_parses_only_decimal_strings(spark):
    valid = {" 80 ": 80.0, "-1.5e2": -150.0, "+.5": 0.5, "NaN": nan, "-Infinity": -inf}
    invalid = dict.fromkeys([None, "", "<5", "7,2", "5d", "0x10", "1e", "\t5"])
    assert_maps(spark, number("text"), valid | invalid)


def test_normalize_code_lowercases_and_trims_spaces_but_not_tabs(spark):
    assert_maps(
        spark,
        normalize_code("text"),
        {" MALE ": "male", "\tOther": "\tother", None: None},
    )


def test_strips_only_one_exact_prefix_from_reference(spark):
    expected = {"Patient/7": "7", "Patient/Patient/7": "Patient/7", None: None}
    unmatched_refs = ["patient/7", "https://a.example/Patient/7"]
    assert_maps(
        spark,
        strip_reference_prefix("text", "Patient"),
        expected | {ref: ref for ref in unmatched_refs},
    )
    assert_maps(
        spark,
        extract_relative_id("text", "Patient"),
        expected | dict.fromkeys(unmatched_refs),
    )


def test_full_name_skips_nulls_and_record_hash_preserves_their_position(spark):
    names_df = make_df(
        spark, [("Åsa", None), (None, "Åsa"), (None, None)], "a string, b string"
    )
    expected = [("Åsa", "Åsa||"), ("Åsa", "||Åsa"), ("", "||")]
    assert_same_rows(
        names_df.select(full_name("a", "b"), record_hash(["a", "b"])),
        [
            (name, sha256(hash_input.encode()).hexdigest())
            for name, hash_input in expected
        ],
    )
