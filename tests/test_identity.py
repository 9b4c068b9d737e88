"""Validate duplicate detection against brute-force pairwise comparison and held-out links."""

import json
import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from clinlake.models.agreement import (
    COMPARISON_LEVELS,
    MISSING,
    OUTCOMES,
    compute_match_margin,
    derive_match_rules,
)
from clinlake.models.linear import load_weights
from clinlake.models.linkage import (
    LINKAGE_MODEL,
    PATIENT_PERSONS,
    build_comparison_records,
    link_patients,
    extract_linked_pairs,
)
from clinlake.operators.similarity import find_similar_pairs
from clinlake.queries.identity import duplicate_patient_candidates
from clinlake.resources import PATIENT
from clinlake.schemas import BRONZE_COLUMNS, silver_columns
from clinlake.sources.lakehouse import Lakehouse
from tests import plain
from tests.compare import assert_same_rows, collect_records, rows
from tests.made_up import bronze_row, make_df, make_patient, utc


@pytest.mark.parametrize("crowded_from", [2, 1000])
def test_finds_all_similar_pairs_regardless_of_bucket_splitting(spark, crowded_from):
    rng = Random(0)
    names = ("".join(rng.choices("abж😀", k=rng.randrange(9))) for _ in range(260))
    records = sorted({(rng.choice("xy"), name) for name in names})
    expected = [
        (block_a, a, b, distance)
        for (block_a, a), (block_b, b) in combinations(records, 2)
        if block_a == block_b and (distance := plain.edit_distance(a, b)) <= 2
    ]
    df = make_df(spark, records, "born string, name string")
    assert_same_rows(find_similar_pairs(df, "born", "name", 2, crowded_from), expected)


def test_similarity_join_scales_with_long_common_prefixes_and_suffixes(spark):
    rng = Random(1)
    infixes = sorted(
        {"".join(rng.choices("abж😀", k=rng.randrange(8))) for _ in range(300)}
    )
    padded = {infix: "unknown😀" * 100 + infix + "a" * 500 for infix in infixes}
    expected = [
        ("x", *sorted([padded[a], padded[b]]), distance)
        for a, b in combinations(infixes, 2)
        if (distance := plain.edit_distance(a, b)) <= 2
    ]
    df = make_df(
        spark, [("x", text) for text in padded.values()], "born string, name string"
    )
    assert_same_rows(
        find_similar_pairs(df, "born", "name", 2, crowded_from=4), expected
    )


def test_large_block_of_short_names_uses_tiled_comparison(spark, capsys):
    names = sorted(chr(0x4E00 + n // 30) + chr(0x5000 + n % 30) for n in range(1_100))
    pairs_df = find_similar_pairs(
        make_df(spark, zip(names), "name string"), "'x'", "name", 2
    )
    pairs_df.explain()
    assert "_tile" in capsys.readouterr().out
    expected = Counter(
        (a[0] != b[0]) + (a[1] != b[1]) for a, b in combinations(names, 2)
    )
    assert_same_rows(pairs_df.groupBy("distance").count(), expected.items())


def test_duplicate_candidates_match_brute_force_comparison(
    spark, dirty_dir, dirty_tables, any_size
):
    patients = {
        (row["patient_id"], birth_date, name)
        for row in dirty_tables[PATIENT.silver_table]
        if row["is_current"]
        and re.fullmatch(
            r"\d{4}-\d\d-\d\d", birth_date := row["patient_birth_date"] or ""
        )
        and (name := row["patient_full_name"].lower().replace(" ", ""))
    }
    min_distances = {}
    for (a, birth_date_a, name_a), (b, birth_date_b, name_b) in combinations(
        sorted(patients), 2
    ):
        if (
            a != b
            and birth_date_a == birth_date_b
            and (distance := plain.edit_distance(name_a, name_b)) <= 2
        ):
            min_distances[a, b] = min(distance, min_distances.get((a, b), distance))
    assert set(min_distances.values()) == {0, 1, 2}
    result = duplicate_patient_candidates(spark, str(dirty_dir))
    assert_same_rows(
        result, [(*pair, distance) for pair, distance in min_distances.items()]
    )


def test_match_rules_are_minimal_agreement_patterns_meeting_threshold():
    weights = {outcome: 0.0 for outcomes in OUTCOMES.values() for outcome in outcomes}
    weights.update(
        intercept=-9, given_name=4, family_name=6, family_typo=4, birth_day=6
    )
    rules = derive_match_rules(weights, confidence=0.6)
    assert {
        rule.levels for rule in rules if rule.min_rarity <= 0 < rule.max_rarity
    } == {
        ("given_name", "family_name"),
        ("given_name", "birth_day"),
        ("family_typo", "birth_day"),
    }


def test_linkage_recovers_held_out_links(spark, data_dir):
    lake = Lakehouse(spark, str(data_dir / "sf0.1")).copy()
    bronze = collect_records(lake.read(PATIENT.bronze_table))
    links = set(rows(extract_linked_pairs(lake.read(PATIENT.bronze_table))))
    linked_ids = sorted({patient_id for pair in links for patient_id in pair})
    held_out_ids = set(Random(0).sample(linked_ids, len(linked_ids) // 3))
    for row in bronze:
        if row["resource_id"] in held_out_ids and (
            payload := plain.parse_json_object(row["resource_json"])
        ):
            row["resource_json"] = json.dumps(payload | {"link": None})
    lake.replace(PATIENT.bronze_table, make_df(spark, bronze, BRONZE_COLUMNS))
    held_out_links = links - set(
        rows(extract_linked_pairs(lake.read(PATIENT.bronze_table)))
    )

    persons = collect_records(link_patients(lake, confidence=0.8))
    person_ids = dict(
        rows(lake.read(PATIENT_PERSONS).select("patient_id", "person_id"))
    )
    recovered = [
        person_ids[a] == person_ids[b]
        for a, b in held_out_links
        if a in person_ids and b in person_ids
    ]
    assert len(recovered) >= 30 and sum(recovered) >= 0.8 * len(recovered)
    assert sum(row["records"] for row in persons) == len(person_ids)
    assert len(persons) >= 0.9 * len(person_ids)


def test_linkage_builds_golden_record_and_does_not_merge_on_given_name_alone(
    spark, lake
):
    def make_patient_row(patient_id: str, index: int, day: int, **overrides) -> dict:
        name = [{"given": [f"Given{index}"], "family": f"{index}Family{index}{index}"}]
        defaults = {
            "name": name,
            "birthDate": f"{1930 + index}-05-17",
            "gender": "other",
        }
        return bronze_row(
            make_patient(patient_id, **defaults | overrides), utc(2024, 12, day)
        )

    bronze = [make_patient_row(f"a{index}", index, 1) for index in range(60)]
    for index in range(1, 20):
        link = [{"other": {"reference": f"Patient/a{index}"}}]
        bronze.append(make_patient_row(f"b{index}", index, 2, link=link))
    bronze.append(
        make_patient_row("again", 0, 2, city="Newtown", deceasedBoolean=False)
    )
    bronze.append(make_patient_row("older", 0, 1, address=[], deceasedBoolean=True))
    bronze.append(
        make_patient_row(
            "namesake", 70, 1, name=[{"given": ["Given0"], "family": "Else"}]
        )
    )
    lake.replace(PATIENT.bronze_table, make_df(spark, bronze, BRONZE_COLUMNS))
    lake.create(PATIENT.silver_table, silver_columns(PATIENT))

    persons = {
        row["person_id"]: row
        for row in collect_records(link_patients(lake, confidence=0.8))
    }
    assert len(persons) == 61 and persons["namesake"]["records"] == 1
    merged_values = [
        persons["a0"][name] for name in ("records", "patient_city", "patient_deceased")
    ]
    assert merged_values == [3, "Newtown", "true"]


def test_linkage_matches_brute_force_scoring(spark, lake):
    rng = Random(2)
    long_name = "Featherstonehaugh" * 4 + "ly"

    def make_patient_row(
        patient_id: str, given, family, birth_date, **overrides
    ) -> dict:
        defaults = {
            "name": [{"given": [given], "family": family}],
            "birthDate": birth_date,
        }
        return bronze_row(
            make_patient(patient_id, **defaults | overrides), utc(2024, 12, 1)
        )

    bronze = [
        make_patient_row("long", "Zed", long_name, "1931-01-01"),
        make_patient_row("mistyped", "Zed", long_name[:-1] + "i", "1931-01-01"),
    ]
    for index in range(150):
        birth_date = (
            "1900-01-01"
            if index % 3 == 0
            else f"{1940 + index % 60}-0{1 + index % 7}-17"
        )
        values = [
            f"Given{index % 12}",
            "".join(rng.choices("abcdefgh", k=7)),
            birth_date,
        ]
        bronze.append(make_patient_row(f"a{index}", *values))
        values[1] = values[1][index % 2 :]
        link = [{"other": {"reference": f"Patient/a{index}"}}] if index < 90 else []
        values_with_nulls = (value if rng.random() < 0.8 else None for value in values)
        bronze.append(make_patient_row(f"b{index}", *values_with_nulls, link=link))
    lake.replace(PATIENT.bronze_table, make_df(spark, bronze, BRONZE_COLUMNS))
    lake.create(PATIENT.silver_table, silver_columns(PATIENT))
    link_patients(lake, confidence=0.8)

    def get_deletion_variants(name: str) -> set[str]:
        return {name[:pos] + name[pos + 1 :] for pos in range(len(name) + 1)}

    def compare_field(field: str, a: dict, b: dict) -> str:
        if not all(
            any(record.get(level) for level in COMPARISON_LEVELS[field])
            for record in (a, b)
        ):
            return MISSING
        agrees = {
            level: a.get(level) and a[level] == b[level]
            for level in COMPARISON_LEVELS[field]
        }
        if field == "family":
            agrees["family_typo"] = get_deletion_variants(
                a["family_name"]
            ) & get_deletion_variants(b["family_name"])
        return next(filter(agrees.get, COMPARISON_LEVELS[field]), OUTCOMES[field][-1])

    bronze_df = lake.read(PATIENT.bronze_table)
    weights = load_weights(lake, LINKAGE_MODEL)
    patients = collect_records(
        build_comparison_records(bronze_df, lake.current(PATIENT))
    )
    matches = rows(extract_linked_pairs(bronze_df))
    for a, b in combinations(patients, 2):
        pattern = [compare_field(field, a, b) for field in COMPARISON_LEVELS]
        if (
            compute_match_margin(pattern, weights, 0.8)
            + a["rarity"] * ("birth_day" in pattern)
            >= 0
        ):
            matches.append((a["patient_id"], b["patient_id"]))
    expected = {row["patient_id"]: row["patient_id"] for row in patients}
    for pair in matches:
        merged_ids = {expected[key] for key in pair}
        expected |= {
            key: min(merged_ids)
            for key, person_id in expected.items()
            if person_id in merged_ids
        }
    assert (
        dict(rows(lake.read(PATIENT_PERSONS).select("patient_id", "person_id")))
        == expected
    )
    assert expected["mistyped"] == "long" and expected["a0"] != expected["a12"]
