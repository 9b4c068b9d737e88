"""Record linkage: learn match weights from explicit links and merge each person's records.

Candidate pairs are never generated. Agreement at a comparison level means that two records share a
key, so each combination of levels that could reach the match threshold is a blocking key. Grouping
by those keys and by missing-field pattern finds every match the model would accept.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.analytics.identity import extract_patient_links
from clinlake.concurrency import run_concurrently
from clinlake.frames import create_literal_df, union_all, with_columns_no_pushdown
from clinlake.functions.text import full_name, normalize_name
from clinlake.functions.times import is_partial_date, written_date
from clinlake.models.agreement import (
    COMPARISON_LEVELS,
    MISSING,
    OUTCOMES,
    MatchRule,
    estimate_weights,
    compute_match_margin,
    derive_match_rules,
)
from clinlake.models.linear import load_weights, report_model_metrics, save_weights
from clinlake.operators.graphs import connected_components
from clinlake.operators.ranking import latest_per_key
from clinlake.operators.skew import lookup_join
from clinlake.plans.records import get_latest_records
from clinlake.resources import PATIENT
from clinlake.sources.lakehouse import Lakehouse
from clinlake.sources.scratch import (
    MaterializedFrame,
    materialize,
    materialize_with_metrics,
)

LINKAGE_MODEL = "linkage_model"
PATIENT_PERSONS = "patient_persons"
PERSONS = "persons"

# Lower bound on the frequency of a birth date: one day in a century.
_MIN_BIRTH_DATE_FREQUENCY = 1 / 36_525

_EXACT_LEVELS = [
    level
    for levels in COMPARISON_LEVELS.values()
    for level in levels
    if level != "family_typo"
]
_ATTRIBUTES = tuple(PATIENT.paths)

# A field counts as present if it is non-null at this comparison level.
_COARSEST_LEVELS = {
    field: levels[-1] for field, levels in COMPARISON_LEVELS.items()
} | {"family": "family_name"}


def link_patients(lake: Lakehouse, confidence: float) -> DataFrame:
    """Fit and save the model, assign every patient id to a person, and return the merged persons.

    Records belong to the same person if they are connected by explicit links or by matches with a
    probability of at least `confidence`.
    """
    bronze = lake.read(PATIENT.bronze_table)
    records, links = run_concurrently(
        lake.spark,
        lambda: materialize_with_metrics(
            build_comparison_records(bronze, lake.current(PATIENT)), "records"
        ),
        lambda: materialize(extract_linked_pairs(bronze), "links"),
    )
    fit_linkage(lake, records, links, confidence)

    rules = derive_match_rules(load_weights(lake, LINKAGE_MODEL), confidence)
    components = connected_components(
        links.unionByName(find_match_links(records.rows, rules))
    )
    patient_persons = records.rows.join(
        components, F.expr("patient_id = node"), "left"
    ).selectExpr(
        "patient_id",
        "coalesce(component, patient_id) AS person_id",
        *_ATTRIBUTES,
        "birth_day IS NOT NULL AS has_full_birth_date",
        "extraction_timestamp",
    )
    lake.replace(PATIENT_PERSONS, patient_persons)
    lake.replace(PERSONS, merge_person_records(lake.read(PATIENT_PERSONS)))
    return lake.read(PERSONS)


def extract_linked_pairs(bronze: DataFrame) -> DataFrame:
    """Return the distinct unordered id pairs linked in any payload, as `node` and `other`."""
    pair = [
        "least(patient_id, linked_id) AS node",
        "greatest(patient_id, linked_id) AS other",
    ]
    return (
        extract_patient_links(bronze)
        .filter("patient_id != linked_id")
        .selectExpr(*pair)
        .distinct()
    )


def build_comparison_records(bronze: DataFrame, current: DataFrame) -> DataFrame:
    """Return the latest record per id across both layers, with a column per exact comparison level.

    `rarity` is the birth date's negative log frequency, and `lacks` has a missing flag per field.
    """
    columns = ["patient_id", "extraction_timestamp", *_ATTRIBUTES]
    combined = (
        get_latest_records(bronze, PATIENT)
        .select(*columns)
        .unionByName(current.select(*columns))
    )
    birth_date = written_date("patient_birth_date")
    latest = latest_per_key(combined, ["patient_id"], columns[1:]).withColumn(
        "birth_day",
        F.when(~is_partial_date("patient_birth_date"), birth_date).cast("string"),
    )
    latest = materialize_with_metrics(latest, "patients")
    frequency_excluding_pair = F.greatest(F.count("*") - 2, F.lit(0)) / max(
        latest.count, 1
    )
    rarity = (-F.log(frequency_excluding_pair + _MIN_BIRTH_DATE_FREQUENCY)).alias(
        "rarity"
    )
    rarity_lookup = materialize_with_metrics(
        latest.rows.groupBy("birth_day").agg(rarity), "birth_days"
    )

    def normalize_key(column: str) -> Column:
        return F.nullif(normalize_name(column), F.lit(""))

    records = lookup_join(latest.rows, rarity_lookup, ["birth_day"]).select(
        "*",
        normalize_key("patient_given_name").alias("given_name"),
        normalize_key("patient_family_name").alias("family_name"),
        F.year(birth_date).cast("string").alias("birth_year"),
        F.nullif(normalize_key("patient_gender"), F.lit("unknown")).alias("gender"),
        F.concat(
            normalize_key("patient_city"), F.lit(" "), normalize_key("patient_state")
        ).alias("town"),
        normalize_key("patient_state").alias("state"),
    )
    return records.withColumn(
        "lacks", F.array(*map(F.isnull, _COARSEST_LEVELS.values()))
    )


def fit_linkage(
    lake: Lakehouse, records: MaterializedFrame, links: DataFrame, confidence: float
) -> None:
    """Fit and save match weights from the links, and report how many links the model recovers."""
    comparisons, chance_agreements = run_concurrently(
        lake.spark,
        lambda: materialize(_compared(links, records), "compared"),
        lambda: _estimate_chance_agreements(records.rows),
    )
    patterns = (
        comparisons.groupBy(*COMPARISON_LEVELS).count().collect()
    )  # A few hundred rows at most.
    pattern_counts = {tuple(pattern): pair_count for *pattern, pair_count in patterns}
    weights = estimate_weights(pattern_counts, chance_agreements, records.count)
    save_weights(lake, LINKAGE_MODEL, weights)

    margins = create_literal_df(
        lake.spark,
        [
            (*pattern, compute_match_margin(pattern, weights, confidence))
            for pattern in pattern_counts
        ],
        {**dict.fromkeys(COMPARISON_LEVELS, "string"), "margin": "double"},
    )
    metrics = comparisons.join(
        F.broadcast(margins), list(COMPARISON_LEVELS)
    ).selectExpr(
        "count(*) AS linked_pairs",
        "count_if(margin + IF(birth = 'birth_day', rarity, 0) >= 0) AS matched_by_model",
    )
    report_model_metrics(lake, LINKAGE_MODEL, metrics)


def find_match_links(records: DataFrame, rules: Sequence[MatchRule]) -> DataFrame:
    """Link each `node` to the smallest `other` ids it matches under each rule's blocking key.

    Records with the same key and missing fields have the same matches, so one representative per
    group is enough.
    """
    fields_ddl = "levels array<string>, margin double, if_missing array<double>, min_rarity double"
    rules_json = F.lit(json.dumps([rule._asdict() for rule in rules]))
    applicable_rules = F.filter(
        F.from_json(rules_json, f"array<struct<{fields_ddl}, max_rarity double>>"),
        lambda rule: (rule.min_rarity <= F.col("rarity"))
        & (F.col("rarity") < rule.max_rarity),
    )
    entries = ", ".join(f"'{level}', {level}" for level in _EXACT_LEVELS)
    keyed = (
        with_columns_no_pushdown(
            records, spellings=F.expr(_deletion_variant_hashes("family_name"))
        )
        .select("*", F.inline(applicable_rules))
        .withColumn(
            "parts",
            F.expr(f"transform(levels, l -> map({entries}, 'family_typo', '')[l])"),
        )
        .filter("forall(parts, part -> part IS NOT NULL)")
        .selectExpr(
            *("patient_id AS node", "lacks", "if_missing", "levels", "parts"),
            "margin + IF(array_contains(levels, 'birth_day'), rarity, 0) AS margin",
            "explode(IF(array_contains(levels, 'family_typo'), spellings, array(0L))) AS spelling",
        )
        .withColumn(
            "key", F.expr("unhex(md5(to_json(struct(levels, parts, spelling))))")
        )
    )
    keyed = materialize(keyed.drop("levels", "parts", "spelling"), "keys")
    representatives = keyed.groupBy("key", F.col("lacks").alias("other_lacks")).agg(
        F.min("node").alias("other")
    )
    field_indices = range(len(COMPARISON_LEVELS))
    adjustments = (
        f"IF(lacks[{i}] OR other_lacks[{i}], if_missing[{i}], 0)" for i in field_indices
    )
    is_match = f"node != other AND margin + {' + '.join(adjustments)} >= 0"
    matches = lookup_join(
        keyed,
        materialize_with_metrics(representatives, "holders"),
        ["key"],
        "inner",
        is_match,
    )
    return matches.select("node", "other")


def merge_person_records(patient_persons: DataFrame) -> DataFrame:
    """Return one row per person, taking each field group from its latest most complete record."""
    field_groups = {
        ("patient_given_name", "patient_family_name"): [],
        ("patient_gender",): [],
        ("patient_birth_date",): ["has_full_birth_date"],
        ("patient_deceased",): ["patient_deceased = 'true'"],
        ("patient_city", "patient_state", "patient_country"): [],
    }

    def best_record_expr(columns: Sequence[str], priorities: Sequence[str]) -> str:
        completeness = " + ".join(
            f"int(coalesce(trim({name}), '') != '')" for name in columns
        )
        return f"max(struct({', '.join([*priorities, completeness, 'extraction_timestamp', *columns])}))"

    agg_exprs = (
        f"{best_record_expr(*group)}.{name} AS {name}"
        for group in field_groups.items()
        for name in group[0]
    )
    return (
        patient_persons.groupBy("person_id")
        .agg(F.count("*").alias("records"), *map(F.expr, agg_exprs))
        .withColumn(
            "patient_full_name", full_name("patient_given_name", "patient_family_name")
        )
    )


def _deletion_variant_hashes(column: str) -> str:
    """Return SQL hashing a name and its one-letter deletions; names one edit apart share a hash."""
    hash_expr = f"xxhash64(overlay({column}, '', at, 1))"
    return f"array_distinct(transform(sequence(1, length({column}) + 1), at -> {hash_expr}))"


def _compared(links: DataFrame, records: MaterializedFrame) -> DataFrame:
    """Return each linked pair's comparison outcome per field and its `node` birth date `rarity`."""
    for side in ("node", "other"):
        level_exprs = (
            f"{level} AS {side}_{level}" for level in (*_EXACT_LEVELS, "rarity")
        )
        side_records = records.select(f"patient_id AS {side}", *level_exprs)
        links = lookup_join(links, side_records, [side], "inner")
    variant_hashes = ", ".join(
        _deletion_variant_hashes(f"{side}_family_name") for side in ("node", "other")
    )
    predicates = {level: f"node_{level} = other_{level}" for level in _EXACT_LEVELS}
    predicates["family_typo"] = f"arrays_overlap({variant_hashes})"

    def outcome_expr(field: str) -> str:
        missing_case = (
            f"WHEN ({predicates[_COARSEST_LEVELS[field]]}) IS NULL THEN '{MISSING}'"
        )
        cases = " ".join(
            f"WHEN {predicates[level]} THEN '{level}'"
            for level in COMPARISON_LEVELS[field]
        )
        return (
            f"CASE {missing_case} {cases} ELSE '{OUTCOMES[field][-1]}' END AS {field}"
        )

    return links.selectExpr(
        *map(outcome_expr, COMPARISON_LEVELS), "node_rarity AS rarity"
    )


def _estimate_chance_agreements(records: DataFrame) -> dict[str, float]:
    """Estimate from value frequencies how many pairs have each field and agree at each level."""
    values = records.unpivot([], _EXACT_LEVELS, "level", "value").dropna()
    value_counts = values.groupBy("level", "value").agg(F.expr("double(count(*)) AS n"))
    exact_pairs = value_counts.selectExpr("level", "n * (n - 1) / 2 AS pairs", "n")
    typo_pairs = (
        value_counts.filter("level = 'family_name'")
        .selectExpr(f"explode({_deletion_variant_hashes('value')}) AS spelling", "n")
        .groupBy("spelling")
        .agg(F.expr("(sum(n) * sum(n) - sum(n * n)) / 2 AS pairs"))
        .selectExpr("'family_typo' AS level", "pairs")
    )
    totals = (
        union_all([exact_pairs, typo_pairs])
        .groupBy("level")
        .sum("pairs", "n")
        .collect()
    )
    pair_counts, non_null_counts = (
        {row.level: row[i] for row in totals} for i in (1, 2)
    )
    pair_counts["family_typo"] = pair_counts.get("family_typo", 0) + pair_counts.get(
        "family_name", 0
    )
    field_counts = {
        field: non_null_counts.get(level, 0)
        for field, level in _COARSEST_LEVELS.items()
    }
    return pair_counts | {
        field: count * (count - 1) / 2 for field, count in field_counts.items()
    }
