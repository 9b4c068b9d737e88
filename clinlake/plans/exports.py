"""Export pseudonymised research extracts and per-patient bundles."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.analytics.patients import age_band
from clinlake.frames import PerResource, union_resources, union_all
from clinlake.functions.text import extract_reference_id
from clinlake.functions.times import age_in_years, written_date
from clinlake.operators.ordered import OrderedGroups, group_sum, row_number
from clinlake.operators.ranking import latest_per_key
from clinlake.operators.skew import lookup_join
from clinlake.plans.gold import build_gold_rows
from clinlake.plans.records import get_latest_payloads
from clinlake.resources import (
    CONDITION,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    RESOURCES,
    SUBJECT_PATH,
    Resource,
)
from clinlake.sources.lakehouse import Lakehouse
from clinlake.sources.scratch import materialize, materialize_with_metrics

RESEARCH_EXTRACT = "research_extract"

# Columns that each gold fact table contributes to the extract.
_EVENT_COLUMNS = {
    ENCOUNTER: ("encounter_class AS event_code", "encounter_date AS day"),
    OBSERVATION: (
        "observation_code AS event_code",
        "observation_date AS day",
        "observation_value_numeric AS event_value",
        "observation_unit AS event_unit",
    ),
    CONDITION: ("condition_code AS event_code", "onset_date AS day"),
}
_DEMOGRAPHICS = ["patient_gender", "age_band", "patient_state"]

_BUNDLE_TEMPLATE = (
    '{"resourceType":"Bundle","type":"searchset","total":%d,"entry":[{"resource":%s}]}'
)

log = logging.getLogger(__name__)


def write_research_extract(
    lake: Lakehouse, secret: str, min_group: int, as_of: date
) -> DataFrame:
    """Write and return a pseudonymised extract of all current facts for current patients.

    Ids are replaced with hashes salted with `secret`, and dates with days since the patient's first
    fact. Gender, age band and state are suppressed where fewer than `min_group` exported patients
    share all three.
    """
    facts = lake.current_facts()
    events = union_resources(
        {r: _select_events(r, df, as_of) for r, df in facts.items()}
    )
    cohort = _build_study_cohort(lake.current(PATIENT), events, min_group, as_of)
    fact_patient_ids = union_all(df.select("patient_id") for df in facts.values())

    def pseudonymise(resource_name: Column, id_column: str) -> Column:
        return F.sha2(F.concat_ws("||", F.lit(secret), resource_name, id_column), 256)

    extract = lookup_join(
        events, cohort, ["patient_id"], "inner", like=fact_patient_ids
    ).select(
        pseudonymise(F.lit(PATIENT.name), "patient_id").alias("person_key"),
        "resource_name",
        pseudonymise(F.col("resource_name"), "id").alias("event_key"),
        *("event_code", "event_value", "event_unit"),
        F.datediff("day", "first_day").cast("long").alias("study_day"),
        *_DEMOGRAPHICS,
    )
    lake.replace(RESEARCH_EXTRACT, extract)
    excluded_count = fact_patient_ids.count() - (cohort.measures["facts"] or 0)
    log.info(
        "left out %d facts, and blanked %d patients",
        excluded_count,
        cohort.measures["blanked"],
    )
    return lake.read(RESEARCH_EXTRACT)


def export_bundles(bronze: PerResource, output_path: str, page_size: int) -> DataFrame:
    """Write each patient's latest payloads as paginated JSON bundles, one per line, to a new folder.

    Records are ordered by resource and then id; those without a patient reference are excluded.
    Returns one row per page, including its `body`.
    """
    latest_payloads = {
        r: get_latest_payloads(df, "id", {"link": SUBJECT_PATH})
        for r, df in bronze.items()
    }
    is_patient = F.col("resource_name") == PATIENT.name
    patient_id = F.when(is_patient, F.col("id")).otherwise(
        extract_reference_id("link", PATIENT.name)
    )
    records = union_resources(latest_payloads).select(
        patient_id.alias("patient_id"),
        F.array_position(
            F.lit([r.name for r in RESOURCES]), F.col("resource_name")
        ).alias("rank"),
        F.concat_ws("/", "resource_name", "id").alias("key"),
        # Safe to replace: in valid JSON, raw line breaks only occur as whitespace.
        F.regexp_replace("resource_json", r"[\r\n]", " ").alias("payload"),
    )
    records = materialize_with_metrics(
        records, "records", ownerless=F.count_if(F.isnull("patient_id"))
    )
    log.info("%d records belong to no patient", records.measures["ownerless"])

    linked_records = records.rows.dropna(subset="patient_id")
    payload = F.first("payload").alias("payload")
    numbered = OrderedGroups.of(
        linked_records, ["patient_id"], ["rank", "key"], [payload]
    ).scan(number=row_number(), total=group_sum(F.lit(1)))
    pages = materialize(
        numbered.per_group(lambda df: _paginate_records(df, page_size)), "bundles"
    )
    pages.select("body").write.text(output_path)
    return pages


def _select_events(
    resource: Resource, current_rows: DataFrame, as_of: date
) -> DataFrame:
    gold_rows = build_gold_rows(resource, current_rows, as_of)
    return gold_rows.selectExpr(
        "patient_id", f"{resource.key} AS id", *_EVENT_COLUMNS[resource]
    )


def _build_study_cohort(
    patients: DataFrame, events: DataFrame, min_group: int, as_of: date
):
    """Return `first_day` and demographics (suppressed for small groups) per patient with facts."""
    order_columns = [
        "created_timestamp",
        "patient_gender",
        "patient_birth_date",
        "patient_state",
    ]
    band = age_band(age_in_years(written_date("patient_birth_date"), F.lit(as_of)))
    event_stats = events.groupBy("patient_id").agg(
        F.min("day").alias("first_day"), F.count("*").alias("facts")
    )
    latest_patients = latest_per_key(
        patients, ["patient_id"], order_columns
    ).withColumn("age_band", band)
    cohort = latest_patients.select("patient_id", *_DEMOGRAPHICS).join(
        event_stats, "patient_id"
    )
    cohort = materialize(cohort, "study_patients")
    group_sizes = materialize_with_metrics(
        cohort.groupBy(*_DEMOGRAPHICS).count(), "groups"
    )
    meets_min_size = F.col("count") >= min_group
    masked = lookup_join(cohort, group_sizes, _DEMOGRAPHICS).withColumns(
        {name: F.when(meets_min_size, F.col(name)) for name in _DEMOGRAPHICS}
    )
    return materialize_with_metrics(
        masked,
        "study_patients",
        facts=F.sum("facts"),
        blanked=F.count_if(~meets_min_size),
    )


def _paginate_records(records: DataFrame, page_size: int) -> DataFrame:
    page_number = F.expr(f"(number - 1) DIV {page_size} + 1 AS page_number")
    entries = F.sort_array(F.collect_list(F.struct("number", "key", "payload"))).alias(
        "entries"
    )
    body_sql = f"""printf('{_BUNDLE_TEMPLATE}', total, array_join(entries.payload, '}},{{"resource":'))"""
    return (
        records.groupBy("patient_id", page_number, "total")
        .agg(entries)
        .selectExpr(
            *("patient_id", "page_number", "total"),
            "bigint(size(entries)) AS entry_count",
            "array_join(entries.key, ',') AS entry_keys",
            f"{body_sql} AS body",
        )
    )
