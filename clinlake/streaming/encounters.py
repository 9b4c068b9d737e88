"""Join the bronze encounter stream to stored patients and to the observation stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clinlake.frames import union_all
from clinlake.functions.text import strip_reference_prefix, extract_relative_id
from clinlake.operators.skew import lookup_join
from clinlake.plans.records import parse_keyed_payloads
from clinlake.plans.upsert import upsert
from clinlake.resources import (
    ENCOUNTER,
    ENCOUNTER_PATH,
    LOOKBACK_DAYS,
    OBSERVATION,
    PATIENT,
    SUBJECT_PATH,
)
from clinlake.schemas import PARTITION_COLUMN
from clinlake.sources.lakehouse import Lakehouse, ProgressMarker
from clinlake.sources.scratch import materialize_with_metrics
from clinlake.streaming.sinks import each_batch

ENCOUNTERS_BY_STATE = "encounters_by_state"
OBSERVATION_ENCOUNTERS = "observation_encounters"
ENCOUNTER_COUNTS = "encounter_tallies"
ENCOUNTER_JOIN_INPUTS = "encounter_sightings"

_MATCH_COLUMNS = ("observation_id", "encounter_id", "encounter_class")


def count_by_state(bronze: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Count distinct encounters by ingestion date and patient state.

    Patients are read once, at job start. Streaming doesn't support distinct counts, so each
    encounter is stored once per count it contributes to, and a batch recounts only its own dates.
    """
    patient_states = (
        lake.current(PATIENT)
        .groupBy("patient_id")
        .agg(
            F.max("patient_state").alias("patient_state"), F.lit(True).alias("is_known")
        )
    )
    patient_states = materialize_with_metrics(patient_states, "patient_states")
    group_keys = ["ingestion_date", "patient_state"]
    count_columns = dict.fromkeys(["encounters", "unmatched_encounters"], "bigint")
    lake.create(
        ENCOUNTER_COUNTS,
        dict.fromkeys(
            [*group_keys, ENCOUNTER.key, "tally", PARTITION_COLUMN], "string"
        ),
    )
    lake.create(
        ENCOUNTERS_BY_STATE,
        dict.fromkeys([*group_keys, PARTITION_COLUMN], "string") | count_columns,
    )

    def update_counts(batch: DataFrame, marker: ProgressMarker) -> None:
        incoming = materialize_with_metrics(
            batch.distinct(), "encounters", days=F.collect_set("ingestion_date")
        )
        partition_filter = F.col(PARTITION_COLUMN).isin(incoming.measures["days"])
        count_entries = lookup_join(
            incoming.rows, patient_states, ["patient_id"]
        ).selectExpr(
            *group_keys,
            ENCOUNTER.key,
            "explode(IF(is_known, array('any'), array('any', 'unmatched'))) AS tally",
            f"ingestion_date AS {PARTITION_COLUMN}",
        )
        lake.append(
            ENCOUNTER_COUNTS,
            count_entries.subtract(
                lake.scan(ENCOUNTER_COUNTS).filter(partition_filter)
            ),
            marker,
        )
        grouped = (
            lake.scan(ENCOUNTER_COUNTS)
            .filter(partition_filter)
            .groupBy(*group_keys, PARTITION_COLUMN)
        )
        daily_counts = grouped.agg(
            F.expr("count_if(tally = 'any') AS encounters"),
            F.expr("count_if(tally = 'unmatched') AS unmatched_encounters"),
        )
        totals = materialize_with_metrics(daily_counts, "days")
        upsert(
            lake,
            ENCOUNTERS_BY_STATE,
            totals.rows,
            totals.select(*group_keys),
            marker,
            partition_filter,
        )

    return each_batch(
        _extract_encounter_patients(bronze), lake, ENCOUNTERS_BY_STATE, update_counts
    )


def match_observations(
    observations: DataFrame,
    encounters: DataFrame,
    lake: Lakehouse,
    within: timedelta = timedelta(LOOKBACK_DAYS),
) -> DataStreamWriter:
    """Join observations to the encounters they reference, if extracted at most `within` apart.

    Spark's stream-stream join would either need a watermark, dropping late rows, or keep joining
    all duplicates on both sides indefinitely. Instead, duplicates in each time bucket are reduced
    to their first and last extraction times, which is enough to determine every match. Each bucket
    is a partition, and a batch reads only its own and adjacent buckets.
    """
    window_micros = within // timedelta(microseconds=1)
    observation_refs = parse_keyed_payloads(
        observations, OBSERVATION.key, {"link": ENCOUNTER_PATH}
    )
    observation_refs = observation_refs.withColumn(
        ENCOUNTER.key, extract_relative_id("link", ENCOUNTER.name)
    )
    encounter_paths = {"encounter_class": ENCOUNTER.paths["encounter_class"]}
    combined = union_all(
        [
            observation_refs,
            parse_keyed_payloads(encounters, ENCOUNTER.key, encounter_paths),
        ]
    )
    lake.create(OBSERVATION_ENCOUNTERS, dict.fromkeys(_MATCH_COLUMNS, "string"))

    def join_batch(batch: DataFrame, marker: ProgressMarker) -> None:
        time_bucket = F.expr(
            f"(seen - pmod(seen, {window_micros})) DIV {window_micros}"
        ).alias(PARTITION_COLUMN)
        intervals = batch.groupBy(*_MATCH_COLUMNS, time_bucket).agg(
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
            F.lit(marker.position).alias("batch"),
        )
        intervals = materialize_with_metrics(
            intervals, "sightings", blocks=F.collect_set(PARTITION_COLUMN)
        )
        lake.append(ENCOUNTER_JOIN_INPUTS, intervals.rows, marker)
        buckets = {
            bucket + offset
            for bucket in intervals.measures["blocks"]
            for offset in (-1, 0, 1)
        }
        candidates = lake.scan(ENCOUNTER_JOIN_INPUTS).filter(
            F.col(PARTITION_COLUMN).isin(buckets)
        )
        matches = _find_new_matches(
            candidates.withColumn("is_new", F.col("batch") == marker.position),
            window_micros,
        )
        matches = materialize_with_metrics(matches, "matches")
        existing_matches = lookup_join(
            lake.read(OBSERVATION_ENCOUNTERS), matches, _MATCH_COLUMNS, "semi"
        )
        lake.append(
            OBSERVATION_ENCOUNTERS, matches.rows.subtract(existing_matches), marker
        )

    join_inputs = combined.filter("encounter_id IS NOT NULL").selectExpr(
        *_MATCH_COLUMNS, "unix_micros(extraction_timestamp) AS seen"
    )
    return each_batch(join_inputs, lake, OBSERVATION_ENCOUNTERS, join_batch)


def _extract_encounter_patients(bronze: DataFrame) -> DataFrame:
    return parse_keyed_payloads(
        bronze, ENCOUNTER.key, {"subject": SUBJECT_PATH}
    ).select(
        "ingestion_date",
        ENCOUNTER.key,
        strip_reference_prefix("subject", PATIENT.name).alias("patient_id"),
    )


def _find_new_matches(join_inputs: DataFrame, window_micros: int) -> DataFrame:
    """Return the observation-encounter matches where at least one side is new."""
    encounters = join_inputs.filter("observation_id IS NULL").selectExpr(
        "encounter_id",
        "encounter_class",
        f"first_seen - {window_micros} AS reach_start",
        f"last_seen + {window_micros} AS reach_end",
        "is_new AS is_new_encounter",
    )
    observations = join_inputs.filter("observation_id IS NOT NULL").drop(
        "encounter_class"
    )
    join_condition = "(is_new OR is_new_encounter) AND first_seen <= reach_end AND last_seen >= reach_start"
    encounter_lookup = materialize_with_metrics(encounters, "sighted")
    matches = lookup_join(
        observations, encounter_lookup, ["encounter_id"], "inner", join_condition
    )
    return matches.select(*_MATCH_COLUMNS).distinct()
