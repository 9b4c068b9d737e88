"""Compute statistics and monitoring sessions from the bronze observation stream.

Readings are often recorded months late and must still be included, so neither job uses a watermark.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clinlake.frames import union_all, with_columns_no_pushdown
from clinlake.functions.numbers import is_finite, number
from clinlake.functions.text import strip_reference_prefix
from clinlake.functions.times import instant, month_of, utc_date, utc_hour
from clinlake.operators.ordered import OrderedGroups
from clinlake.operators.skew import lookup_join
from clinlake.operators.temporal import merge_intervals
from clinlake.plans.records import parse_keyed_payloads
from clinlake.plans.upsert import upsert
from clinlake.resources import OBSERVATION, PATIENT
from clinlake.schemas import PARTITION_COLUMN
from clinlake.sources.lakehouse import Lakehouse, ProgressMarker
from clinlake.sources.scratch import materialize_with_metrics
from clinlake.streaming.dedup import deduplicate_stream
from clinlake.streaming.sinks import each_batch, upsert_to

HOURLY_STATISTICS = "observation_hours"
MONITORING_SESSIONS = "monitoring_sessions"

# Sessions are partitioned by month; this partition holds sessions that span multiple months.
_SPANNING = "spanning"


def keep_hourly_statistics(bronze: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Maintain the count, min, max and mean of distinct readings per code and measurement hour."""
    # Adding zero normalizes -0.0 to 0.0; the state store would otherwise treat them as distinct.
    readings = (
        _parse_timestamped_observations(bronze, "observation_code", "observation_value")
        .withColumn("value", number("observation_value") + 0.0)
        .filter(F.isnotnull("observation_code") & is_finite("value"))
        .select(OBSERVATION.key, "observation_code", "observed_at", "value")
    )
    hourly_stats = (
        deduplicate_stream(readings)
        .groupBy("observation_code", utc_hour("observed_at").alias("hour_start"))
        .agg(
            F.count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.mean("value").alias("mean_value"),
        )
        .withColumn(PARTITION_COLUMN, month_of(utc_date("hour_start")))
    )
    return upsert_to(
        hourly_stats, lake, HOURLY_STATISTICS, ["observation_code", "hour_start"]
    )


def keep_sessions(
    bronze: DataFrame, lake: Lakehouse, pause: timedelta = timedelta(minutes=30)
) -> DataStreamWriter:
    """Sessionize each patient's readings, starting a new session after a gap longer than `pause`.

    Without a watermark, Spark's session window would have to emit all sessions in every batch.
    Instead, new readings are merged with the stored sessions of only the affected patients and
    months, and only the sessions that change are replaced.
    """
    readings = (
        _parse_timestamped_observations(bronze, "patient_reference")
        .filter("patient_reference IS NOT NULL")
        .withColumn(
            "patient_id", strip_reference_prefix("patient_reference", PATIENT.name)
        )
        .select(OBSERVATION.key, "patient_id", "observed_at")
    )
    initial_sessions = deduplicate_stream(readings).selectExpr(
        "patient_id",
        "observed_at AS session_start",
        "observed_at AS session_end",
        "1L AS readings",
    )
    lake.create(
        MONITORING_SESSIONS,
        {**dict(initial_sessions.dtypes), PARTITION_COLUMN: "string"},
    )
    start = F.col("session_start")
    end = F.col("session_end")
    session_keys = ["patient_id", "session_start"]

    def merge_batch(batch: DataFrame, marker: ProgressMarker) -> None:
        incoming = materialize_with_metrics(
            batch,
            "readings",
            months=F.flatten(F.collect_set(_months_near(start, pause))),
        )
        partition_filter = F.col(PARTITION_COLUMN).isin(
            _SPANNING, *incoming.measures["months"]
        )
        candidates = (
            lake.scan(MONITORING_SESSIONS)
            .filter(partition_filter)
            .drop(PARTITION_COLUMN)
        )
        existing = lookup_join(
            candidates, incoming.select("patient_id"), ["patient_id"], "semi"
        )
        combined = union_all(
            [existing, incoming.rows.withColumn("is_changed", F.lit(True))]
        )
        aggregations = [
            F.sum("readings").alias("readings"),
            F.max("is_changed").alias("is_changed"),
        ]
        ordered = OrderedGroups.of(
            combined, ["patient_id"], ["session_start", "session_end"], aggregations
        )
        sessions = materialize_with_metrics(
            merge_intervals(ordered, aggregations, pause), "sessions"
        ).rows

        replaced_keys = existing.select(*session_keys).join(
            sessions.filter("is_changed IS NULL"), session_keys, "anti"
        )
        start_month, end_month = (month_of(utc_date(bound)) for bound in (start, end))
        changed = sessions.filter("is_changed").drop("is_changed")
        changed = changed.withColumn(
            PARTITION_COLUMN,
            F.when(start_month == end_month, start_month).otherwise(_SPANNING),
        )
        upsert(
            lake,
            MONITORING_SESSIONS,
            changed,
            materialize_with_metrics(replaced_keys, "absorbed"),
            marker,
            partition_filter,
        )

    return each_batch(initial_sessions, lake, MONITORING_SESSIONS, merge_batch)


def _months_near(timestamp: Column, max_gap: timedelta) -> Column:
    """Return the UTC months that overlap the range `timestamp` +/- `max_gap`."""
    gap_micros = max_gap // timedelta(microseconds=1)
    bounds = (
        F.timestamp_micros(F.unix_micros(timestamp) + offset)
        for offset in (-gap_micros, gap_micros)
    )
    return F.array_distinct(F.transform(F.sequence(*map(utc_date, bounds)), month_of))


def _parse_timestamped_observations(bronze: DataFrame, *columns: str) -> DataFrame:
    """Parse the given silver columns from observations with an id and a valid `observed_at`."""
    paths = {
        name: OBSERVATION.paths[name] for name in ("observation_effective", *columns)
    }
    payloads = parse_keyed_payloads(bronze, OBSERVATION.key, paths)
    timestamped = with_columns_no_pushdown(
        payloads, observed_at=instant("observation_effective")
    )
    return timestamped.filter("observed_at IS NOT NULL")
