"""Ranked reports and previews. Fact reports accept either gold tables or current silver rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.frames import union_all
from clinlake.operators.ranking import top_n
from clinlake.sources.lakehouse import Lakehouse

# The date column of each analytical view.
VIEW_DATE_COLUMNS = {
    "vw_patient_analytics": "birth_date",
    "vw_encounter_analytics": "encounter_date",
    "vw_observation_analytics": "observation_date",
    "vw_condition_analytics": "onset_date",
}


def get_top_patients_by_encounters(summary: DataFrame, limit: int) -> DataFrame:
    """Return the patient summary rows with the most encounters."""
    patient_columns = [
        "patient_id",
        "patient_full_name",
        "patient_gender",
        "patient_age",
    ]
    df = summary.select(
        *patient_columns,
        "total_encounters",
        "total_observations",
        "total_conditions",
        "first_encounter_date",
        "last_encounter_date",
    )
    return top_n(df, [F.desc("total_encounters"), *patient_columns], limit)


def get_most_frequent(
    df: DataFrame, columns: Sequence[str], count_column: str, limit: int
) -> DataFrame:
    """Return the most frequent combinations of `columns`, with row counts in `count_column`."""
    counts = df.groupBy(*columns).agg(F.count("*").alias(count_column))
    return top_n(counts, [F.desc(count_column), *columns], limit)


def rank_encounter_mix(encounters: DataFrame) -> DataFrame:
    """Rank each combination of status and class by encounter count."""
    group_keys = ["encounter_status", "encounter_class"]
    rank_window = Window.orderBy(
        F.desc("encounter_count"), *group_keys
    )  # One row per pair of codes.
    return (
        encounters.groupBy(*group_keys)
        .agg(F.count("*").alias("encounter_count"))
        .withColumn("position", F.row_number().over(rank_window).cast("long"))
    )


def get_latest_rows(bronze: DataFrame, limit: int) -> DataFrame:
    """Return the most recently extracted rows of a bronze table, without their payloads."""
    df = bronze.select(
        "resource_id",
        "resource_type",
        "extraction_timestamp",
        "ingestion_date",
        "source_page",
    )
    order_columns = [
        F.desc("extraction_timestamp"),
        "source_page",
        "resource_id",
        "resource_type",
    ]
    return top_n(df, order_columns, limit)


def preview_history(
    history: DataFrame, key: str, attributes: Sequence[str], limit: int
) -> DataFrame:
    """Return the first `limit` versions in a silver table, ordered by key and effective dates."""
    date_columns = ["effective_start_date", "effective_end_date"]
    df = history.select(key, *attributes, "record_hash", *date_columns, "is_current")
    return top_n(
        df, [key, *date_columns, *attributes, "record_hash", "is_current"], limit
    )


def summarize_views(lake: Lakehouse) -> DataFrame:
    """Query each published view by name for its row count, distinct patients and date range."""
    return union_all(
        lake.spark.table(lake.name(view)).selectExpr(
            f"'{view}' AS view_name",
            "count(*) AS row_count",
            "count(DISTINCT patient_id) AS distinct_patients",
            f"min({date_column}) AS first_date",
            f"max({date_column}) AS last_date",
        )
        for view, date_column in VIEW_DATE_COLUMNS.items()
    )
