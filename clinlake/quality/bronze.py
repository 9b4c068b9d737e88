"""Bronze data quality checks: duplicates, invalid payloads, field coverage and arrival lag."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.frames import PerResource, union_resources, with_columns_no_pushdown
from clinlake.functions.numbers import parse_digits
from clinlake.functions.times import instant, start_of_day, utc_date
from clinlake.operators.payloads import parse_as_map, extract_fields
from clinlake.operators.ranking import top_per_group
from clinlake.resources import ID_PATH, LAST_UPDATED_PATH, LOOKBACK_DAYS, VERSION_PATH
from clinlake.sources.scratch import materialize

_HEADER_PATHS = {
    "business_key": ID_PATH,
    "updated_text": LAST_UPDATED_PATH,
    "type": "resourceType",
}


def with_header(bronze: DataFrame) -> DataFrame:
    """Add each payload's id as `business_key`, its `type`, and its `last_updated` timestamp."""
    parsed_df = extract_fields(bronze, "resource_json", _HEADER_PATHS)
    return with_columns_no_pushdown(parsed_df, last_updated=instant("updated_text"))


def filter_to_lookback(
    bronze: DataFrame, end_date: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the rows last updated on `end_date` (UTC) or in the preceding `days` days."""
    start = start_of_day(end_date - timedelta(days))
    end = start_of_day(end_date + timedelta(1))
    last_updated = F.col("last_updated")
    return with_header(bronze).filter((last_updated >= start) & (last_updated < end))


def with_rejection_reason(bronze: DataFrame) -> DataFrame:
    """Add the `reason` silver would drop or misparse each row, or null if the row is valid.

    The input must have a `resource_name` column holding the expected resource type.
    """
    reason_expr = """CASE WHEN NOT is_object THEN 'not_an_object'
                     WHEN business_key IS NULL THEN 'missing_id'
                     WHEN type != resource_name THEN 'wrong_type'
                     WHEN last_updated IS NULL THEN 'bad_last_updated' END"""
    return with_header(bronze).selectExpr(*bronze.columns, f"{reason_expr} AS reason")


def find_top_duplicate_ids(bronze: PerResource, limit: int) -> DataFrame:
    """Return up to `limit` of the most frequently duplicated ids in each table."""
    duplicates = (
        union_resources(bronze)
        .groupBy("resource_name", "resource_id")
        .agg(F.count("*").alias("record_count"))
        .filter("record_count > 1")
    )
    top_duplicates = top_per_group(
        duplicates, ["resource_name"], [F.desc("record_count"), "resource_id"], limit
    )
    return top_duplicates.select(
        "resource_name", "position", "resource_id", "record_count"
    )


def profile_fields(bronze: PerResource) -> DataFrame:
    """Profile each table's top-level fields: non-null rows, distinct ids and ingestion date range.

    Field lists are exploded after repartitioning by id, to avoid shuffling a row per id and field.
    """
    non_null_fields_expr = (
        "transform(filter(map_entries(members), m -> m.value IS NOT NULL), m -> m.key)"
    )
    payloads = parse_as_map(
        union_resources(bronze), "resource_json", "members"
    ).selectExpr(
        "resource_name",
        "resource_id",
        # Also count every payload under a null field name to get each table's total.
        f"array_union({non_null_fields_expr}, array(string(NULL))) AS fields",
        "1L AS row_count",
        # Cast to date to allow hash aggregation; strings would force a sort-based aggregation.
        "try_cast(ingestion_date AS date) AS first_day",
        "first_day AS last_day",
    )
    aggregations = (
        F.sum("row_count").alias("row_count"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    profile = (
        payloads.groupBy("resource_name", "resource_id", "fields")
        .agg(*aggregations)
        .repartition("resource_name", "resource_id")
        .withColumn("field_name", F.explode("fields"))
        .groupBy("resource_name", "resource_id", "field_name")
        .agg(*aggregations)
        .groupBy("resource_name", "field_name")
        .agg(*aggregations, F.count("resource_id").alias("distinct_ids"))
    )
    profile = materialize(profile, "field_profile")
    totals = profile.filter("field_name IS NULL").selectExpr(
        "resource_name", "row_count AS total"
    )
    return (
        profile.filter("field_name IS NOT NULL")
        .join(
            F.broadcast(totals), "resource_name"
        )  # Safe to broadcast: one row per resource.
        .selectExpr(
            "resource_name",
            "field_name",
            "row_count",
            "row_count / total AS share",
            "distinct_ids",
            "string(first_day) AS first_ingestion_date",
            "string(last_day) AS last_ingestion_date",
        )
    )


def compute_arrival_lag(bronze: PerResource) -> DataFrame:
    """Count each table's versions by the lag in days between source update and first extraction."""
    lag_days = F.datediff(
        utc_date(F.min("extraction_timestamp")), utc_date("last_updated")
    )
    lag_counts = (
        with_header(union_resources(bronze))
        .dropna(subset=["business_key", "last_updated"])
        .groupBy("resource_name", "business_key", "last_updated")
        .agg(lag_days.cast("long").alias("lag_days"))
        .groupBy("resource_name", "lag_days")
        .agg(F.count("*").alias("versions"))
    )
    window = Window.partitionBy(
        "resource_name"
    )  # Partitions are small: one row per lag value.
    cumulative_share = F.sum("versions").over(window.orderBy("lag_days")) / F.sum(
        "versions"
    ).over(window)
    return lag_counts.withColumn("cumulative_share", cumulative_share)


def find_stale_latest_records(bronze: PerResource) -> DataFrame:
    """Find ids for which deduplication selects a stale version, and report the cause.

    Either the older version arrived later, or both arrived in the same run and their timestamps
    sort incorrectly as strings because their UTC offsets differ.
    """
    versions_by_key = (
        with_header(union_resources(bronze))
        .filter("business_key IS NOT NULL")
        .groupBy("resource_name", "business_key")
        .agg(
            F.expr(
                "max(struct(extraction_timestamp, updated_text, last_updated)) AS winner"
            ),
            F.expr("max(struct(last_updated, extraction_timestamp)) AS newest"),
        )
    )
    same_run_expr = "newest.extraction_timestamp = winner.extraction_timestamp"
    return versions_by_key.filter(
        "winner.last_updated < newest.last_updated"
    ).selectExpr(
        "resource_name",
        "business_key",
        "winner.last_updated AS winner_updated",
        "newest.last_updated AS newest_updated",
        f"IF({same_run_expr}, 'text_order', 'late_arrival') AS cause",
    )


def find_version_gaps(bronze: PerResource) -> DataFrame:
    """Find ids with gaps in their version numbers, caused by multiple updates between polls."""
    paths = {"business_key": ID_PATH, "version_id": VERSION_PATH}
    return (
        extract_fields(union_resources(bronze), "resource_json", paths)
        .select(
            "resource_name", "business_key", parse_digits("version_id").alias("version")
        )
        .dropna()
        .groupBy("resource_name", "business_key")
        .agg(
            F.min("version").alias("first_version"),
            F.max("version").alias("last_version"),
            F.count_distinct("version").alias("versions_seen"),
        )
        .selectExpr(
            "*", "last_version - first_version + 1 - versions_seen AS versions_missed"
        )
        .filter("versions_missed > 0")
    )
