"""Execution log analysis: run history, failures, and gaps in fetch coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.frames import PerResource, union_all
from clinlake.functions.text import extract_endpoint
from clinlake.functions.times import seconds_between, utc_hour
from clinlake.operators.ordered import with_running_sums
from clinlake.operators.percentiles import describe_groups
from clinlake.operators.skew import find_hot_groups, lookup_join
from clinlake.resources import LOOKBACK_DAYS
from clinlake.sources.scratch import materialize_with_metrics

_ENDPOINT_COLUMN = "api_url_or_params"


def build_log_history(log_df: DataFrame) -> DataFrame:
    """Return every log entry with its recency rank, duration and first error line.

    A global window would sort the log in a single task. Instead, rows are ranked within hourly
    buckets and offset by the number of rows in later buckets.
    """
    hourly_df = log_df.withColumn("hour", utc_hour("execution_timestamp"))
    hour_desc_window = Window.orderBy(
        F.desc("hour")
    )  # Unpartitioned, but only one row per hour.
    cumulative_counts_df = (
        hourly_df.groupBy("hour")
        .count()
        .select("hour", F.sum("count").over(hour_desc_window).alias("since_hour"))
    )
    ranked_df = with_running_sums(
        hourly_df,
        find_hot_groups(hourly_df, ["hour"]),
        "execution_timestamp",
        {"up_to": F.lit(1)},
        {},
    )
    return lookup_join(
        ranked_df,
        materialize_with_metrics(cumulative_counts_df, "hours"),
        ["hour"],
        like=hourly_df,
    ).select(
        F.expr("since_hour - up_to + 1 AS recency_rank"),
        "execution_timestamp",
        "resource_name",
        _ENDPOINT_COLUMN,
        "status",
        "records_read",
        "pages_read",
        "records_written",
        seconds_between("start_time", "end_time").alias("duration_seconds"),
        F.substring_index("error_message", "\n", 1).alias("error_summary"),
    )


def get_latest_log_entries(log_df: DataFrame) -> DataFrame:
    """Return the log entries with the latest execution timestamp."""
    latest_timestamp = log_df.select(F.max("execution_timestamp")).scalar()
    return log_df.filter(F.col("execution_timestamp") == latest_timestamp).select(
        "resource_name", "records_read", "records_written", "pages_read", "status"
    )


def summarize_latest_run(log_df: DataFrame) -> DataFrame:
    """Aggregate the fetches of the latest ingestion date by resource and status."""
    latest_date = log_df.select(F.max("ingestion_date")).scalar()
    return (
        log_df.filter(F.col("ingestion_date") == latest_date)
        .distinct()
        .groupBy("ingestion_date", "resource_name", "status")
        .agg(
            F.count("*").alias("fetches"),
            F.sum("pages_read").alias("pages_read"),
            F.sum("records_written").alias("records_written"),
            F.min("start_time").alias("first_started"),
            F.max("end_time").alias("last_ended"),
        )
    )


def get_endpoint_states(log_df: DataFrame) -> DataFrame:
    """Return each endpoint's latest status, last success time, and failure count since then."""
    fetches_df = log_df.distinct()
    last_fetch_failed = "max(IF(status = 'FAILED', execution_timestamp, NULL)) = max(execution_timestamp)"
    states = fetches_df.groupBy(_ENDPOINT_COLUMN).agg(
        F.count("*").alias("fetches"),
        F.expr("count_if(status = 'FAILED') AS failed_fetches"),
        F.max("execution_timestamp").alias("last_logged"),
        F.expr(f"IF({last_fetch_failed}, 'FAILED', 'SUCCESS') AS last_status"),
        F.expr(
            "max(IF(status = 'SUCCESS', execution_timestamp, NULL)) AS last_success"
        ),
        F.expr("sum(IF(status = 'SUCCESS', records_written, 0)) AS records_written"),
    )
    states = materialize_with_metrics(states, "endpoints")
    failing_endpoints_df = states.filter("last_status = 'FAILED'").select(
        _ENDPOINT_COLUMN, "last_success"
    )
    after_last_success = "last_success IS NULL OR execution_timestamp > last_success"
    failure_counts_df = (
        lookup_join(
            log_df.filter("status = 'FAILED'"),
            failing_endpoints_df,
            [_ENDPOINT_COLUMN],
            "semi",
            after_last_success,
        )
        .distinct()
        .groupBy(_ENDPOINT_COLUMN)
        .count()
    )
    return states.rows.join(failure_counts_df, _ENDPOINT_COLUMN, "left").selectExpr(
        *states.rows.drop("records_written").columns,
        "coalesce(count, 0) AS failures_since_success",
        "records_written",
    )


def compute_daily_health(log_df: DataFrame) -> DataFrame:
    """Compute the failure rate and successful fetch volume and duration per day and resource."""
    group_keys = ["ingestion_date", "resource_name"]
    is_success = F.col("status") == "SUCCESS"
    duration_seconds = F.when(is_success, seconds_between("start_time", "end_time"))
    daily_stats_df = describe_groups(
        log_df.distinct().withColumn("seconds", duration_seconds),
        group_keys,
        "seconds",
        {"median_seconds": 0.5},
        sums={
            "fetches": F.lit(1),
            "failed_fetches": F.expr("int(status = 'FAILED')"),
            "empty_fetches": F.expr("int(status = 'SUCCESS' AND records_read = 0)"),
            "pages_read": F.expr("IF(status = 'SUCCESS', pages_read, 0)"),
            "records_written": F.expr("IF(status = 'SUCCESS', records_written, 0)"),
        },
        hot=find_hot_groups(log_df, group_keys),
    )
    return daily_stats_df.selectExpr(
        *group_keys,
        "fetches",
        "failed_fetches",
        "failed_fetches / fetches AS failure_rate",
        "empty_fetches",
        "pages_read",
        "records_written",
        "median_seconds",
        "greatest AS max_seconds",
    )


def reconcile_row_counts(log_df: DataFrame, bronze_dfs: PerResource) -> DataFrame:
    """Return the endpoints and dates whose bronze row count differs from the logged count."""
    batch_keys = [
        extract_endpoint(_ENDPOINT_COLUMN).alias("endpoint"),
        "ingestion_date",
    ]
    logged_df = (
        log_df.filter("status = 'SUCCESS'")
        .distinct()
        .select(*batch_keys, "records_written")
    )
    stored_dfs = (
        df.select(*batch_keys, F.lit(1).alias("stored")) for df in bronze_dfs.values()
    )
    verdict_expr = """CASE WHEN difference < 0 THEN 'missing_rows'
                      WHEN logged_records = 0 THEN 'unlogged_rows' ELSE 'extra_rows' END"""
    return (
        union_all([logged_df, *stored_dfs])
        .groupBy("endpoint", "ingestion_date")
        .agg(
            F.expr("coalesce(sum(records_written), 0) AS logged_records"),
            F.count("stored").alias("bronze_rows"),
        )
        .selectExpr(
            "*",
            "bronze_rows - logged_records AS difference",
            f"{verdict_expr} AS verdict",
        )
        .filter("difference != 0")
    )


def find_coverage_gaps(
    log_df: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Find the date ranges per endpoint that no successful run's fetch window covers.

    The window defaults to the lookback period unless the row has a `window_start`. A gap can only
    span from the date of one success to the earliest window start of any later success. The first
    date in the log acts as a sentinel success, so gaps before the first real one are also found.
    """
    ingestion_date = F.col("ingestion_date").try_cast("date")
    logged_window_start = (
        F.col("window_start") if "window_start" in log_df.columns else F.lit(None)
    )
    window_start = F.coalesce(
        logged_window_start, F.date_sub(ingestion_date, lookback_days)
    )
    min_date, max_date = (
        log_df.select(agg_fn(ingestion_date)).scalar() for agg_fn in (F.min, F.max)
    )
    candidate_starts = F.array(
        min_date, F.when(F.col("status") == "SUCCESS", ingestion_date)
    )
    start_desc_window = Window.partitionBy(_ENDPOINT_COLUMN).orderBy(
        F.desc("gap_start")
    )
    next_covered_date = F.min("reach").over(
        start_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_end = F.date_sub(F.coalesce(next_covered_date, max_date), 1)
    return (
        log_df.select(
            _ENDPOINT_COLUMN,
            window_start.alias("reach"),
            candidate_starts.alias("starts"),
        )
        .withColumn("gap_start", F.explode("starts"))
        .dropna(subset=[_ENDPOINT_COLUMN, "gap_start"])
        .groupBy(_ENDPOINT_COLUMN, "gap_start")
        .agg(F.min("reach").alias("reach"))
        .select(_ENDPOINT_COLUMN, "gap_start", gap_end.alias("gap_end"))
        .withColumn("gap_days", F.expr("datediff(gap_end, gap_start) + 1L"))
        .filter("gap_days > 0")
    )
