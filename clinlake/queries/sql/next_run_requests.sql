WITH attempts AS (
    SELECT *, split_part(api_url_or_params, '?', 1) AS endpoint, ingestion_date::date AS run_day
    FROM execution_log
)
SELECT DISTINCT
    endpoint,
    resource_name,
    least(DATE '2024-12-26', coalesce(
        max(run_day) FILTER (status = 'SUCCESS') OVER same_endpoint,
        min(run_day) OVER same_endpoint - 3
    )) AS window_start,
    DATE '2024-12-26' - window_start AS catch_up_days,
    endpoint || '?_count=100&_lastUpdated=ge' || window_start
        || 'T00%3A00%3A00Z&_lastUpdated=lt2024-12-30T00%3A00%3A00Z' AS request_url
FROM attempts
WINDOW same_endpoint AS (PARTITION BY endpoint)
