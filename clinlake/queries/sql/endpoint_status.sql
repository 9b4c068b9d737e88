WITH logged AS (
    SELECT
        *,
        max(execution_timestamp) FILTER (status = 'SUCCESS') OVER (PARTITION BY api_url_or_params)
            AS last_success
    FROM (SELECT DISTINCT * FROM execution_log)
)
SELECT
    api_url_or_params,
    count(*) AS fetches,
    count(*) FILTER (status = 'FAILED') AS failed_fetches,
    max(execution_timestamp) AS last_logged,
    first(status ORDER BY execution_timestamp DESC, status) AS last_status,
    last_success,
    count(*) FILTER (last_success IS NULL OR execution_timestamp > last_success)
        AS failures_since_success,
    coalesce(sum(records_written) FILTER (status = 'SUCCESS'), 0)::bigint AS records_written
FROM logged
GROUP BY api_url_or_params, last_success
