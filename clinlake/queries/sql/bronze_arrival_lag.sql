WITH lags AS (
    SELECT resource_name, min(extraction_timestamp)::date - last_updated::date AS lag_days
    FROM payloads
    WHERE id IS NOT NULL AND last_updated IS NOT NULL
    GROUP BY resource_name, id, last_updated
)
SELECT DISTINCT
    resource_name,
    lag_days,
    count(*) OVER (PARTITION BY resource_name, lag_days) AS versions,
    cume_dist() OVER (PARTITION BY resource_name ORDER BY lag_days) AS cumulative_share
FROM lags
