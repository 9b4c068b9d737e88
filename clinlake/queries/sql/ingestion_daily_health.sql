WITH logged AS (
    SELECT DISTINCT
        *, status = 'SUCCESS' AS ok, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration
    FROM execution_log
)
SELECT
    ingestion_date,
    resource_name,
    count(*) AS fetches,
    count(*) FILTER (NOT ok) AS failed_fetches,
    failed_fetches / fetches AS failure_rate,
    count(*) FILTER (ok AND records_read = 0) AS empty_fetches,
    coalesce(sum(pages_read) FILTER (ok), 0)::bigint AS pages_read,
    coalesce(sum(records_written) FILTER (ok), 0)::bigint AS records_written,
    median(duration) FILTER (ok) AS median_seconds,
    max(duration) FILTER (ok) AS max_seconds
FROM logged
GROUP BY ingestion_date, resource_name
