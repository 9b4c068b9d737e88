SELECT
    ingestion_date, resource_name, status, count(*) AS fetches,
    sum(pages_read)::bigint AS pages_read, sum(records_written)::bigint AS records_written,
    min(start_time) AS first_started, max(end_time) AS last_ended
FROM (SELECT DISTINCT * FROM execution_log)
WHERE ingestion_date = (SELECT max(ingestion_date) FROM execution_log)
GROUP BY ALL
