WITH logged AS (
    SELECT
        split_part(api_url_or_params, '?', 1) AS endpoint, ingestion_date, sum(records_written) AS n
    FROM (SELECT DISTINCT * FROM execution_log) WHERE status = 'SUCCESS' GROUP BY ALL
),
appended AS (
    SELECT split_part(api_url_or_params, '?', 1) AS endpoint, ingestion_date, count(*) AS n
    FROM bronze GROUP BY ALL
)
SELECT
    endpoint,
    ingestion_date,
    coalesce(logged.n, 0)::bigint AS logged_records,
    coalesce(appended.n, 0) AS bronze_rows,
    bronze_rows - logged_records AS difference,
    CASE
        WHEN difference < 0 THEN 'missing_rows'
        WHEN logged_records = 0 THEN 'unlogged_rows'
        ELSE 'extra_rows'
    END AS verdict
FROM logged FULL JOIN appended USING (endpoint, ingestion_date)
WHERE difference != 0
