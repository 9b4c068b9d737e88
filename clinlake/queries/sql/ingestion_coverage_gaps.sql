WITH calendar AS (
    SELECT unnest(range(min(ingestion_date)::date, max(ingestion_date)::date, INTERVAL 1 DAY))::date
        AS calendar_date
    FROM execution_log
),
uncovered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY api_url_or_params ORDER BY calendar_date) AS place,
        calendar_date - place::int AS stretch
    FROM (SELECT DISTINCT api_url_or_params FROM execution_log) AS endpoints, calendar
    WHERE NOT EXISTS (
        FROM execution_log
        WHERE api_url_or_params = endpoints.api_url_or_params AND status = 'SUCCESS'
            AND ingestion_date::date - calendar_date BETWEEN 1 AND 3
    )
)
SELECT
    api_url_or_params,
    min(calendar_date) AS gap_start,
    max(calendar_date) AS gap_end,
    count(*) AS gap_days
FROM uncovered
GROUP BY api_url_or_params, stretch
