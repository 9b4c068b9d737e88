WITH marked AS (
    SELECT *, coalesce(
        observed_at > lag(observed_at) OVER (PARTITION BY patient_id ORDER BY observed_at)
            + INTERVAL 30 MINUTE,
        true
    ) AS opens
    FROM (
        SELECT DISTINCT id, patient_id, observed_at
        FROM payloads WHERE resource_name = 'Observation'
    )
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    patient_id,
    min(observed_at) AS session_start,
    max(observed_at) AS session_end,
    count(*) AS readings
FROM (
    SELECT *, sum(opens::int) OVER (PARTITION BY patient_id ORDER BY observed_at) AS session_number
    FROM marked
)
GROUP BY patient_id, session_number
