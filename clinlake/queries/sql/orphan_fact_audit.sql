WITH facts AS (
    SELECT
        resource_name,
        patient_id,
        CASE
            WHEN patient_id IS NULL THEN 'no_reference'
            WHEN patient_id IN (SELECT patient_id FROM patients) THEN 'matched'
            WHEN patient_id IN (SELECT patient_id FROM silver_patient) THEN 'not_current'
            ELSE 'unknown'
        END AS outcome,
        count(*) OVER (PARTITION BY resource_name) AS total
    FROM silver WHERE is_current AND resource_name != 'Patient'
)
SELECT
    resource_name,
    outcome,
    count(*) AS row_count,
    count(DISTINCT patient_id) AS distinct_patient_ids,
    count(*) / any_value(total) AS share
FROM facts
GROUP BY ALL
