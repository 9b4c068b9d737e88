WITH cohort AS (
    SELECT patient_id, count(DISTINCT condition_id) AS active_conditions
    FROM conditions
    WHERE condition_code = 'CN-001' AND condition_clinical_status = 'active'
        AND patient_id IN (SELECT patient_id FROM patients)
        AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_deceased = 'true')
    GROUP BY ALL
),
checks AS (
    SELECT patient_id, max(observed_at) AS last_checked
    FROM observations
    WHERE observation_code = 'OB-007' AND observation_date < DATE '2025-01-01'
    GROUP BY ALL
)
SELECT
    patient_id,
    last_checked,
    DATE '2025-01-01' - last_checked::date AS days_since_check,
    active_conditions
FROM cohort LEFT JOIN checks USING (patient_id)
WHERE last_checked IS NULL OR last_checked::date < DATE '2024-07-01'
