WITH latest AS (
    FROM readings
    WHERE observation_code IN ('OB-001', 'OB-002', 'OB-004', 'OB-007')
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, observation_code
        ORDER BY observed_at DESC, observation_id DESC, value DESC
    ) = 1
)
SELECT
    patient_id,
    max(value) FILTER (observation_code = 'OB-001') AS pulse,
    max(value) FILTER (observation_code = 'OB-002') AS breaths,
    max(value) FILTER (observation_code = 'OB-004') AS oxygen,
    max(value) FILTER (observation_code = 'OB-007') AS sugar,
    max(observed_at) AS last_observed
FROM latest
GROUP BY ALL
