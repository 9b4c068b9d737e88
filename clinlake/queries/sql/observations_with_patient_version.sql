SELECT
    observation_id, o.patient_id, observation_date,
    p.record_hash AS patient_record_hash, patient_city, patient_state
FROM (SELECT *, row_number() OVER () AS row_id FROM observations) AS o
LEFT JOIN silver_patient AS p ON o.patient_id = p.patient_id
    AND p.effective_start_date <= observation_date AND observation_date < p.effective_end_date
QUALIFY row_number() OVER (
    PARTITION BY row_id
    ORDER BY p.created_timestamp DESC, p.record_hash DESC, patient_city DESC, patient_state DESC
) = 1
