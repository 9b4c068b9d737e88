SELECT
    ingestion_date,
    patient_state,
    count(DISTINCT id) AS encounters,
    count(DISTINCT id) FILTER (states.patient_id IS NULL) AS unmatched_encounters
FROM payloads
LEFT JOIN (
    SELECT patient_id, max(patient_state) AS patient_state FROM patients GROUP BY ALL
) AS states ON payloads.patient_id = states.patient_id
WHERE resource_name = 'Encounter' AND id IS NOT NULL
GROUP BY ALL
