SELECT
    patient_id, patient_full_name, patient_gender, patient_birth_date, patient_active,
    patient_city, patient_state, patient_country, record_hash, effective_start_date,
    count(*) OVER (PARTITION BY patient_id) AS valid_rows
FROM silver_patient
WHERE effective_start_date <= DATE '2024-07-01' AND effective_end_date > DATE '2024-07-01'
QUALIFY row_number() OVER (
    PARTITION BY patient_id
    ORDER BY created_timestamp DESC, record_hash DESC, patient_full_name DESC, patient_gender DESC,
        patient_birth_date DESC, patient_active DESC, patient_city DESC, patient_state DESC,
        patient_country DESC, effective_start_date DESC
) = 1
