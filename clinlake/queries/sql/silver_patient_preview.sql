SELECT
    row_number() OVER (
        ORDER BY patient_id, effective_start_date, effective_end_date, patient_full_name,
            patient_gender NULLS FIRST, patient_birth_date NULLS FIRST, record_hash,
            is_current NULLS FIRST
    ) AS position,
    patient_id, patient_full_name, patient_gender, patient_birth_date, record_hash,
    effective_start_date, effective_end_date, is_current
FROM silver_patient
QUALIFY position <= 20
