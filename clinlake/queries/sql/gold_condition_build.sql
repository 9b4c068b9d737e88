SELECT
    condition_id, patient_id, condition_clinical_status, condition_verification_status,
    condition_code, condition_display, onset_date,
    effective_start_date, effective_end_date, is_current
FROM conditions
