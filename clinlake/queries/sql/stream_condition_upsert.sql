SELECT
    condition_id, condition_clinical_status, condition_verification_status, condition_code,
    onset_date, patient_id, resource_last_updated, extraction_timestamp
FROM condition_records
WHERE is_latest
