SELECT DISTINCT
    patient_id,
    patients.patient_deceased AS stored_deceased,
    latest.patient_deceased AS source_deceased,
    latest.extraction_timestamp AS source_extracted
FROM patients JOIN patient_records AS latest USING (patient_id)
WHERE is_latest AND stored_deceased IS DISTINCT FROM source_deceased AND patient_id IN (
    SELECT business_key FROM key_changes
    WHERE resource_name = 'Patient' AND change_kind = 'unchanged'
)
