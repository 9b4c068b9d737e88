WITH hashed AS (
    SELECT *, CASE resource_name
        WHEN 'Patient' THEN [
            patient_full_name, patient_gender, patient_birth_date, patient_active,
            patient_city, patient_state, patient_country
        ]
        WHEN 'Encounter' THEN [
            encounter_status, encounter_class, encounter_start, encounter_end, patient_id
        ]
        WHEN 'Observation' THEN [
            observation_status, observation_code, observation_display, observation_value,
            observation_unit, observation_effective, patient_id
        ]
        ELSE [
            condition_clinical_status, condition_verification_status, condition_code,
            condition_display, onset_date, patient_id
        ]
    END AS parts
    FROM silver
)
SELECT
    resource_name, business_key, record_hash,
    sha256(array_to_string([coalesce(part, '') FOR part IN parts], '||')) AS expected_hash,
    effective_start_date, is_current
FROM hashed
WHERE record_hash != expected_hash
