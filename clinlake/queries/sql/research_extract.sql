WITH people AS (
    SELECT DISTINCT ON (patient_id)
        patient_id, patient_gender, patient_state,
        CASE
            WHEN birth_date IS NULL OR birth_date > DATE '2025-01-01' THEN 'unknown'
            WHEN patient_age <= 17 THEN '0-17'
            WHEN patient_age <= 44 THEN '18-44'
            WHEN patient_age <= 64 THEN '45-64'
            ELSE '65+'
        END AS age_band
    FROM patients
    ORDER BY created_timestamp DESC, patient_gender DESC NULLS LAST,
        patient_birth_date DESC NULLS LAST, patient_state DESC NULLS LAST
),
events(resource_name, id, patient_id, event_code, event_value, event_unit, day) AS (
    SELECT 'Observation', observation_id, patient_id, observation_code, value, observation_unit,
        observation_date
    FROM observations
    UNION ALL
    SELECT 'Encounter', encounter_id, patient_id, encounter_class, NULL, NULL, encounter_date
    FROM encounters
    UNION ALL
    SELECT 'Condition', condition_id, patient_id, condition_code, NULL, NULL, onset_date
    FROM conditions
),
exported AS (
    SELECT
        *,
        count(DISTINCT patient_id) OVER (PARTITION BY patient_gender, age_band, patient_state) >= 5
            AS is_common
    FROM events JOIN people USING (patient_id)
)
SELECT
    sha256('study-1||Patient||' || patient_id) AS person_key,
    resource_name,
    sha256('study-1||' || resource_name || '||' || id) AS event_key,
    event_code, event_value, event_unit,
    day - min(day) OVER (PARTITION BY patient_id) AS study_day,
    if(is_common, patient_gender, NULL) AS patient_gender,
    if(is_common, age_band, NULL) AS age_band,
    if(is_common, patient_state, NULL) AS patient_state
FROM exported
