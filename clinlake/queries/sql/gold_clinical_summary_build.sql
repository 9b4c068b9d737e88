SELECT
    patient_id, patient_gender, patient_age, patient_state,
    total_encounters AS encounter_count,
    total_observations AS observation_count,
    total_conditions AS condition_count
FROM patient_summary
