SELECT
    encounter_id, patient_id, encounter_status, encounter_class, encounter_start, encounter_end,
    effective_start_date, effective_end_date, is_current, encounter_date, encounter_duration_minutes
FROM encounters
