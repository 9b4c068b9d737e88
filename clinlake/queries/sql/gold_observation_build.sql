SELECT
    observation_id, patient_id, observation_status, observation_code, observation_display,
    observation_value, observation_unit, observed_at AS observation_effective,
    effective_start_date, effective_end_date, is_current,
    observation_date, value AS observation_value_numeric
FROM observations
