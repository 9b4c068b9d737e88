SELECT
    patient_id, patient_full_name, patient_gender, birth_date, patient_active, patient_deceased,
    patient_city, patient_state, patient_country, effective_start_date, effective_end_date,
    is_current, created_timestamp, updated_timestamp, patient_age
FROM patients
