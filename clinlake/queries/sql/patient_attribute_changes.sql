WITH versions AS (
    SELECT *, [
        patient_full_name, patient_gender, patient_birth_date, patient_active,
        patient_deceased, patient_city, patient_state, patient_country
    ] AS new_values
    FROM silver_patient
),
compared AS (
    SELECT *, lag(new_values) OVER (
        PARTITION BY patient_id
        ORDER BY created_timestamp, record_hash, effective_start_date, patient_full_name,
            patient_gender NULLS FIRST, patient_birth_date NULLS FIRST, patient_active NULLS FIRST,
            patient_deceased NULLS FIRST, patient_city NULLS FIRST, patient_state NULLS FIRST,
            patient_country NULLS FIRST
    ) AS old_values
    FROM versions
)
FROM (
    SELECT
        patient_id,
        created_timestamp AS changed_at,
        effective_start_date AS changed_on,
        unnest([
            'patient_full_name', 'patient_gender', 'patient_birth_date', 'patient_active',
            'patient_deceased', 'patient_city', 'patient_state', 'patient_country'
        ]) AS attribute,
        unnest(old_values) AS old_value,
        unnest(new_values) AS new_value
    FROM compared WHERE old_values IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
