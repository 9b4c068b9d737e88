SELECT
    row_number() OVER (
        ORDER BY total_encounters DESC, patient_id, patient_full_name, patient_gender NULLS FIRST,
            patient_age NULLS FIRST
    ) AS position,
    * EXCLUDE (birth_date, patient_city, patient_state, patient_country)
FROM patient_summary
QUALIFY position <= 20
