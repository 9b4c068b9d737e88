WITH aged AS (
    SELECT
        *,
        if(birth_date <= DATE '2025-01-01', patient_age, NULL) AS age,
        CASE
            WHEN age IS NULL THEN 'unknown'
            WHEN age <= 17 THEN '0-17'
            WHEN age <= 44 THEN '18-44'
            WHEN age <= 64 THEN '45-64'
            ELSE '65+'
        END AS age_band
    FROM patients
)
SELECT
    4 - bit_count(grouping(patient_country, patient_state, patient_gender, age_band))::int AS level,
    patient_country, patient_state, patient_gender, age_band,
    count(*) AS patients,
    count(*) FILTER (patient_deceased = 'true') AS deceased,
    avg(age) AS mean_age
FROM aged
GROUP BY ROLLUP (patient_country, patient_state, patient_gender, age_band)
